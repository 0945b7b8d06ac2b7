"""Load tables from a namespace in a Spark catalog."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from understudy.functions.expressions import quoted
from understudy.sources.database import TEXT, Database


def list_base_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the sorted table names in a namespace, excluding views."""
    tables = spark.catalog.listTables(namespace)
    return sorted(t.name for t in tables if not t.isTemporary and t.tableType != "VIEW")


def is_same_namespace(spark: SparkSession, left: str, right: str) -> bool:
    """Check if two names resolve to one existing namespace, ignoring case and qualification."""
    left_db = spark.catalog.getDatabase(left)
    right_db = spark.catalog.getDatabase(right)
    return (left_db.catalog, left_db.name.lower()) == (
        right_db.catalog,
        right_db.name.lower(),
    )


def load_namespace(
    spark: SparkSession,
    namespace: str,
    text_columns: Iterable[tuple[str, str]] | None = None,
) -> Database:
    """Load a namespace's base tables.

    Catalogs have no TEXT type, so ``text_columns`` lists the ``(table, column)`` pairs that hold
    free text. If omitted, text columns are inferred from the length of their values.
    """
    table_names = list_base_tables(spark, namespace)
    tables = {name: spark.table(f"{namespace}.{quoted(name)}") for name in table_names}
    if text_columns is None:
        return Database(tables)
    declared_types = dict.fromkeys(text_columns, TEXT)
    for table, column in declared_types:
        if table not in tables or column not in tables[table].columns:
            raise ValueError(f"{namespace} has no column {table}.{column}")
    return Database(tables, declared_types)
