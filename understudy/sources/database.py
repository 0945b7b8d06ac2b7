"""A collection of named tables and the column metadata declared by their source."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]

DEFAULT_SCHEMA = "public"


class DeclaredType(NamedTuple):
    """A column's SQL type, such as ``text`` or ``character varying`` with a length."""

    data_type: str | None = None
    max_length: int | None = None


TEXT = DeclaredType("text")


@dataclass(frozen=True)
class Database:
    """A collection of tables, keyed by name.

    Attributes:
        tables: DataFrames by table name; must not be empty.
        declared: SQL types by ``(table, column)``. None for a source that declares no types, in
            which case TEXT columns are inferred from the length of their values.
        key: the default row key column, for tables that have it. It need not be unique.
        missing: tables that the source lists but does not contain.
        own_keys: per-table row key columns that override ``key``.
    """

    tables: Tables
    declared: Mapping[tuple[str, str], DeclaredType] | None = field(
        default=None, repr=False
    )
    key: str = "id"
    missing: tuple[str, ...] = ()
    own_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.tables:
            raise ValueError("the database has no tables")

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return next(iter(self.tables.values())).sparkSession

    @property
    def common_key(self) -> list[str]:
        """``[key]`` if every table has that column, otherwise an empty list."""
        return (
            [self.key]
            if all(self.key in df.columns for df in self.tables.values())
            else []
        )

    def declared_type(self, table: str, column: str) -> DeclaredType:
        """Return a column's declared type; both fields are None if it is undeclared."""
        return (self.declared or {}).get((table, column), DeclaredType())

    def is_declared_text(self, table: str, column: str) -> bool:
        """Check if the source declares the column as TEXT."""
        return self.declared_type(table, column).data_type == TEXT.data_type

    def row_key(self, table: str) -> list[str]:
        """Return the table's key override, else ``[key]`` if it has that column, else ``[]``."""
        default_key = [self.key] if self.key in self.tables[table].columns else []
        return list(self.own_keys.get(table, default_key))


def get_base_tables(catalog_df: DataFrame, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Return ``table_name`` and ``n_columns`` for each base table in a schema.

    ``catalog_df`` is shaped like ``information_schema.columns``, plus each table's ``table_type``.
    """
    return (
        catalog_df.filter(
            (F.col("table_schema") == schema) & (F.col("table_type") == "BASE TABLE")
        )
        .groupBy("table_name")
        .agg(F.count("*").cast("int").alias("n_columns"))
    )


def get_declared_types(
    catalog_df: DataFrame, tables: Iterable[str], schema: str = DEFAULT_SCHEMA
) -> dict[tuple[str, str], DeclaredType]:
    """Return the declared column types of the given tables, keyed by ``(table, column)``."""
    columns_df = catalog_df.filter(
        (F.col("table_schema") == schema) & F.col("table_name").isin(*tables)
    )
    rows = columns_df.select(
        "table_name", "column_name", "data_type", "max_length"
    ).collect()
    return {
        (table, column): DeclaredType(*type_info) for table, column, *type_info in rows
    }
