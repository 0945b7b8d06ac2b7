"""Detect string columns and nested strings that contain JSON documents.

Such columns are misclassified when treated as plain text. One phone number per document classifies
the column as phone, which replaces every digit but leaves names intact, and free-text search does
not decode escape sequences. Detected columns are expanded like a VARIANT: each inner path, such as
``body:user.mail``, becomes its own column, and ``body:`` represents the non-document cells.
"""

from pyspark.sql.types import StringType

from understudy.functions.expressions import literal
from understudy.functions.patterns import PHONE
from understudy.functions.variants import VARIANT_PATH_SEPARATOR
from understudy.operators.cells import COLUMN_KEY, all_string_paths, melt
from understudy.operators.frames import summarize
from understudy.operators.nested import VariantPaths, is_map_key
from understudy.plans.treatments import KEEP, Plan, ColumnTreatment
from understudy.sources.database import Database, Tables

JSON_TYPES = ("json", "jsonb")

# (table, column or nested path) pairs.
JsonColumns = frozenset[tuple[str, str]]


def get_declared_json_columns(database: Database) -> JsonColumns:
    """Return the string columns that the source declares as JSON."""
    string_paths = all_string_paths(database.tables).items()
    keys = ((table, path) for table, paths in string_paths for path in paths)
    return frozenset(
        key for key in keys if database.declared_type(*key).data_type in JSON_TYPES
    )


def detect_json_columns(tables: Tables) -> JsonColumns:
    """Detect columns in which more than half of the non-blank cells are JSON objects or arrays.

    Checks every cell in a single scan that shuffles only counts. Map keys are never parsed.
    """
    string_paths = all_string_paths(tables).items()
    cells = melt(
        tables,
        {
            name: [path for path in paths if not is_map_key(path)]
            for name, paths in string_paths
        },
    )
    non_space = literal(r"\S")
    first_char = f"IF(left(value, 1) > ' ', left(value, 1), regexp_extract(value, {non_space}, 0))"
    # Unlike try_parse_json, these functions accept duplicate keys.
    is_json = (
        "json_object_keys(value) IS NOT NULL OR json_array_length(value) IS NOT NULL"
    )
    counts = summarize(
        cells.selectExpr("*", f"{first_char} AS initial"),
        COLUMN_KEY,
        filled="count_if(initial != '')",
        documents=f"count_if(initial IN ('[', '{{') AND ({is_json}))",
    )
    return frozenset(
        map(tuple, counts.filter("2 * documents > filled")[COLUMN_KEY].collect())
    )


def get_planned_json_columns(tables: Tables, plan: Plan) -> JsonColumns:
    """Return the string columns for which the plan references an inner JSON path."""
    paths_by_table = {
        name: VariantPaths(table.schema) for name, table in tables.items()
    }
    return frozenset(
        (name, column)
        for name, variant_paths in paths_by_table.items()
        for column in variant_paths.holders(variant_paths.inside(plan.for_table(name)))
        if isinstance(variant_paths.kinds[column], StringType)
    )


def expand_json_columns(plan: Plan, columns: JsonColumns) -> Plan:
    """Drop the whole-column treatment of JSON columns and treat their non-document cells as TEXT.

    These cells are often truncated documents. They are never treated as phones, since that would
    leave their letters unchanged.
    """
    overrides = []
    for table, column in columns:
        pii_type = plan.treatment(table, column + VARIANT_PATH_SEPARATOR).pii_type
        fallback = ColumnTreatment(
            None if pii_type == PHONE else pii_type, is_text=True
        )
        overrides += (table, column, KEEP), (
            table,
            column + VARIANT_PATH_SEPARATOR,
            fallback,
        )
    return Plan([*plan, *overrides])
