"""Unpivot tables into one long-format DataFrame, so a single plan covers any number of columns.

A cells DataFrame has ``table_name``, ``column_name`` and a non-null string ``value``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from understudy.functions import variants
from understudy.functions.expressions import (
    Sql,
    literal,
    alias_expressions,
    quoted,
    struct,
)
from understudy.functions.patterns import PHONE
from understudy.functions.values import (
    MAX_VALUE_BY_TYPE,
    replaceable_original,
    hash_if_too_long,
)
from understudy.operators.frames import (
    evaluate_once,
    create_local_frame,
    string_columns,
    union_all,
)
from understudy.operators.nested import CellPaths, StringPaths, VariantPaths
from understudy.plans.treatments import Plan, ColumnTreatments
from understudy.sources.database import Tables

COLUMN_KEY = ["table_name", "column_name"]
COLUMN_KEY_SCHEMA = "table_name string, column_name string"

Columns = Mapping[str, Sequence[str]]


def all_string_columns(tables: Tables) -> dict[str, list[str]]:
    """Return the string column names of each table."""
    return {name: string_columns(table) for name, table in tables.items()}


def nested_string_paths(tables: Tables) -> dict[str, list[str]]:
    """Return the paths of the strings nested in each table's structs, arrays and maps."""
    return {
        name: StringPaths.nested_in(table.schema).paths
        for name, table in tables.items()
    }


def all_string_paths(tables: Tables) -> dict[str, list[str]]:
    """Return the top-level string columns and nested string paths of each table."""
    return {
        name: list(StringPaths(table.schema).last_keys)
        for name, table in tables.items()
    }


def melt(
    tables: Tables,
    columns: Columns | None = None,
    keep: Sequence[str] = (),
    traits: Callable[[str, str], dict[str, Sql]] = lambda table, column: {},
    inner_numbers: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` (default: all string columns) to non-null cells in one scan per table.

    ``columns`` may also include integer columns and paths into nested or VARIANT columns. Paths
    are scanned separately.

    Args:
        keep: Source columns, such as a key, to carry through with each cell.
        traits: Function mapping a table and column name to extra constant columns for its cells.
        inner_numbers: If true, extract integers instead of strings from VARIANT paths.
    """
    if columns is None:
        columns = all_string_columns(tables)
    id_cols = [quoted(name) for name in keep]

    def melt_flat(table: str, values: Mapping[str, Sql]) -> DataFrame:
        rows = [
            {"column_name": literal(name), **traits(table, name), "value": value}
            for name, value in values.items()
        ]
        return tables[table].selectExpr(
            f"{literal(table)} AS table_name", *id_cols, *_stack_exprs(rows)
        )

    def melt_nested(
        table: str, cell_paths: CellPaths, paths: Sequence[str]
    ) -> DataFrame:
        def build_cells_expr(path: str) -> Sql:
            value = "string(_leaf.value)"
            cell = struct(column_name=literal(path), **traits(table, path), value=value)
            return f"transform({cell_paths.leaves([path])}, _leaf -> {cell})"

        inline_expr = f"inline_outer(concat({', '.join(map(build_cells_expr, paths))}))"
        return tables[table].selectExpr(
            f"{literal(table)} AS table_name", *id_cols, inline_expr
        )

    def melt_variant(
        table: str, variant_paths: VariantPaths, paths: Sequence[str]
    ) -> DataFrame:
        metadata_structs = (
            struct(column_name=literal(path), **traits(table, path)) for path in paths
        )
        strings = variants.extract_strings(
            "_held", paths, frozenset(paths if inner_numbers else ())
        )
        return (
            evaluate_once(
                tables[table],
                "_held",
                variant_paths.leaves(variant_paths.holders(paths)),
            )
            .select(*id_cols, F.explode_outer(strings).alias("_string"))
            .filter(f"_string.is_number = {inner_numbers}")
            .selectExpr(
                "*",
                f"get(array({', '.join(metadata_structs)}), _string.number) AS _column",
            )
            .selectExpr(
                f"{literal(table)} AS table_name",
                *id_cols,
                "_column.*",
                "_string.value",
            )
        )

    cell_dfs = []
    for table, names in columns.items():
        schema = tables[table].schema
        if variant_subpaths := VariantPaths(schema).inside(names):
            cell_dfs.append(melt_variant(table, VariantPaths(schema), variant_subpaths))
            names = sorted(set(names) - set(variant_subpaths))
        cell_paths = CellPaths.nested_in(schema)
        integer_cols = (
            field.name for field in schema if field.dataType in MAX_VALUE_BY_TYPE
        )
        cast_exprs = {name: f"string({quoted(name)})" for name in integer_cols}
        if flat_cols := [
            name
            for name in names
            if name in schema.names or name not in cell_paths.paths
        ]:
            cell_dfs.append(
                melt_flat(
                    table,
                    {name: cast_exprs.get(name, quoted(name)) for name in flat_cols},
                )
            )
        if nested_paths := [name for name in names if name in cell_paths.paths]:
            cell_dfs.append(melt_nested(table, cell_paths, nested_paths))
    null_placeholder = {"": literal(None)}
    return union_all(
        cell_dfs or [melt_flat(next(iter(tables)), null_placeholder)]
    ).filter("value IS NOT NULL")


def melt_with_plan(
    tables: Tables, plan: Plan, keep: Sequence[str] = (), columns: Columns | None = None
) -> DataFrame:
    """Unpivot ``columns`` (default: those the plan treats), adding ``pii_type`` and ``is_text``.

    TEXT columns are scanned separately, so a filter on ``is_text`` prunes the unneeded scans.
    """
    if columns is None:
        columns = plan.columns()

    def get_pii_traits(table: str, name: str) -> dict[str, Sql]:
        return {"pii_type": literal(plan.treatment(table, name).pii_type)}

    def scan(is_text: bool) -> DataFrame:
        selected_cols = {
            table: [
                name for name in names if plan.treatment(table, name).is_text == is_text
            ]
            for table, names in columns.items()
        }
        return melt(tables, selected_cols, keep, get_pii_traits).selectExpr(
            "*", f"{is_text} AS is_text"
        )

    scans = [scan(True), scan(False)]
    numeric_paths = {
        table: VariantPaths(tables[table].schema).inside(
            path for path in paths if path in columns[table]
        )
        for table, paths in plan.only(columns)
        .columns(lambda treatment: treatment.with_numbers)
        .items()
    }
    if any(numeric_paths.values()):
        numeric_cells = melt(tables, numeric_paths, keep, inner_numbers=True)
        scans.append(
            numeric_cells.selectExpr("*", f"'{PHONE}' AS pii_type", "false AS is_text")
        )
    return union_all(scans)


def distinct_values(cells: DataFrame) -> DataFrame:
    """Deduplicate cells after applying ``hash_if_too_long`` to their values."""
    return cells.selectExpr(
        "* EXCEPT (value)", f"{hash_if_too_long('value')} AS value"
    ).distinct()


def extract_cell_originals(
    table: DataFrame, treatments: ColumnTreatments, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``pii_type`` and ``original`` for each cell to pseudonymize in classified columns."""
    originals = [
        {
            "pii_type": literal(treatment.pii_type),
            "original": replaceable_original(treatment.pii_type, quoted(name)),
        }
        for name, treatment in treatments.items()
        if treatment.pii_type
    ]
    return table.selectExpr(*map(quoted, keep), *_stack_exprs(originals)).filter(
        "original IS NOT NULL"
    )


def schema_frame(tables: Tables) -> DataFrame:
    """Return one row per column, with its 1-based ``ordinal`` and an ``is_string`` flag."""
    rows = [
        (name, field.name, ordinal, isinstance(field.dataType, StringType))
        for name, table in tables.items()
        for ordinal, field in enumerate(table.schema, start=1)
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_local_frame(
        spark, rows, f"{COLUMN_KEY_SCHEMA}, ordinal int, is_string boolean"
    )


def column_frame(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame with one row per listed column."""
    rows = [(table, name) for table, names in columns.items() for name in names]
    return create_local_frame(spark, rows, COLUMN_KEY_SCHEMA)


def beside(columns_df: DataFrame, *aggregates: DataFrame) -> DataFrame:
    """Left-join per-column aggregates onto ``columns_df`` using ``COLUMN_KEY``.

    Each aggregate has at most one row per source column, so it is small enough to broadcast.
    """
    for aggregate_df in aggregates:
        columns_df = columns_df.join(F.broadcast(aggregate_df), COLUMN_KEY, "left")
    return columns_df


def _stack_exprs(rows: Sequence[Mapping[str, Sql]]) -> list[Sql]:
    """Build a select list that expands each input row into ``rows``, which must share a schema."""
    if len(rows) == 1:
        return alias_expressions(rows[0])
    values = ", ".join(value for row in rows for value in row.values())
    return [f"stack({len(rows)}, {values}) AS ({', '.join(rows[0])})"]
