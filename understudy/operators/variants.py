"""Classify the strings in a database's VARIANT columns, treating each path as a separate column.

String columns listed in ``json_columns`` contain JSON text and are handled as VARIANT columns.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from understudy.functions import variants
from understudy.operators.cells import COLUMN_KEY
from understudy.operators.data_keys import KeyedObjects, find_keyed_objects
from understudy.operators.detection import NameVote, classify_strings
from understudy.operators.frames import (
    evaluate_once,
    create_local_frame,
    repartition_small_input,
    union_all,
)
from understudy.operators.json_columns import JsonColumns, get_planned_json_columns
from understudy.operators.nested import VariantPaths
from understudy.plans.rules import DEFAULT_RULES, DetectionRules
from understudy.plans.treatments import Plan
from understudy.sources.database import Database, Tables
from understudy.sources.workspace import Scratch

# A plan lists every path and is held in driver memory, so the number of paths is capped.
MOST_PATHS = 50_000


def has_variants(tables: Tables, json_columns: JsonColumns = frozenset()) -> bool:
    """Return whether any table has a top-level or nested VARIANT column."""
    return bool(json_columns) or any(
        VariantPaths(table.schema).paths for table in tables.values()
    )


def classify_variants(
    database: Database,
    name_vote: NameVote,
    rules: DetectionRules = DEFAULT_RULES,
    most_field_names: int | None = None,
    json_columns: JsonColumns = frozenset(),
) -> DataFrame:
    """Run ``classify_strings`` on every VARIANT path. The database must contain VARIANT values.

    The result is computed eagerly. If ``most_field_names`` is set, data keys are also detected and
    classified; otherwise each key becomes a separate path.
    """
    keyed_objects = _find_keyed_variants(
        _held(database.tables, json_columns), most_field_names
    )
    with Scratch(database.spark) as scratch:
        strings = scratch.stage(
            variant_cells(database.tables, keyed_objects, json_columns)
        )
        classes = classify_strings(strings, name_vote, rules, database.declared is None)
        return create_local_frame(
            database.spark, collect_paths(classes), classes.schema.toDDL()
        )


def all_variant_paths(tables: Tables, plan: Plan) -> dict[str, list[str]]:
    """Return all string paths by table, treated or not, with data keys collapsed as in the plan."""
    paths_by_table: dict[str, list[str]] = {name: [] for name in tables}
    if has_variants(tables, json_columns := get_planned_json_columns(tables, plan)):
        paths = variant_cells(tables, _keyed(plan), json_columns)[COLUMN_KEY].distinct()
        for table, path in collect_paths(paths):
            paths_by_table[table].append(path)
    return paths_by_table


def left_in_variants(
    tables: Tables, plan: Plan, json_columns: JsonColumns = frozenset()
) -> list[dict]:
    """Report the VARIANT columns where a run leaves potential PII in keys, numbers or bytes."""
    numeric_paths = {
        (table, path) for table, path, treatment in plan if treatment.with_numbers
    }
    counts = _read(
        _held(tables, json_columns), variants.left_in_clear, _keyed(plan), numeric_paths
    )
    count_columns = counts.columns[2:]
    totals = (
        counts.groupBy("table_name", "path")
        .sum(*count_columns)
        .toDF("table", "column", *count_columns)
    )
    return [row.asDict() for row in sorted(totals.collect()) if any(row[2:])]


def variant_cells(
    tables: Tables,
    keyed_objects: KeyedObjects = frozenset(),
    json_columns: JsonColumns = frozenset(),
) -> DataFrame:
    """Return one cell per string and data key in a VARIANT, with ``last_key`` and ``is_key``."""
    strings = _read(_held(tables, json_columns), variants.all_strings, keyed_objects)
    return strings.withColumnRenamed("path", "column_name")


def variant_numbers(
    tables: Tables,
    most_field_names: int | None = None,
    json_columns: JsonColumns = frozenset(),
) -> DataFrame:
    """Return one cell per integer in a VARIANT, with data keys collapsed as for strings."""
    variant_tables = _held(tables, json_columns)
    numbers = _read(
        variant_tables,
        variants.all_numbers,
        _find_keyed_variants(variant_tables, most_field_names),
    )
    return numbers.withColumnRenamed("path", "column_name")


def collect_paths(paths_df: DataFrame) -> list:
    """Collect a DataFrame with one row per path, raising if it exceeds ``MOST_PATHS`` rows."""
    rows = paths_df.limit(MOST_PATHS + 1).collect()
    if len(rows) > MOST_PATHS:
        raise ValueError(
            f"the VARIANT columns have over {MOST_PATHS} paths, so some of their keys must be data;"
            " set most_field_names to have those found"
        )
    return rows


def _find_keyed_variants(
    variant_tables: Tables, most_field_names: int | None
) -> KeyedObjects:
    return find_keyed_objects(
        lambda paths: _read(variant_tables, variants.field_names, paths),
        most_field_names,
    )


def _keyed(plan: Plan) -> KeyedObjects:
    treated = plan.columns().items()
    return frozenset(
        (table, path)
        for table, paths in treated
        for path in variants.data_keyed_object_paths(paths)
    )


def _held(tables: Tables, json_columns: JsonColumns) -> Tables:
    """Return the tables with VARIANT values, listing each row's values in a ``held`` column."""
    variant_tables = {}
    for name, table in tables.items():
        variant_paths = VariantPaths(table.schema)
        if paths := variant_paths.paths + sorted(
            path for json_table, path in json_columns if json_table == name
        ):
            variant_tables[name] = evaluate_once(
                repartition_small_input(table), "held", variant_paths.leaves(paths)
            )
    return variant_tables


def _read(
    variant_tables: Tables,
    read: Callable[..., Column],
    *path_sets: Collection[tuple[str, str]],
) -> DataFrame:
    """Apply a ``functions.variants`` reader to each table and its paths, and union the results."""

    def read_table(name: str) -> DataFrame:
        table_paths = (
            {path for table, path in path_set if table == name}
            for path_set in path_sets
        )
        extracted = F.inline_outer(read("held", *table_paths))
        return variant_tables[name].select(F.lit(name).alias("table_name"), extracted)

    return union_all(map(read_table, variant_tables)).filter("path IS NOT NULL")
