"""Profile a database's tables, columns and values before pseudonymization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.functions import segments
from understudy.functions.characters import trim_and_lower
from understudy.functions.expressions import (
    literal,
    alias_expressions,
    quoted,
    string_array,
)
from understudy.functions.values import (
    MIN_PHONE_DIGITS,
    phone_format_features,
    hash_if_too_long,
)
from understudy.operators.cells import (
    COLUMN_KEY,
    COLUMN_KEY_SCHEMA,
    Columns,
    all_string_columns,
    beside,
    column_frame,
    distinct_values,
    melt,
    melt_with_plan,
)
from understudy.operators.detection import mentions_person
from understudy.operators.frames import (
    materialize,
    create_local_frame,
    summarize,
    union_all,
)
from understudy.operators.prose import SpanFinder
from understudy.operators.sampling import sample_cells
from understudy.plans.rules import PROSE_LENGTH
from understudy.plans.treatments import Plan
from understudy.sources.database import Database, Tables, get_base_tables
from understudy.sources.lexicon import Lexicon
from understudy.sources.workspace import Scratch

ALL = "*"

ROW_AS_JSON = "to_json(struct(*), map('ignoreNullFields', 'false'))"

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14
# A frequent-items sketch of this size has an error of at most 0.035% of the total item count.
_TRACKED_ITEMS = 10_000


def table_sizes(catalog: DataFrame, tables: Tables) -> DataFrame:
    """Return the catalog's base tables with ``n_columns``, plus ``n_rows`` for stored tables."""
    row_markers = [
        tables[name].selectExpr(f"{literal(name)} AS table_name", "1 AS n")
        for name in tables
    ]
    zero_counts = create_local_frame(
        catalog.sparkSession, [(t, 0) for t in tables], "table_name string, n int"
    )
    sizes = summarize(
        union_all([zero_counts, *row_markers]), ["table_name"], n_rows="sum(n)"
    )
    return get_base_tables(catalog).join(F.broadcast(sizes), "table_name", "left")


def profile_columns(database: Database) -> DataFrame:
    """Return each column's position, declared type, and null and non-null counts in one scan."""

    def explode_null_flags(name: str, table: DataFrame) -> DataFrame:
        flags = ", ".join(f"{quoted(column)} IS NULL" for column in table.columns)
        return table.selectExpr(
            f"{literal(name)} AS table_name",
            f"posexplode(array({flags})) AS (position, is_null)",
        )

    counts = summarize(
        union_all(
            explode_null_flags(name, table) for name, table in database.tables.items()
        ),
        ["table_name", "position + 1 AS ordinal"],
        n_filled="count_if(NOT is_null)",
        n_null="count_if(is_null)",
    )
    metadata = create_local_frame(
        database.spark,
        [
            (name, column, ordinal, *database.declared_type(name, column))
            for name, table in database.tables.items()
            for ordinal, column in enumerate(table.columns, start=1)
        ],
        f"{COLUMN_KEY_SCHEMA}, ordinal int, data_type string, max_length int",
    )
    return metadata.join(
        F.broadcast(counts), ["table_name", "ordinal"], "left"
    ).selectExpr(
        *metadata.columns,
        "coalesce(n_filled, 0) AS n_filled",
        "coalesce(n_null, 0) AS n_null",
    )


def profile_free_text(database: Database) -> DataFrame:
    """Report whether each string column counts as free text ``by_type`` and ``by_length``."""
    declared = create_local_frame(
        database.spark,
        [
            (table, name, database.is_declared_text(table, name))
            for table, names in all_string_columns(database.tables).items()
            for name in names
        ],
        f"{COLUMN_KEY_SCHEMA}, by_type boolean",
    )
    lengths = melt(database.tables).selectExpr(*COLUMN_KEY, "length(value) AS length")
    return summarize(
        lengths.unionByName(declared, allowMissingColumns=True),
        COLUMN_KEY,
        by_type="bool_or(by_type)",
        longest="max(length)",
        long_cells=f"count_if(length > {PROSE_LENGTH})",
    ).selectExpr("*", "long_cells > 0 AS by_length")


def preview(tables: Tables, key_col: str = "id", n_rows: int = 5) -> DataFrame:
    """Return each table's first ``n_rows`` rows in key order, as JSON objects."""
    sort_key = quoted(key_col)
    first_rows = union_all(
        table.orderBy(sort_key)
        .limit(n_rows)
        .selectExpr(
            f"{literal(name)} AS table_name", sort_key, f"{ROW_AS_JSON} AS row_json"
        )
        for name, table in tables.items()
    )
    row_no = f"row_number() OVER (PARTITION BY table_name ORDER BY {sort_key}, row_json) AS row_no"
    return first_rows.selectExpr("table_name", row_no, sort_key, "row_json")


def person_votes(tables: Tables, lexicon: Lexicon) -> DataFrame:
    """Count each string column's distinct values and how many of them mention a person."""
    values = distinct_values(melt(tables))
    string_columns = column_frame(values.sparkSession, all_string_columns(tables))
    return summarize(
        values.unionByName(string_columns, allowMissingColumns=True),
        COLUMN_KEY,
        n_values="count(value)",
        person_values=f"count_if({mentions_person('value', lexicon)})",
    )


def phone_layouts(cells: DataFrame) -> DataFrame:
    """Count cells per column and phone layout, flagging layouts with enough digits to replace."""
    features = phone_format_features("value")
    return summarize(
        cells.selectExpr(*COLUMN_KEY, *alias_expressions(features)),
        [*COLUMN_KEY, *features],
        is_valid=f"n_digits >= {MIN_PHONE_DIGITS}",
        cells="count(*)",
    )


def value_overlap(tables: Tables) -> DataFrame:
    """Compute the containment ratio for each ordered pair of columns that share values.

    Values are grouped by the set of columns that contain them, encoded as a bitset of 64-bit words.
    Only those few sets, whose size is bounded by the schema, are exploded into pairs.
    """
    columns = [
        (table, c) for table, names in all_string_columns(tables).items() for c in names
    ]
    column_ids = {key: {"number": str(index)} for index, key in enumerate(columns)}
    bitset_words = {
        f"word_{i}": f"bit_or(IF(number DIV 64 = {i}, shiftleft(1L, number % 64), 0))"
        for i in range(len(columns) // 64 + 1)
    }
    cells = melt(tables, traits=lambda *key: column_ids[key])
    normalized = cells.selectExpr("number", f"{trim_and_lower('value')} AS folded")
    values = summarize(
        normalized, [f"{hash_if_too_long('folded')} AS value"], **bitset_words
    )
    is_bit_set = f"bit_get(array({', '.join(bitset_words)})[i DIV 64], i % 64) = 1"
    matching_columns = (
        f"filter({string_array(map('.'.join, columns))}, (name, i) -> {is_bit_set})"
    )
    pairs = (
        summarize(values, list(bitset_words), n_values="count_if(value != '')")
        .selectExpr("n_values", f"{matching_columns} AS holders")
        # With a plain explode, Spark would infer a filter on holders and run it on every value.
        .selectExpr("*", "explode_outer(holders) AS column_a")
        .selectExpr("*", "explode_outer(holders) AS column_b")
    )
    cardinality = (
        "max(IF(column_a = column_b, shared_values, NULL)) OVER (PARTITION BY column_a)"
    )
    return (
        summarize(pairs, ["column_a", "column_b"], shared_values="sum(n_values)")
        .selectExpr(
            "column_a", "column_b", f"{cardinality} AS values_a", "shared_values"
        )
        .filter("column_a != column_b AND shared_values > 0")
        .selectExpr("*", "shared_values / values_a AS containment")
    )


def length_quantiles(tables: Tables) -> DataFrame:
    """Return each string column's cell count and its maximum, p50, p90 and p99 lengths.

    A histogram of lengths is about as small as a quantile sketch would be, and it is exact.
    """
    histogram = summarize(
        melt(tables), [*COLUMN_KEY, "length(value) AS length"], n="count(*)"
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY table_name, column_name) AS cells",
        "sum(n) OVER (PARTITION BY table_name, column_name ORDER BY length) AS up_to",
    )
    quantiles = {
        f"p{percent}": f"min(length) FILTER (WHERE up_to * 100 >= cells * {percent})"
        for percent in (50, 90, 99)
    }
    return summarize(
        cumulative, [*COLUMN_KEY, "cells"], longest="max(length)", **quantiles
    )


def estimate_distinct_counts(tables: Tables, plan: Plan) -> DataFrame:
    """Estimate distinct counts of the classified columns by PII type, per table and in total.

    The totals merge the tables' HyperLogLog sketches, so the data is scanned once and not shuffled.
    """
    sketches = summarize(
        melt_with_plan(tables, plan.classified()),
        ["pii_type", "table_name"],
        cells="count(*)",
        # Hash the values first, because the sketch would otherwise skip empty strings.
        sketch=f"hll_sketch_agg(xxhash64(value), {_SKETCH_PRECISION})",
    )
    return (
        sketches.groupingSets(
            [["pii_type", "table_name"], ["pii_type"]], "table_name", "pii_type"
        )
        .agg(
            F.sum("cells").alias("cells"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .fillna({"table_name": ALL})
    )


def heavy_hitters(df: DataFrame, item_col: str, share: float) -> DataFrame:
    """Find items that make up about ``share`` of the rows or more, using a fixed-size sketch.

    Every item with a frequency of at least ``share`` is reported, and none below half of it. Each
    row has the item's count ``estimate`` and the exact ``total`` row count.
    """
    if not 0.002 <= share <= 1:
        raise ValueError("the sketch resolves shares from 0.002 to 1")
    top_k = f"approx_top_k({quoted(item_col)}, {int(2 / share)}, {_TRACKED_ITEMS})"
    return (
        df.selectExpr(f"{top_k} AS top", "count(*) AS total")
        .selectExpr(f"inline(top) AS ({quoted(item_col)}, estimate)", "total")
        .filter(f"estimate >= total * {share * 0.75}D")
    )


def estimate_span_rates(
    tables: Tables,
    columns: Columns,
    finder: SpanFinder,
    row_key: Sequence[str],
    sample_size: int = 10_000,
) -> DataFrame:
    """Estimate the fraction of each column's cells that contain a span, from a uniform sample.

    ``row_key`` must uniquely identify rows. It determines the sample, so results are reproducible.
    """
    cells = melt(tables, columns, row_key)
    counts = materialize(summarize(cells, COLUMN_KEY, cells="count(*)"))
    with Scratch(cells.sparkSession) as scratch:
        sample = scratch.stage(sample_cells(cells, row_key, counts, sample_size))
        rates = summarize(
            finder.find(sample, "value", row_key),
            COLUMN_KEY,
            sampled="count(*)",
            share_estimate=f"avg(double({segments.span_count('segments')} > 0))",
        )
        estimates = beside(
            column_frame(cells.sparkSession, columns), counts, materialize(rates)
        )
    return estimates.fillna({"cells": 0, "sampled": 0})
