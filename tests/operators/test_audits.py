"""Tests that the audits detect problems. All values are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support.samples import assert_same_rows, create_df
from understudy.operators import profiles, reports
from understudy.operators.cells import melt_with_plan
from understudy.operators.prose import SpanFinder
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import AS_NAME, Plan

PEOPLE_SCHEMA = "id int, who string, age int"
PLAN = Plan.of({"t": {"who": AS_NAME}})


def test_sample_mappings_redact_originals_by_default(spark, pseudonyms):
    cells_df = melt_with_plan(
        {"t": create_df(spark, PEOPLE_SCHEMA, (1, "Rui Paz", 30))}, PLAN, ["age"]
    )
    anonymized_df = Anonymizer(pseudonyms).cells(cells_df)
    (row,) = reports.get_earliest_mappings(anonymized_df, pseudonyms, "age").collect()
    assert row.original is None
    assert row.pseudonym


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 500 = 1 THEN -2 ELSE id END"
    items_df = spark.range(400_000).select(
        F.expr(item_expr).cast("string").alias("item")
    )
    ((item, estimate, total),) = profiles.heavy_hitters(
        items_df, "item", 0.005
    ).collect()
    assert (item, total) == ("-1", 400_000)
    assert abs(estimate - 2000) <= 0.0025 * total


def test_span_rate_estimate_is_accurate_on_sorted_input(spark):
    df = spark.range(50_000).selectExpr(
        "id", "IF(id < 10000, 'a@example.org', 'no') AS note"
    )
    estimate_df = profiles.estimate_span_rates(
        {"t": df}, {"t": ["note"]}, SpanFinder(), ["id"]
    )
    ((_, _, n_cells, n_sampled, span_rate),) = estimate_df.collect()
    assert (n_cells, n_sampled) == (50_000, 10_000)
    assert abs(span_rate - 0.2) < 0.03


def test_value_overlap_supports_more_than_64_columns(spark):
    columns = [f"concat('value {i % 129} ', id) AS c{i}" for i in range(130)]
    overlap_df = profiles.value_overlap({"t": spark.range(3).selectExpr(*columns)})
    assert_same_rows(
        overlap_df, [("t.c0", "t.c129", 3, 3, 1.0), ("t.c129", "t.c0", 3, 3, 1.0)]
    )
