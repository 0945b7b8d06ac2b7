import math
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm.support import (
    create_df,
    get_physical_plan,
    query_duckdb,
    collect_row_counts,
)
from understudy.llm import queries, sql
from understudy.llm.top_k_search import quantize_vectors, top_k

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def create_quantized_df(spark, rows):
    return quantize_vectors(
        create_df(spark, rows, VECTORS_SCHEMA), "vec_id", "embedding", 4
    )


def brute_force_top_k(rows, is_query, k):
    valid_rows = [
        (i, tuple(math.floor(4 * x) for x in vector))
        for i, vector in rows
        if None not in (i, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = Counter()
    for query_id, query in {row for row in valid_rows if is_query(row[0])}:
        scored = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in valid_rows
            if i != query_id
        ]
        for rank, (score, i) in enumerate(sorted(scored)[:k], 1):
            hits[query_id, rank, i, -score] += 1
    return hits


@pytest.mark.parametrize("block_postings", [150, 1 << 20])
def test_matches_brute_force_with_ties_and_edge_case_vectors(spark, block_postings):
    rng = random.Random(3)
    values = [0, 0, 0, 0.1, -0.1, 0.3, -0.6]
    rows = [(i, rng.choices(values, k=rng.randint(3, 6))) for i in range(-20, 100)]
    rows += [(i, [0.5, 0.5]) for i in range(100, 150)]
    rows += [
        rows[0],
        rows[1],
        (10, [9.0]),
        (None, [9.0]),
        (200, []),
        (210, [0.25] * 5000),
    ]
    rows += [(220, None), (230, [1.0, None]), (240, [math.nan]), (250, [-math.inf])]
    vectors_df = create_quantized_df(spark, rows)
    hits_df = top_k(vectors_df.filter("id % 10 = 0"), vectors_df, 5, block_postings)
    assert collect_row_counts(hits_df) == brute_force_top_k(
        rows, lambda i: i % 10 == 0, 5
    )
    assert "Cartesian" not in get_physical_plan(
        hits_df
    ) and "Broadcast" not in get_physical_plan(hits_df)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    rows = [(i, [i - 1.0]) for i in range(n_rows)]
    vectors_df = create_quantized_df(spark, rows)
    assert collect_row_counts(top_k(vectors_df, vectors_df, 5)) == brute_force_top_k(
        rows, lambda i: True, 5
    )


def test_raises_on_score_overflow(spark):
    vectors_df = create_quantized_df(spark, [(1, [1e12]), (2, [1e12])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(vectors_df, vectors_df, 1).collect()


def test_accepts_large_components_when_scores_do_not_overflow(spark):
    rows = [(1, [1e12, 0.0]), (2, [0.0, 1e12]), (3, [1.0, 1.0])]
    vectors_df = create_quantized_df(spark, rows)
    hits_df = top_k(vectors_df, vectors_df, 5)
    assert collect_row_counts(hits_df) == brute_force_top_k(rows, lambda i: True, 5)


def test_corpus_search_matches_reference_sql(spark, corpus):
    expected = query_duckdb(
        sql.load_statement("nearest_embeddings"), corpus, "embeddings"
    )
    assert collect_row_counts(queries.search_embeddings(spark, corpus)) == expected
