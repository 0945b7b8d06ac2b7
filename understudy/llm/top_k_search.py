"""Exact top-k inner product search with term-at-a-time scoring.

The queries and corpus are partitioned into blocks of bounded size, and every pair of query and
corpus blocks is processed in a task. The task builds an inverted index of its corpus block,
accumulates each query's weighted postings into a dense score array, and selects the top k. Only
these per-block results are merged.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from understudy.concurrency import run_concurrently
from understudy.llm.arrays import flatten_lists, offsets_to_row_indices, run_start_mask

_HITS_SCHEMA = "query_id long, query_hash long, id long, score long"

# Fixed per-row overhead used when sizing blocks, measured in postings.
_ROW_POSTINGS = 8


def quantize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantize dense vectors into sparse rows of ``id``, ``terms`` and ``weights``.

    Each weight is ``floor(scale * x)``. Vectors that are null or contain a null, infinite or NaN
    component are dropped. Vectors may differ in length; missing components are treated as zero.
    """
    df = vectors.select(
        vectors[id_column].cast("long").alias("id"),
        vectors[vector_column].cast("array<double>").alias("vector"),
    )
    return (
        df.filter("forall(vector, _x -> coalesce(abs(_x) < double('inf'), false))")
        .selectExpr("id", f"transform(vector, _x -> floor({scale} * _x)) AS dense")
        .selectExpr(
            "id",
            "array_compact(transform(dense, (_x, _term) -> if(_x != 0, _term, NULL))) AS terms",
            "array_remove(dense, 0L) AS weights",
        )
    )


def top_k(
    queries: DataFrame, corpus: DataFrame, k: int, postings_per_block: int = 1 << 21
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``score`` for each query's top ``k`` matches.

    Scores are inner products. Every corpus row is a candidate except those with the query's own
    ID; rows that share no terms with the query score 0. Ranks start at 1, and ties are broken by
    ascending ID. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null ID are dropped, and null ``terms`` are treated as empty. Duplicate corpus rows
    are separate candidates. Identical queries are deduplicated, while different queries that share
    an ID are ranked independently. Other columns are ignored, and empty input produces an empty
    result. Scores never overflow silently: the job fails if one of a block's top scores does not
    fit in 64 bits.

    Args:
        queries: DataFrame with ``id`` and equal-length integer arrays ``terms`` and ``weights``.
        corpus: DataFrame with the same columns as ``queries``.
        k: Maximum number of results per query.
        postings_per_block: Approximate block size in postings. Each task holds two blocks.
    """
    spark = corpus.sparkSession
    queries, corpus = _with_hash(queries).distinct(), _with_hash(corpus)
    n_query_blocks, n_corpus_blocks = run_concurrently(
        spark,
        lambda: _n_blocks(queries, postings_per_block),
        lambda: _n_blocks(corpus, postings_per_block),
    )
    min_corpus_blocks = -(-2 * spark.sparkContext.defaultParallelism // n_query_blocks)
    n_corpus_blocks = max(n_corpus_blocks, min_corpus_blocks)

    queries = queries.selectExpr(
        "*",
        f"pmod(hash, {n_query_blocks}) AS query_block",
        f"explode(sequence(0L, {n_corpus_blocks - 1}L)) AS corpus_block",
    )
    corpus = corpus.selectExpr(
        "* EXCEPT (hash)",
        f"explode(sequence(0L, {n_query_blocks - 1}L)) AS query_block",
        f"pmod(hash, {n_corpus_blocks}) AS corpus_block",
    )
    block_keys = ["query_block", "corpus_block"]
    hits = (
        queries.groupBy(block_keys)
        .cogroup(corpus.groupBy(block_keys))
        .applyInArrow(
            lambda query_block, corpus_block: _search_block(
                query_block, corpus_block, k
            ),
            _HITS_SCHEMA,
        )
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "id"
    )
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _with_hash(df: DataFrame) -> DataFrame:
    """Drop rows with a null ID and add a row ``hash``.

    Every column is re-aliased because cogroup drops column references shared by both sides.
    """
    df = df.filter("id IS NOT NULL")
    df = df.selectExpr("bigint(id)", "terms", "weights", "xxhash64(id, terms, weights)")
    return df.toDF("id", "terms", "weights", "hash")


def _n_blocks(df: DataFrame, postings_per_block: int) -> int:
    postings_expr = f"sum(coalesce(array_size(weights), 0) + {_ROW_POSTINGS})"
    return (
        df.selectExpr(f"ceil({postings_expr} / {postings_per_block})").first()[0] or 1
    )


class _InvertedIndex:
    """Maps each term in a block to its posting list of row indices and weights."""

    def __init__(self, table: pa.Table):
        terms, offsets = flatten_lists(table["terms"])
        weights = flatten_lists(table["weights"])[0].astype(np.int64, copy=False)
        order = np.argsort(terms, kind="stable")
        term_starts = np.flatnonzero(run_start_mask(terms[order]))
        self._terms = terms[order[term_starts]]
        self._offsets = np.append(term_starts, len(terms))
        self._rows = offsets_to_row_indices(offsets)[order]
        self._weights = weights[order]
        self._n_rows = len(table)
        self._largest_weight = max(
            int(weights.max(initial=0)), -int(weights.min(initial=0))
        )

    def scores(self, terms: np.ndarray, weights: list[int]) -> np.ndarray:
        """Compute the exact inner product of one query with every indexed row."""
        # Fall back to arbitrary-precision Python integers if int64 could overflow.
        fits_int64 = sum(map(abs, weights)) * self._largest_weight < 1 << 63
        dtype = np.int64 if fits_int64 else object
        starts = self._offsets[np.searchsorted(self._terms, terms, "left")].tolist()
        ends = self._offsets[np.searchsorted(self._terms, terms, "right")].tolist()
        scores = np.zeros(self._n_rows, dtype)
        for start, end, weight in zip(starts, ends, weights, strict=True):
            posting_weights = self._weights[start:end].astype(dtype, copy=False)
            np.add.at(scores, self._rows[start:end], weight * posting_weights)
        return scores


def _search_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    corpus = corpus.sort_by("id")
    ids = corpus["id"].to_numpy()
    index = _InvertedIndex(corpus)
    (terms, offsets), (weights, _) = flatten_lists(queries["terms"]), flatten_lists(
        queries["weights"]
    )
    hit_ids, hit_scores = [], []
    for query_idx, query_id in enumerate(queries["id"].to_pylist()):
        query_slice = slice(offsets[query_idx], offsets[query_idx + 1])
        scores = index.scores(terms[query_slice], weights[query_slice].tolist())
        n_self_matches = np.searchsorted(ids, query_id, "right") - np.searchsorted(
            ids, query_id
        )
        top_idx = _top_k_indices(scores, k + n_self_matches)
        top_idx = top_idx[ids[top_idx] != query_id]
        hit_ids.append(ids[top_idx])
        hit_scores.append(scores[top_idx])
    hit_counts = [len(query_hits) for query_hits in hit_ids]
    return pa.table(
        {
            "query_id": np.repeat(queries["id"].to_numpy(), hit_counts),
            "query_hash": np.repeat(queries["hash"].to_numpy(), hit_counts),
            "id": _concat_int64(hit_ids),
            "score": _concat_int64(hit_scores),
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in linear time. Lower indices win ties."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    above_cutoff = np.flatnonzero(scores > cutoff)
    return np.concatenate(
        [above_cutoff, np.flatnonzero(scores == cutoff)[: k - len(above_cutoff)]]
    )


def _concat_int64(arrays: Iterable[np.ndarray]) -> np.ndarray:
    try:
        return np.concatenate([np.empty(0, np.int64), *arrays]).astype(
            np.int64, copy=False
        )
    except OverflowError:
        raise OverflowError(
            "a score does not fit in 64 bits; scale the weights down"
        ) from None
