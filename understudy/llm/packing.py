"""Pack document pieces into as few fixed-size training sequences as possible.

Only the length histogram is collected to the driver. ``packing_plan`` turns it into patterns, each
of which is allocated a range of ranks for every length it uses. A piece's rank among pieces of the
same length therefore determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from understudy.llm.frames import stored
from understudy.llm.packing_plan import Pattern, plan_sequences
from understudy.operators.frames import create_local_frame
from understudy.sources.workspace import Scratch

_ALLOCATIONS_SCHEMA = "length long, first_rank long, n_ranks long, n_each long, first_id long, offset long"

# Fixed overhead per piece, in tokens, when sizing groups.
_ROW_TOKENS = 16


def pack(
    pieces: DataFrame,
    capacity: int = 4096,
    group_tokens: int = 1 << 19,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, replacing existing columns with those names.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of the
    same length are assigned in hash order, so the result does not depend on the partitioning.
    Duplicate rows and rows with a null id are all packed, and empty input gives an empty result.

    Args:
        pieces: DataFrame with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as
            returned by ``tokenization.tokenize_into_pieces``.
        capacity: Maximum number of tokens per sequence.
        group_tokens: Approximate number of tokens per salted group when ranking pieces of the same
            length. Salting avoids skew by spreading a common length across tasks.
        scratch: Storage for the tables backing the result. See ``frames.stored``.
    """
    spark = pieces.sparkSession
    df = stored(pieces.drop("sequence_id", "offset"), "pieces", scratch)
    df = df.selectExpr("struct(*) AS row", "bigint(length) AS length")
    histogram = _length_histogram(df, capacity)

    group_counts = [
        (length, -(-count * (length + _ROW_TOKENS) // group_tokens))
        for length, count in enumerate(histogram.tolist())
        if count
    ]
    groups = create_local_frame(spark, group_counts, "length long, n_groups long")
    allocations = create_local_frame(
        spark, _iter_allocations(plan_sequences(histogram)), _ALLOCATIONS_SCHEMA
    )
    # Safe to broadcast: both tables have a bounded number of rows per length, up to the capacity.
    joined = _rank_within_length(df, F.broadcast(groups)).join(
        F.broadcast(allocations), "length"
    )
    return joined.filter(
        "rank BETWEEN first_rank AND first_rank + n_ranks - 1"
    ).selectExpr(
        "row.*",
        "first_id + (rank - first_rank) DIV n_each AS sequence_id",
        "offset + (rank - first_rank) % n_each * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (_all, _ids) -> concat(_all, _ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
    for length, count in df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _rank_within_length(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each piece a zero-based rank among pieces of the same length."""
    df = df.join(groups, "length").selectExpr(
        "row", "length", "pmod(xxhash64(row.doc_id, row.piece), n_groups) AS salt"
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    base_ranks = (
        df.groupBy("length", "salt")
        .count()
        .select("length", "salt", n_preceding.alias("base"))
    )
    group_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", F.xxhash64("row")
    )
    return (
        df.withColumn("number", F.row_number().over(group_window))
        .join(base_ranks, ["length", "salt"])
        .selectExpr("row", "length", "base + number - 1 AS rank")
    )


def _iter_allocations(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``_ALLOCATIONS_SCHEMA`` rows mapping each length's rank ranges to sequences and offsets."""
    next_rank, first_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, n_per_sequence in pattern.runs:
            n_ranks = n_per_sequence * pattern.repeats
            yield length, next_rank[length], n_ranks, n_per_sequence, first_id, offset
            next_rank[length] += n_ranks
            offset += n_per_sequence * length
        first_id += pattern.repeats
