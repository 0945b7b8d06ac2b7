"""Shard rows along a Hilbert curve over their metadata columns to enable data skipping.

Rows that are close on the curve are close in every dimension. Each curve segment therefore covers a
narrow range of every dimension, so a filter on any of them can prune most files by min/max values.
"""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from understudy.concurrency import map_concurrently
from understudy.functions.expressions import column
from understudy.llm.frames import with_global_rank
from understudy.sources.files import Files
from understudy.sources.workspace import Scratch, store

_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")

Ranges = Mapping[str, tuple[Any, Any]]


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Map each column of coordinates below ``2 ** bits`` to its Hilbert index (Skilling, 2004)."""
    axes = coordinates.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_bit_set = (axis & level) != 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_mask = np.zeros(axes.shape[1], np.int64)
    for level in levels:
        flip_mask ^= np.where(axes[-1] & level, level - 1, 0)

    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes ^ flip_mask:
            index = index << 1 | (axis >> bit) & 1
    return index


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    tie_breakers: Sequence[str],
    n_shards: int,
    size_column: str | None = None,
    bits: int = 8,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot``, the gapless index within a shard.

    Each dimension is bucketed by exact quantiles, so skewed numbers and strings are distributed
    evenly, with nulls first. Rows are sorted along the curve and split into contiguous ranges. A
    frequent value or bucket can span shards like any other.

    Rows with the same curve index are ordered by the tie breakers. Remaining ties get adjacent
    positions in arbitrary order. Small inputs may leave some shards empty, and an empty input
    returns an empty result.

    Args:
        df: the rows to shard. Pass only narrow columns if you just need the assignments.
        dimensions: the columns that readers will filter on, of any sortable atomic type.
        tie_breakers: columns that distinguish rows, such as an id.
        n_shards: the number of shards, which are numbered from 0.
        size_column: if given, shards are balanced by the sum of this column, to within their
            largest row. Sizes that are null or below 1 count as 1. If omitted, shard row counts
            differ by at most one.
        bits: each dimension has ``2 ** bits`` buckets.
        scratch: holds the intermediate tables backing the result; see ``frames.stored``.
    """
    if not 0 < bits * len(dimensions) < 64:
        raise ValueError("the dimensions must have between 1 and 63 bits in all")

    @F.arrow_udf("long")
    def compute_curve_index(*buckets: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([axis.to_numpy() for axis in buckets]), bits)
        )

    buckets = map_concurrently(
        df.sparkSession, dimensions, lambda name: _quantile_bucket(df, name, bits)
    )
    size = F.greatest(column(size_column), F.lit(1)) if size_column else F.lit(1)
    keyed_df = df.select(
        F.struct(*map(column, df.drop(*_OUTPUT_COLUMNS).columns)).alias("row"),
        compute_curve_index(*buckets.values()).alias("curve_index"),
        F.struct(*map(column, tie_breakers)).alias("tie"),
        size.cast("long").alias("size"),
    )
    keyed_df, total = with_global_rank(
        keyed_df, ["curve_index", "tie"], "size", scratch
    )

    # Assign each row to the shard containing the midpoint of its cumulative size range.
    shard = f"int(CAST(2 * before + size AS decimal(20)) * {n_shards} DIV {2 * max(total, 1)})"
    keyed_df = keyed_df.withColumn("shard", F.expr(shard))
    shard_offsets = F.broadcast(
        keyed_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    return keyed_df.join(shard_offsets, "shard").selectExpr(
        "row.*", "curve_index", "shard", "rank - first_rank AS slot"
    )


def write_shards(
    df: DataFrame, dimensions: Sequence[str], folder: str, file_rows: int = 250_000
) -> DataFrame:
    """Write the result of ``assign_shards`` to ``<folder>/shards``, sorted by slot.

    Each file holds up to ``file_rows`` consecutive slots of one shard, so large shards are written
    in parallel and their files can be pruned individually.

    Returns the manifest, which is written last. It has one row per ``shard`` and ``file``, with
    ``first_slot``, ``n_rows`` and each dimension's minimum (``least``) and maximum (``greatest``).
    An empty input produces no shard files.
    """
    parts = df.repartition("shard", F.expr(f"slot DIV {file_rows}"))
    writer = parts.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", file_rows
    )
    writer.partitionBy("shard").parquet(f"{folder}/shards")
    shards_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/shards")
    Files(df.sparkSession).write_json(
        f"{folder}/schema.json", shards_df.schema.jsonValue()
    )
    file = shards_df.metadataColumn("_metadata")["file_name"].alias("file")
    manifest = shards_df.groupBy("shard", file).agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("n_rows"),
        F.struct(*(F.min(column(name)).alias(name) for name in dimensions)).alias(
            "least"
        ),
        F.struct(*(F.max(column(name)).alias(name) for name in dimensions)).alias(
            "greatest"
        ),
    )
    return store(manifest, f"{folder}/manifest")


def shards_to_read(manifest: DataFrame, ranges: Ranges) -> list[int]:
    """Return the shards that may contain rows within every dimension's inclusive range."""
    shards = _prune_manifest(manifest, ranges).select("shard").distinct()
    return sorted(row["shard"] for row in shards.collect())


def read_shards(spark: SparkSession, folder: str, ranges: Ranges) -> DataFrame:
    """Read the rows within every dimension's inclusive range. Nulls never match a range.

    Only files that remain after manifest pruning are opened, and only their names are collected.
    """
    schema = StructType.fromJson(Files(spark).read_json(f"{folder}/schema.json"))
    files = _prune_manifest(spark.read.parquet(f"{folder}/manifest"), ranges).select(
        "shard", "file"
    )
    paths = [f"{folder}/shards/shard={shard}/{file}" for shard, file in files.collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    df = (
        spark.read.schema(schema).option("basePath", f"{folder}/shards").parquet(*paths)
    )
    for name, (low, high) in ranges.items():
        df = df.filter(column(name).between(low, high))
    return df


def _prune_manifest(manifest: DataFrame, ranges: Ranges) -> DataFrame:
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            (F.col("least")[name] <= high) & (F.col("greatest")[name] >= low)
        )
    return manifest


def _quantile_bucket(df: DataFrame, dimension: str, bits: int) -> Column:
    """Return each value's quantile bucket, based on the mid-rank of the rows with that value."""
    counts = (
        df.groupBy(column(dimension).alias("value")).count().filter("value IS NOT NULL")
    )
    with Scratch(df.sparkSession) as scratch:
        counts, total = with_global_rank(counts, ["value"], "count", scratch)
        bucket = f"CAST(2 * before + count AS decimal(20)) * {1 << bits} DIV {2 * max(total, 1)}"
        boundaries = sorted(
            counts.groupBy(F.expr(bucket)).agg(F.min("value")).collect()
        )
    if not boundaries:
        return F.lit(0)
    buckets, lower_bounds = (
        F.lit(list(values)) for values in zip(*boundaries, strict=True)
    )
    lower_bounds = lower_bounds.cast(
        f"array<{counts.schema['value'].dataType.simpleString()}>"
    )

    def bisect(index: Column, step: Column) -> Column:
        can_advance = F.get(lower_bounds, index + step) <= column(dimension)
        return F.when(can_advance, index + step).otherwise(index)

    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    return F.coalesce(F.get(buckets, F.aggregate(steps, F.lit(-1), bisect)), F.lit(0))
