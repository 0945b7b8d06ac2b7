"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from understudy.functions.expressions import Sql
from understudy.llm.arrays import (
    to_struct_array,
    release_memory,
    run_start_mask,
    split_batches,
)
from understudy.operators.frames import create_local_frame, summarize
from understudy.sources.workspace import Scratch, create_output_folder, store

# A hash table of one million fixed-width keys takes about 50 MB.
_MAX_BROADCAST_KEYS = 1_000_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a limit.

    The JVM copies each batch into several off-heap buffers, and its allocator retains that memory.
    With Spark's default of 64 MB, this adds hundreds of megabytes to each executor.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def with_text_fields(
    documents: DataFrame,
    compute: Callable[[pa.Array], pa.StructArray],
    fields: str,
    max_bytes: int = 1 << 20,
    most_rows: int = 4096,
) -> DataFrame:
    """Add the columns in ``fields`` by applying ``compute`` to batches of the ``text`` column.

    Only the text is sent to Python, in batches of bounded size. Existing columns with the same
    names are replaced. The generator expression prevents Spark from re-evaluating ``compute`` for
    a downstream filter.
    """
    use_small_batches(documents.sparkSession)
    schema = StructType.fromDDL(fields)

    @F.arrow_udf(schema)
    def compute_text_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(compute, split_batches(batches, max_bytes, most_rows))
        release_memory()

    computed = compute_text_fields(F.col("text").cast("string"))
    return documents.drop(*schema.names).select("*", F.inline_outer(F.array(computed)))


def stored(df: DataFrame, purpose: str, scratch: Scratch | None = None) -> DataFrame:
    """Materialize ``df`` to a table that downstream results can read without recomputing it.

    The table is cleaned up with ``scratch``, if given. Otherwise it remains in the shared folder.
    """
    if scratch is not None:
        return scratch.stage(df)
    return store(df, f"{create_output_folder(df.sparkSession, purpose)}/rows")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a small, materialized table of fixed-width join keys to avoid shuffling text.

    If there are too many keys to broadcast, the join shuffles as usual.
    """
    return F.broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def with_global_rank(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str = "1",
    scratch: Scratch | None = None,
) -> tuple[DataFrame, int]:
    """Add a zero-based ``rank``, and the cumulative ``weight`` of preceding rows as ``before``.

    Also returns the total weight. An unpartitioned window would send every row through one task, so
    each range partition is summed independently and only one row per partition is collected.
    """

    @F.arrow_udf("rank long, before long")
    def rank_locally(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        n_rows = weight_offset = 0
        for batch in batches:
            weights = batch.to_numpy()
            prefix_sums = weight_offset + np.cumsum(weights) - weights
            yield to_struct_array(
                rank=n_rows + np.arange(len(weights)), before=prefix_sums
            )
            n_rows = n_rows + len(weights)
            weight_offset = weight_offset + int(weights.sum())

    sorted_df = df.withColumn("weight", F.expr(weight).cast("long"))
    sorted_df = sorted_df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    columns = {
        "part": F.spark_partition_id(),
        "place": rank_locally.asNondeterministic()("weight"),
    }
    local_ranks = stored(sorted_df.withColumns(columns), "ordered-rows", scratch)

    offsets, n_rows, total = [], 0, 0
    for stats in sorted(
        local_ranks.groupBy("part").agg(F.count("*"), F.sum("weight")).collect()
    ):
        offsets.append((stats[0], n_rows, total))
        n_rows, total = n_rows + stats[1], total + stats[2]
    offsets = create_local_frame(
        df.sparkSession, offsets, "part int, base_rank long, base_weight long"
    )
    ranked_df = local_ranks.join(F.broadcast(offsets), "part").selectExpr(
        *df.columns,
        "base_rank + place.rank AS rank",
        "base_weight + place.before AS before",
    )
    return ranked_df, total


def running_sums(
    df: DataFrame,
    group: str,
    order_by: Sequence[str],
    keep_columns: Sequence[str],
    sum_exprs: Mapping[str, Sql],
    scratch: Scratch,
) -> DataFrame:
    """Return ``group``, ``keep_columns`` and each expression's inclusive running sum per group.

    A window would send an entire group through one task. Instead, rows are range-partitioned
    regardless of group boundaries, and only the last row of each partition is collected to offset
    the next. The group must be a long and the expressions non-negative longs. None may be null.
    """
    names = list(sum_exprs)
    sums_ddl = ", ".join(f"{name} long" for name in names)

    @F.arrow_udf(sums_ddl)
    def compute_local_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_group = last_sums = None
        for batch in batches:
            groups, *columns = (field.to_numpy() for field in batch.flatten())
            values = np.stack(columns)
            if groups[0] == last_group:
                values[:, 0] += last_sums
            totals = values.cumsum(axis=1)
            group_starts = np.maximum.accumulate(
                np.arange(len(groups)) * run_start_mask(groups)
            )
            totals -= (totals - values)[:, group_starts]
            last_group, last_sums = groups[-1], totals[:, -1]
            yield to_struct_array(**dict(zip(names, totals, strict=True)))

    sorted_df = df.repartitionByRange(group, *order_by).sortWithinPartitions(
        group, *order_by
    )
    inputs = F.struct(
        group, *(F.expr(f"bigint({sum_exprs[name]}) AS {name}") for name in names)
    )
    local_sums = compute_local_sums.asNondeterministic()(inputs).alias("_sums")
    staged_df = scratch.stage(
        sorted_df.select(
            group, *keep_columns, F.spark_partition_id().alias("_range"), local_sums
        )
    )

    offsets, offset = [], None
    last_rows = summarize(staged_df, ["_range"], last=f"max(struct({group}, _sums))")
    for partition_id, (last_group, last_sums) in sorted(last_rows.collect()):
        if offset:
            offsets.append((partition_id, *offset))
        previous_sums = offset[1:] if offset and offset[0] == last_group else 0
        offset = (last_group, *np.add(last_sums, previous_sums).tolist())
    offsets = create_local_frame(
        df.sparkSession, offsets, f"_range int, {group} long, {sums_ddl}"
    )
    return staged_df.join(F.broadcast(offsets), ["_range", group], "left").selectExpr(
        group,
        *keep_columns,
        *(f"_sums.{name} + coalesce({name}, 0) AS {name}" for name in names),
    )


def stratified_sample(
    df: DataFrame, stratum: str, content: str, most_rows: int
) -> DataFrame:
    """Sample up to ``most_rows`` distinct (stratum, content) pairs, roughly balanced by stratum.

    Rows are sampled by content hash, so duplicates count once and the result is independent of
    partitioning. The added ``draw`` column is a random sort key that interleaves the strata.
    """
    df = df.select(stratum, content)
    sizes = df.groupBy(stratum).agg(F.approx_count_distinct(content).alias("size"))
    strata = sizes.take(most_rows + 1)
    if len(strata) > most_rows:
        raise ValueError(
            f"a sample of {most_rows} rows cannot hold every value of {stratum}"
        )
    uniform = F.shiftrightunsigned(F.xxhash64(content), 11) / float(1 << 53)
    oversampled_quota = 1.2 * most_rows / max(len(strata), 1) + 10
    sizes = create_local_frame(df.sparkSession, strata, sizes.schema.toDDL())
    return (
        df.join(F.broadcast(sizes), stratum)
        .select(stratum, content, (uniform * F.col("size")).alias("draw"))
        .filter(F.col("draw") < oversampled_quota)
        .distinct()
        .orderBy("draw", stratum)
        .limit(most_rows)
    )
