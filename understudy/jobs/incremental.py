"""Incrementally update an anonymized copy of a table, processing only new rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from understudy.functions.expressions import column
from understudy.sources.batches import AppendOnlyTable
from understudy.sources.workspace import Scratch


def append_new_rows(
    source: DataFrame,
    target: AppendOnlyTable,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> int:
    """Transform and append rows whose unique ``key`` is not in the target; return the row count.

    Each row is tagged with the ``run_no`` that added it. The target itself tracks progress, so
    late-arriving rows with low keys are picked up and an interrupted run can be retried without
    creating duplicates. Only key columns are compared; full rows are processed for new keys only.

    New rows tend to cluster in a few files, and ``transform`` may read them more than once, so they
    are selected once, repartitioned evenly across tasks and staged.
    """
    run_no = len(target.labels()) + 1
    observation = Observation()
    with Scratch(source.sparkSession) as scratch:
        if run_no > 1:
            new_keys = source.select(column(key)).join(
                target.read(), [key], "left_anti"
            )
            new_rows = source.join(scratch.stage(new_keys), [key], "left_semi")
            source = new_rows.select(*map(column, source.columns))
        source = scratch.stage(source.repartition(column(key)))
        batch_df = transform(source).withColumn("run_no", F.lit(run_no))
        target.add(
            f"run-{run_no}", batch_df.observe(observation, F.count("*").alias("rows"))
        )
    return observation.get["rows"]
