"""Anonymize a change data capture (CDC) feed and maintain an anonymized replica from it.

Every change has a ``change_id`` that increases in commit order; rows with the same ID are
duplicates. Changes may arrive out of order and more than once.
"""

from abc import abstractmethod
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from understudy.functions.expressions import column, quoted
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import ColumnTreatments
from understudy.sources.batches import AppendOnlyTable, write_if_absent
from understudy.sources.workspace import Scratch
from understudy.streaming.base import StreamJob

CHANGE_ID = "change_id"


def deduplicate_changes(feed_df: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``change_id``.

    The state store retains every ID to handle arbitrarily late changes; the jobs keep that state
    on disk in RocksDB. If lateness is bounded, set a watermark on ``feed_df`` so that older IDs
    are evicted.
    """

    # Streams have no map-side combine, so deduplicate locally to avoid skew from a repeated ID.
    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids, return_index=True)[1]] = True
        return pa.array(is_first)

    prefiltered_df = feed_df.filter(is_first_in_batch.asNondeterministic()(CHANGE_ID))
    if any("spark.watermarkDelayMs" in field.metadata for field in feed_df.schema):
        return prefiltered_df.dropDuplicatesWithinWatermark([CHANGE_ID])
    return prefiltered_df.dropDuplicates([CHANGE_ID])


class DeduplicatedStreamJob(StreamJob):
    """A streaming job that drops redelivered changes before processing."""

    @abstractmethod
    def store(self, changes_df: DataFrame, label: str) -> None:
        """Write the changes not seen in any earlier batch. Must be idempotent, like ``process``."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        return super().start(deduplicate_changes(stream_df), **trigger)

    def process(self, batch_df: DataFrame, label: str) -> None:
        # Reading a stateful batch commits its state, so read it exactly once, even on a replay.
        with Scratch(self.spark) as scratch:
            self.store(scratch.stage(batch_df), label)


class FeedAnonymizationJob(DeduplicatedStreamJob):
    """Appends each anonymized change to ``<folder>/changes`` exactly once, even if it is late.

    Args:
        masked: columns that are also stored in masked form; see ``Anonymizer.table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        treatments: ColumnTreatments,
        anonymizer: Anonymizer,
        masked: Sequence[str] = (),
    ):
        super().__init__(spark, folder, anonymizer.pseudonyms)
        self._changes = AppendOnlyTable(spark, f"{folder}/changes")
        self._treatments = treatments
        self._anonymizer = anonymizer
        self._masked = masked

    def store(self, changes_df: DataFrame, label: str) -> None:
        anonymized_df = self._anonymizer.table(
            changes_df, self._treatments, [CHANGE_ID], self._masked
        )
        self._changes.add(label, anonymized_df)

    def result(self) -> DataFrame:
        return self._changes.read()


class ReplicaAnonymizationJob(StreamJob):
    """Replicates a table as an initial snapshot plus changes, both anonymized before writing.

    Each change has the row key in ``feed_key``, an ``op`` and the row's full after-image. For each
    key, the change with the highest ID wins. Deletes are kept as hidden tombstones so that an
    older, late-arriving change cannot restore a deleted row.

    Args:
        columns: the columns to replicate in addition to ``key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        feed_key: str,
        columns: Sequence[str],
        treatments: ColumnTreatments,
        anonymizer: Anonymizer,
        masked: Sequence[str] = (),
    ):
        super().__init__(spark, folder, anonymizer.pseudonyms)
        self._initial = f"{folder}/initial"
        self._changes = AppendOnlyTable(spark, f"{folder}/changes")
        self._key = key
        self._feed_key = feed_key
        self._columns = [quoted(name) for name in columns]
        self._treatments = treatments
        self._anonymizer = anonymizer
        self._masked = masked

    def initialize(self, snapshot_df: DataFrame) -> None:
        """Write the table's pre-feed snapshot if it is absent. Required before ``result``."""
        initial_df = snapshot_df.select(
            column(self._key),
            F.lit(None).cast("bigint").alias("last_change_id"),
            F.lit(False).alias("is_deleted"),
            *self._columns,
        )
        write_if_absent(self._anonymized(initial_df), self._initial)

    def process(self, batch_df: DataFrame, label: str) -> None:
        changes_df = batch_df.select(
            column(self._feed_key).alias(self._key),
            F.col(CHANGE_ID).alias("last_change_id"),
            F.col("op").eqNullSafe("delete").alias("is_deleted"),
            *self._columns,
        )
        self._changes.add(label, self._anonymized(self._latest(changes_df)))

    def result(self) -> DataFrame:
        replica_df = self.spark.read.parquet(self._initial)
        if self._changes.labels():
            changes_df = self._changes.read()
            unchanged_df = replica_df.join(changes_df, [self._key], "left_anti")
            replica_df = self._latest(changes_df).unionByName(unchanged_df)
        return replica_df.filter("NOT is_deleted").drop("is_deleted")

    def _anonymized(self, df: DataFrame) -> DataFrame:
        return self._anonymizer.table(df, self._treatments, [self._key], self._masked)

    def _latest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Tasks prune before the shuffle, avoiding hot-key skew."""
        window = Window.partitionBy(quoted(self._key)).orderBy(
            F.desc_nulls_last("last_change_id")
        )
        return (
            df.withColumn("_age", F.row_number().over(window))
            .filter("_age = 1")
            .drop("_age")
        )
