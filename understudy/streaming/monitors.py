"""Running aggregates over a deduplicated change feed, counting each change exactly once."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from understudy.functions import segments
from understudy.functions.patterns import PII_TYPES
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.operators.cells import extract_cell_originals
from understudy.operators.frames import summarize
from understudy.operators.prose import SpanFinder
from understudy.operators.reports import ORIGINAL_KEY, with_pseudonym
from understudy.plans.treatments import ColumnTreatments
from understudy.sources.batches import AppendOnlyTable
from understudy.streaming.feed import CHANGE_ID, DeduplicatedStreamJob

CHANGED_AT = "changed_at"


class RunningAggregateJob(DeduplicatedStreamJob):
    """Base job that stores per-batch aggregates in ``<folder>/totals`` and merges them on read."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pseudonymizer: Pseudonymizer | None = None,
    ):
        super().__init__(spark, folder, pseudonymizer)
        self._totals = AppendOnlyTable(spark, f"{folder}/totals")

    @abstractmethod
    def totals_of(self, changes_df: DataFrame) -> DataFrame:
        """Aggregate a batch of changes into one row per key."""

    @abstractmethod
    def merge(self, totals_df: DataFrame) -> DataFrame:
        """Merge partial aggregates by key."""

    def store(self, changes_df: DataFrame, batch_label: str) -> None:
        self._totals.add(batch_label, self.totals_of(changes_df))

    def result(self) -> DataFrame:
        return self.merge(self._totals.read())


class DailySpanCountJob(RunningAggregateJob):
    """Counts PII spans in a text column and the changes containing at least one.

    Counts are grouped by ``change_date`` and ``pii_type``.
    """

    _KEY = ("change_date", "pii_type")

    def __init__(
        self, spark: SparkSession, folder: str, text: str, span_finder: SpanFinder
    ):
        super().__init__(spark, folder)
        self._text = text
        self._finder = span_finder

    def totals_of(self, changes_df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{pii_type}', {segments.span_count('segments', pii_type)}"
            for pii_type in PII_TYPES
        )
        counts_df = self._finder.find(changes_df, self._text, [CHANGE_ID]).selectExpr(
            f"to_date({CHANGED_AT}) AS change_date",
            f"stack({len(PII_TYPES)}, {stack_args}) AS (pii_type, n_spans)",
            "1 AS n_changes",
        )
        return self.merge(counts_df.filter("n_spans > 0"))

    def merge(self, totals_df: DataFrame) -> DataFrame:
        return summarize(
            totals_df, self._KEY, n_spans="sum(n_spans)", n_changes="sum(n_changes)"
        )


class PseudonymRegistryJob(RunningAggregateJob):
    """Maintains a registry of the original values in classified columns.

    Each entry records the pseudonym, first and last seen timestamps, and occurrence count.

    The registry contains raw PII, so its folder needs the same access controls as the source data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        treatments: ColumnTreatments,
        pseudonymizer: Pseudonymizer,
    ):
        super().__init__(spark, folder, pseudonymizer)
        self._treatments = treatments
        self._pseudonyms = pseudonymizer

    def totals_of(self, changes_df: DataFrame) -> DataFrame:
        originals_df = summarize(
            extract_cell_originals(changes_df, self._treatments, [CHANGED_AT]),
            ORIGINAL_KEY,
            first_seen=f"min({CHANGED_AT})",
            last_seen=f"max({CHANGED_AT})",
            occurrences="count(*)",
        )
        return with_pseudonym(originals_df, self._pseudonyms)

    def merge(self, totals_df: DataFrame) -> DataFrame:
        merged_df = summarize(
            totals_df,
            [*ORIGINAL_KEY, "pseudonym"],
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
            occurrences="sum(occurrences)",
        )
        return merged_df.select(totals_df.columns)
