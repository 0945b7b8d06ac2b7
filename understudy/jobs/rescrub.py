"""Refresh a stored anonymized table when the set of known names grows.

The copy records the span offsets of each text. A later run rescans the source texts with the
additional names and updates only those whose spans have changed. Because it reads from the source,
values are never pseudonymized twice.
"""

import logging

from pyspark.sql import DataFrame

from understudy.functions import segments
from understudy.functions.expressions import quoted
from understudy.jobs.write_back import merge_changes
from understudy.operators.rewriting import Anonymizer, trace_column
from understudy.plans.treatments import ColumnTreatments
from understudy.sources.batches import VersionedTable

log = logging.getLogger(__name__)


class ScrubbedCopy:
    """An anonymized copy of a table with a unique ``key``, whose ``text`` column can be refreshed.

    Alongside the text, it stores ``trace_column(text, part)`` for the parts ``n_spans``,
    ``masked`` and ``offsets`` (a hash of the span offsets).
    """

    def __init__(
        self, table: VersionedTable, key: str, text: str, treatments: ColumnTreatments
    ):
        self.stored = table
        self._key = key
        self._text = text
        self._treatments = treatments

    def initialize(self, source: DataFrame, anonymizer: Anonymizer) -> None:
        """Write the initial version if none exists."""
        if not self.stored.latest():
            self.stored.add(self._noted(source, self._treatments, anonymizer))

    def refresh(self, source: DataFrame, anonymizer: Anonymizer) -> int:
        """Atomically update the texts whose spans have changed and return the updated row count."""
        key = quoted(self._key)
        offsets = trace_column(self._text, "offsets")
        texts = source.select(key, quoted(self._text))
        current = self._noted(
            texts, {self._text: self._treatments[self._text]}, anonymizer
        )
        previous = self.stored.read().selectExpr(key, f"{offsets} AS _before")
        changed = (
            current.join(previous, [self._key])
            .filter(f"{offsets} != _before")
            .drop("_before")
        )
        n_changed = merge_changes(self.stored, changed, self._key)
        log.info("new names changed %d rows of %s", n_changed, self.stored.path)
        return n_changed

    def _noted(
        self, df: DataFrame, treatments: ColumnTreatments, anonymizer: Anonymizer
    ) -> DataFrame:
        segments_col = trace_column(self._text, "segments")
        span_range = "concat(_span.start_pos, '-', _span.end_pos)"
        span_ranges = (
            f"transform({segments.located_spans(segments_col)}, _span -> {span_range})"
        )
        return anonymizer.traced(df, treatments, [self._key]).selectExpr(
            *map(quoted, df.columns),
            f"{segments.span_count(segments_col)} AS {trace_column(self._text, 'n_spans')}",
            f"{segments.masked(segments_col)} AS {trace_column(self._text, 'masked')}",
            f"md5(concat_ws(',', {span_ranges})) AS {trace_column(self._text, 'offsets')}",
        )
