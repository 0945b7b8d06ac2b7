"""Detect consecutive word-for-word repetition, such as from looping generators or broken scrapers.

A span has period q if and only if it matches itself shifted by q words. A periodic span that cannot
be extended in either direction is therefore a maximal pair at distance q, and needs no further
comparison or extension. Each text is searched in the task that reads it, so there is no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from understudy.llm.frames import with_text_fields
from understudy.llm.maximal_pairs import overlapping_pairs
from understudy.llm.words import WHITE_SPACE, Words, split_words

_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
# Limit the slice size because each symbol encodes a (text, word) pair and must fit in 31 bits.
_SLICE_BYTES, _SLICE_ROWS = 1 << 20, 1024


@dataclass(frozen=True)
class Repetition:
    """Minimum run size: ``least_words`` words and ``least_repeats`` repeats of the smallest period."""

    least_words: int = 6
    least_repeats: int = 4

    def __post_init__(self):
        if self.least_words < 1 or self.least_repeats < 2:
            raise ValueError("a run has at least one word and two repeats")

    @property
    def shortest_pair(self) -> int:
        """Minimum number of words in a run after its first period."""
        periods = range(1, self.least_words + 1)
        return min(max(self.least_words, self.least_repeats * q) - q for q in periods)


def find_runs(documents: DataFrame, thresholds: Repetition = Repetition()) -> DataFrame:
    """Find periodic runs in each ``text`` and add these columns, replacing any with the same name:

    - ``n_words``: the word count. Words are split on ASCII whitespace and compared exactly.
    - ``runs``: each run's zero-based ``start`` word, ``length`` and smallest ``period``, sorted by
      start and then period. Runs may overlap, and a long period may contain nested runs.
    - ``collapsed``: the words left after removing everything past the first period of each run,
      joined by single spaces.

    Rows are processed independently, so duplicate rows and null ids need no special handling. A
    null or blank text has no words and no runs, and collapses to the empty string. Texts of any
    length are searched in full, with memory linear in the length. Empty input gives an empty result.
    """

    def find_batch_runs(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, WHITE_SPACE, lower_case=False)
        starts, periods, lengths = find_word_runs(words, thresholds)
        run_offsets = np.searchsorted(starts, words.offsets)
        relative_starts = starts - words.offsets[offsets_to_row_indices(run_offsets)]
        runs = to_struct_array(start=relative_starts, length=lengths, period=periods)
        return to_struct_array(
            n_words=np.diff(words.offsets),
            runs=to_list_array(runs, run_offsets),
            collapsed=_remove_word_ranges(words, starts + periods, starts + lengths),
        )

    return with_text_fields(
        documents, find_batch_runs, _RUNS_SCHEMA, _SLICE_BYTES, _SLICE_ROWS
    )


def collapse_runs(
    documents: DataFrame, thresholds: Repetition = Repetition()
) -> DataFrame:
    """Replace each text that contains a run with its collapsed form from ``find_runs``.

    All rows are kept. ``n_chars``, if present, is recomputed for modified texts. Other texts and
    all other columns are unchanged.
    """
    with_runs = find_runs(
        documents.select(F.struct("*").alias("row"), "text"), thresholds
    )
    collapsed_row = F.col("row").withField("text", F.col("collapsed"))
    if "n_chars" in documents.columns:
        n_chars = F.length("collapsed").cast(documents.schema["n_chars"].dataType)
        collapsed_row = collapsed_row.withField("n_chars", n_chars)
    output_row = F.when(F.array_size("runs") > 0, collapsed_row).otherwise(F.col("row"))
    return with_runs.select(output_row.alias("row")).select("row.*")


def find_word_runs(
    words: Words, thresholds: Repetition
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start (indexed across all texts), period and length, sorted in that order."""
    # Texts use disjoint symbols and each ends in a unique sentinel, so no pair spans two texts.
    n_texts = len(words.offsets) - 1
    symbols = (
        n_texts
        + offsets_to_row_indices(words.offsets) * len(words.vocabulary)
        + words.codes
    )
    text = np.insert(symbols, words.offsets[1:], np.arange(n_texts)[::-1])

    periods: dict[tuple[int, int], int] = {}
    pairs = overlapping_pairs(
        text, thresholds.shortest_pair, thresholds.least_repeats - 1
    )
    for start, distance, length in pairs:
        if distance + length >= thresholds.least_words:
            span = start, distance + length
            periods[span] = min(distance, periods.get(span, distance))

    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    starts, smallest_periods, lengths = np.array(runs, np.int64).reshape(-1, 3).T.copy()
    sentinel_positions = words.offsets[1:] + np.arange(n_texts)
    return (
        starts - np.searchsorted(sentinel_positions, starts),
        smallest_periods,
        lengths,
    )


def _remove_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    size = len(words.codes) + 1
    deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    keep_mask = np.cumsum(deltas[:-1]) == 0
    remaining_words = to_list_array(
        words.vocabulary.take(words.codes[keep_mask]),
        lengths_to_offsets(keep_mask)[words.offsets],
    )
    return pc.binary_join(remaining_words, pa.scalar(b" ")).view(pa.string())
