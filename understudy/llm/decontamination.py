"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Each task splits its documents into shards and builds a word-level index for each. The benchmark is
tokenized once and stored as batches of dictionary-encoded words, which a task loads for all its
shards. The benchmark is never collected or broadcast, and the documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from understudy.llm.fm_index import FmIndex
from understudy.llm.frames import stored, use_small_batches, with_text_fields
from understudy.llm.task_files import open_file
from understudy.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from understudy.sources.workspace import Scratch

_CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
_ENCODED_ITEMS_SCHEMA = "vocabulary array<binary>, codes array<int>, n_words array<long>, item_ids array<string>"
# Per-task benchmark cache limit. Data that does not fit is re-read for each shard.
_MAX_CACHED_BYTES = 128 << 20
_MAX_SHARD_ROWS = 1 << 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Annotate each document with the n-grams of ``window`` words it shares with benchmark items.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. Items
    shorter than the window are matched in full, and items with no words are skipped. The following
    columns are added, replacing any of the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside a match.
    - ``item_ids``: the matched ids, as sorted distinct strings. A null id becomes an empty string.
    - ``spans``: the code point ranges to remove, end exclusive. Overlapping or adjacent matches
      are merged into one span.

    Rows are processed independently, so duplicates and null ids need no special handling. A null or
    empty text has no words. A text over ``shard_bytes`` gets its own shard and is searched in full.
    An empty benchmark produces no matches.

    Args:
        documents: DataFrame with a ``text`` column.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        window: the n-gram length in words.
        shard_bytes: bytes of text per index. Building one takes about 25 times as much memory.
            Larger shards help with a large benchmark, which is searched once per shard. A shard is
            at most one Arrow batch, so also raise ``spark.sql.execution.arrow.maxBytesPerBatch``.
        scratch: storage for the intermediate tables that the result reads; see ``frames.stored``.
    """
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
    )
    use_small_batches(benchmark.sparkSession)
    encoded_items = items.hint("rebalance").mapInArrow(
        _encode_items, _ENCODED_ITEMS_SCHEMA
    )
    batches = _EncodedItemReader(
        stored(encoded_items, "benchmark", scratch).inputFiles()
    )

    def search_shard(texts: pa.Array) -> pa.StructArray:
        shard = _Shard(texts)
        for batch in batches:
            shard.search(batch, window)
        return shard.findings()

    return with_text_fields(
        documents, search_shard, _CONTAMINATION_SCHEMA, shard_bytes, _MAX_SHARD_ROWS
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, preserving all columns."""
    nested = documents.select(F.struct("*").alias("row"), "text")
    annotated = find_contamination(nested, benchmark, window, scratch=scratch)
    return annotated.filter("n_hit = 0").select("row.*")


def cut_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return all documents, with the spans found by ``find_contamination`` removed from the text.

    ``n_chars``, if present, is recomputed when the text changes. Other columns are unchanged.
    """
    nested = documents.select(F.struct("*").alias("row"), "text")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", F.expr("if(n_hit > 0, length(text), row.n_chars)")
        )
    cleaned = remove_spans(
        find_contamination(nested, benchmark, window, scratch=scratch)
    )
    return cleaned.select(row.alias("row")).select("row.*")


def remove_spans(annotated: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by ``find_contamination`` from ``text``. Null text stays null."""
    retained_segments_sql = """zip_with(
        array_prepend(spans.end, 0L),
        array_append(spans.start, bigint(length(text))),
        (_from, _to) -> substring(text, int(_from) + 1, int(_to - _from)))"""
    return annotated.withColumn(
        "text",
        F.expr(
            f"if(array_size(spans) > 0, array_join({retained_segments_sql}, ''), text)"
        ),
    )


def _encode_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each batch of benchmark items as one row of ``_ENCODED_ITEMS_SCHEMA``."""
    for batch in batches:
        words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
        columns = {
            "vocabulary": words.vocabulary,
            "codes": words.codes,
            "n_words": np.diff(words.offsets),
            "item_ids": batch["item_id"],
        }
        yield pa.record_batch(
            {
                name: to_list_array(values, [0, len(values)])
                for name, values in columns.items()
            }
        )


class _EncodedItemReader:
    """A re-iterable, caching reader of ``_ENCODED_ITEMS_SCHEMA`` files. Each task has a copy."""

    def __init__(self, files: list[str]):
        self._files = files
        self._kept: dict[str, list[pa.RecordBatch]] = {}
        self._room = _MAX_CACHED_BYTES

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        for uri in self._files:
            yield from self._kept[uri] if uri in self._kept else self._read(uri)

    def _read(self, uri: str) -> Iterator[pa.RecordBatch]:
        rows = []
        with open_file(uri) as file:
            for row in pq.ParquetFile(file).iter_batches(1, use_threads=False):
                self._room -= row.nbytes
                rows = [*rows, row] if self._room >= 0 else []
                yield row
        if self._room >= 0:
            self._kept[uri] = rows


@dataclass(frozen=True)
class _Windows:
    """N-grams ``symbols[start:start + length]``; ``items`` maps each to its item in the batch."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, window: int, vocabulary: pa.Array) -> "_Windows":
        """Build the windows whose words are all in a shard's ``vocabulary``; no others can match."""
        shard_codes = pc.index_in(batch["vocabulary"].flatten(), vocabulary).fill_null(
            -1
        )
        symbols = shard_codes.take(batch["codes"].flatten()).to_numpy()
        item_offsets = lengths_to_offsets(batch["n_words"].flatten().to_numpy())

        # Split at out-of-vocabulary words and item boundaries, which windows cannot cross.
        oov_positions = np.flatnonzero(symbols < 0)
        segment_starts = np.sort(
            np.concatenate([item_offsets[:-1], oov_positions + 1]), kind="stable"
        )
        segment_sizes = (
            np.sort(np.concatenate([item_offsets[1:], oov_positions]), kind="stable")
            - segment_starts
        )
        segment_starts = segment_starts[segment_sizes > 0]
        segment_sizes = segment_sizes[segment_sizes > 0]
        item_indices = np.searchsorted(item_offsets, segment_starts, "right") - 1
        lengths = np.minimum(np.diff(item_offsets), window)[item_indices]
        counts = np.maximum(segment_sizes - lengths + 1, 0)
        return cls(
            symbols,
            concat_ranges(segment_starts, counts),
            lengths.repeat(counts),
            item_indices.repeat(counts),
        )


class _Shard:
    """A batch of documents with its FM-index and accumulated matches."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._words = words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        # End each document with a sentinel symbol so that no match crosses a document boundary.
        self._index = FmIndex(
            np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        )
        self._end_marks = words.offsets[1:] + np.arange(len(texts))
        self._longest_hit = np.zeros(len(words.codes), np.int64)
        self._item_ids: list[set[str]] = [set() for _ in range(len(texts))]

    def search(self, items: pa.RecordBatch, window: int) -> None:
        windows = _Windows.of(items, window, self._words.vocabulary)
        rows, counts = self._index.search(
            windows.symbols, windows.starts, windows.lengths
        )
        matched = np.flatnonzero(counts)

        # Identical windows share index rows and length, so deduplicate them and locate each once.
        keys = np.stack(
            [rows[matched], windows.lengths[matched], counts[matched]], axis=1
        )
        ngrams, ngram_indices = np.unique(keys, axis=0, return_inverse=True)
        first_rows, lengths, counts = ngrams.T
        positions = self._index.locate(concat_ranges(first_rows, counts))
        doc_indices = np.searchsorted(self._end_marks, positions)
        np.maximum.at(
            self._longest_hit, positions - doc_indices, np.repeat(lengths, counts)
        )

        item_ids_by_ngram: list[set[str]] = [set() for _ in ngrams]
        item_ids = items["item_ids"].flatten().take(windows.items[matched]).to_pylist()
        for ngram_index, item_id in zip(ngram_indices.tolist(), item_ids, strict=True):
            item_ids_by_ngram[ngram_index].add(item_id)
        pairs = np.unique(
            offsets_to_row_indices(lengths_to_offsets(counts)) * len(self._texts)
            + doc_indices
        )
        for pair in pairs.tolist():
            ngram_index, doc_index = divmod(pair, len(self._texts))
            self._item_ids[doc_index] |= item_ids_by_ngram[ngram_index]

    def findings(self) -> pa.StructArray:
        words = self._words
        span_starts, span_ends = self._merged_spans()
        span_offsets = np.searchsorted(span_starts, words.offsets)
        doc_indices = offsets_to_row_indices(span_offsets)
        byte_spans = np.stack([words.starts[span_starts], words.ends[span_ends - 1]])
        start, end = self._code_points(byte_spans, doc_indices)
        return to_struct_array(
            n_words=np.diff(words.offsets),
            n_hit=np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
            item_ids=pa.array(
                [sorted(ids) for ids in self._item_ids], pa.list_(pa.string())
            ),
            spans=to_list_array(to_struct_array(start=start, end=end), span_offsets),
        )

    def _merged_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word index of each merged span."""
        match_starts = np.flatnonzero(self._longest_hit)
        running_max_end = np.maximum.accumulate(
            match_starts + self._longest_hit[match_starts]
        )
        is_span_start = np.isin(match_starts, self._words.offsets)
        is_span_start[:1] = True
        is_span_start[1:] |= match_starts[1:] > running_max_end[:-1]
        return match_starts[is_span_start], running_max_end[np.roll(is_span_start, -1)]

    def _code_points(self, positions: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the shard to code point offsets within their documents."""
        data, doc_offsets = flatten_bytes(self._texts)
        continuation_positions = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        doc_starts = doc_offsets[documents] - np.searchsorted(
            continuation_positions, doc_offsets[documents]
        )
        return (
            positions - np.searchsorted(continuation_positions, positions) - doc_starts
        )
