"""Near-duplicate similarity criteria and the operations on one batch or block of documents."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from understudy.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    flatten_bytes,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from understudy.llm.set_sketch import SetSketch, band_keys
from understudy.llm.words import WHITE_SPACE, split_words

SIGNATURE_FIELDS = "n_shingles long, fingerprint binary, buckets array<long>"
SET_FIELDS = "n_shingles long, registers binary, shingles array<long>"

# Row roles within a block. Passive rows are compared with hub and active rows, not with each other.
HUB, ACTIVE, PASSIVE = 0, 1, 2

# Skip exact verification if a pair's estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class Resemblance:
    """Near-duplicate detection based on the Jaccard similarity of word shingle sets.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    yields a single shingle of all its words. Shingles are compared by their 64-bit hashes.

    Attributes:
        percent: Jaccard similarity threshold as a percentage, from 1 to 99.
        shingle_words: Number of words per shingle.
        band_size: Number of sketch registers per LSH band. A pair becomes a candidate when all
            registers in a band match.
        miss_rate: Probability that a pair exactly at the threshold shares no band. Determines the
            number of bands. The false negative rate drops steeply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent < 100:
            raise ValueError("the least similarity must be between 1 and 99 percent")

    @property
    def n_bands(self) -> int:
        """The minimum number of LSH bands needed to satisfy ``miss_rate``."""
        band_match_prob = (self.percent / 100) ** self.band_size
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

    @property
    def sketch(self) -> SetSketch:
        """A ``SetSketch`` with enough registers for all bands."""
        return SetSketch(self.n_bands * self.band_size)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = split_words(texts, WHITE_SPACE)
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(vocab_hashes, np.uint64)[words.codes]

        # Zero-pad each text so that a short text still fills one shingle.
        n_words = np.diff(words.offsets)
        padding = self.shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(words.offsets[1:], padding), 0)
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for position in range(self.shingle_words):
            hashes = mix64(hashes + padded[position : position + len(hashes)])
        counts = np.maximum(n_words - padding, n_words > 0)
        hashes = hashes[
            concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
        ]

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return hashes[is_first], lengths_to_offsets(is_first)[offsets]

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``SIGNATURE_FIELDS``: each shingle set's size, 128-bit hash and band keys."""
        hashes, offsets = self.shingle_sets(texts)
        buckets = band_keys(self.sketch.registers(hashes, offsets), self.band_size)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        return to_struct_array(
            n_shingles=np.diff(offsets),
            fingerprint=pa.array(fingerprints, pa.binary()),
            buckets=to_list_array(
                buckets.ravel(), np.arange(len(texts) + 1) * self.n_bands
            ),
        )

    def full_sets(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``SET_FIELDS``: each shingle set's size, sketch registers and shingle hashes."""
        hashes, offsets = self.shingle_sets(texts)
        registers = self.sketch.registers(hashes, offsets)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            registers=to_binary_array(
                registers.ravel(), np.arange(len(texts) + 1) * registers.shape[1]
            ),
            shingles=to_list_array(hashes.view(np.int64), offsets),
        )

    def is_likely(
        self,
        sketches: np.ndarray,
        sizes: np.ndarray,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the set pairs that pass both the size filter and the sketch filter."""
        threshold = self.percent / 100
        n_registers = self.sketch.n_registers
        # The second term accounts for the estimate's skew when few registers differ.
        std_error = (
            math.sqrt(threshold * (1 - threshold) / n_registers) + 0.5 / n_registers
        )
        estimates = self.sketch.similarity(sketches, sizes, other_sketches, other_sizes)
        size_mask = 100 * np.minimum(sizes, other_sizes) >= self.percent * np.maximum(
            sizes, other_sizes
        )
        return size_mask & (estimates >= threshold - _STANDARD_ERRORS * std_error)

    def likely_blocks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Pair each set's ``key`` and home ``block`` with each ``partner`` block of a likely match.

        The batch must be sorted by ``task`` and ``role``. Rows within a task are compared unless
        they share a ``component`` or ``met_in`` block, or are already routed to each other's
        ``home`` block. Comparisons are vectorized across tasks: each iteration compares every row
        with the one a given distance ahead.
        """
        columns = ("task", "role", "key", "home", "component", "met_in", "n_shingles")
        tasks, roles, keys, home_blocks, components, met_in, sizes = (
            batch[c].to_numpy() for c in columns
        )
        registers = np.frombuffer(flatten_bytes(batch["registers"])[0], "<u2").reshape(
            len(batch), -1
        )

        # Each row has one flag per distinct home block in its task, stored at
        # flag_base[row] + block_idx[other row].
        task_blocks, block_idx = np.unique(
            [tasks, home_blocks], axis=1, return_inverse=True
        )
        starts, ends = (
            np.searchsorted(task_blocks[0], tasks, side) for side in ("left", "right")
        )
        flag_offsets = lengths_to_offsets(ends - starts)
        flag_base = flag_offsets[:-1] - starts
        is_routed = np.zeros(flag_offsets[-1], bool)

        task_ends = np.searchsorted(tasks, tasks, "right")
        pending = np.flatnonzero(roles != PASSIVE)
        distance = 1
        while len(pending := pending[pending + distance < task_ends[pending]]):
            a, b = pending, pending + distance
            needs_check = (components[a] != components[b]) & (met_in[a] != met_in[b])
            needs_check &= ~(
                is_routed[flag_base[a] + block_idx[b]]
                & is_routed[flag_base[b] + block_idx[a]]
            )
            if needs_check.any():
                a, b = a[needs_check], b[needs_check]
                likely = self.is_likely(registers[a], sizes[a], registers[b], sizes[b])
                a, b = a[likely], b[likely]
                is_routed[flag_base[a] + block_idx[b]] = is_routed[
                    flag_base[b] + block_idx[a]
                ] = True
            distance += 1

        flag_idx = np.flatnonzero(is_routed)
        row_idx = np.searchsorted(flag_offsets, flag_idx, "right") - 1
        partners = task_blocks[1][flag_idx - flag_base[row_idx]]
        return pa.record_batch(
            {"key": keys[row_idx], "block": home_blocks[row_idx], "partner": partners}
        )

    def links(self, table: pa.Table) -> pa.Table:
        """Return edges (``a``, ``b``) between components connected by a verified pair in the block.

        The table must have ``component``, ``role`` and ``SET_FIELDS``. Rows that are already
        connected are not compared, so the result is a forest with fewer edges than input rows.
        """
        table = table.sort_by("role")
        block = _CandidateBlock(table, self)
        components = table["component"].to_numpy().copy()
        sources, targets = [], []
        for row in range(np.searchsorted(table["role"].to_numpy(), PASSIVE)):
            candidates = (
                row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
            )
            for predicate in (block.shares_band, block.is_likely, block.is_verified):
                candidates = (
                    candidates[predicate(row, candidates)]
                    if len(candidates)
                    else candidates
                )
            if merged := list(set(components[candidates].tolist())):
                sources += [components[row]] * len(merged)
                targets += merged
                components[np.isin(components, merged)] = components[row]
        return pa.table(
            {"a": pa.array(sources, pa.int64()), "b": pa.array(targets, pa.int64())}
        )


class _CandidateBlock:
    """Filters for a row's candidates, cheapest first: LSH band, sketch estimate, exact Jaccard."""

    def __init__(self, table: pa.Table, similarity: Resemblance):
        self._resemblance = similarity
        registers, _ = flatten_bytes(table["registers"].combine_chunks())
        self._registers = np.frombuffer(registers, "<u2").reshape(len(table), -1)
        self._buckets = band_keys(self._registers, similarity.band_size)

        hashes, offsets = flatten_lists(table["shingles"])
        encoded = pa.array(hashes).dictionary_encode()
        self._sets = np.split(encoded.indices.to_numpy(), offsets[1:-1])
        self._sizes = np.diff(offsets)
        self._is_marked = np.zeros(len(encoded.dictionary), bool)

    def shares_band(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return (self._buckets[candidates] == self._buckets[row]).any(axis=1)

    def is_likely(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return self._resemblance.is_likely(
            self._registers[row],
            self._sizes[row],
            self._registers[candidates],
            self._sizes[candidates],
        )

    def is_verified(self, row: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        self._is_marked[self._sets[row]] = True
        is_shared = self._is_marked.take(
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        )
        self._is_marked[self._sets[row]] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * overlap >= self._resemblance.percent * (
            self._sizes[row] + sizes - overlap
        )
