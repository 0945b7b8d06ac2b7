"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000).

All operations are vectorized, so every phrase in a benchmark is searched in a single batch.
"""

import numpy as np

from understudy.llm.arrays import run_start_mask


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end in a unique smallest symbol.

    Uses prefix doubling. Each pass sorts only the suffixes that are still tied.
    """
    order = np.arange(len(text))
    tied = np.arange(len(text))
    rank = text.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length *= 2
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self._words[positions >> 6] & self._masks(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        lower_bits = self._words[word_indices] & (self._masks(positions) - 1)
        return self._ones_before[word_indices] + np.bitwise_count(lower_bits)

    @staticmethod
    def _masks(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree stored level by level as a wavelet matrix (Claude and Navarro, 2012).

    Each level partitions the symbols by one bit, least significant first, so the leaves are sorted.
    Tracing a position down to its leaf therefore gives its symbol's rank plus the number of smaller
    symbols. This is the LF mapping used by both backward search and locate queries.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            left = symbols.compress(~bits)
            self._levels.append((BitVector(bits), len(left)))
            symbols = np.concatenate([left, symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each symbol's occurrences before its position, plus all smaller symbols.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, (bits, n_left) in enumerate(self._levels):
            goes_right = (
                bits.get(positions) if symbols is None else (symbols >> level) & 1
            )
            n_ones = bits.rank(positions)
            positions = np.where(goes_right, n_left + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """A phrase search index over non-negative symbols that does not retain the original sequence.

    Stores the Burrows-Wheeler transform as a wavelet tree, and samples the suffix array at every
    ``sample_rate``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols + 1, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._n_rows = len(text)
        self._n_symbols = int(text.max())
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[start:start + length]``.

        Returns the first matching suffix array row and the number of matches for each phrase.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._n_rows)
        n_matched = 0
        while len(active := np.flatnonzero((low < high) & (lengths > n_matched))):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            in_alphabet = (symbol >= 0) & (symbol < self._n_symbols)
            low[active] = (
                self._transform.sorted_rank(low[active], symbol + 1) * in_alphabet
            )
            high[active] = (
                self._transform.sorted_rank(high[active], symbol + 1) * in_alphabet
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by stepping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            sampled = self._sampled.get(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._transform.sorted_rank(rows[~sampled])
            steps += 1
        return positions
