"""Find overlapping maximal pairs with a bottom-up traversal of the LCP-interval tree.

Two occurrences of a phrase form a maximal pair if both their following and their preceding symbols
differ. They are right-maximal if they lie under different children of an LCP interval (Abouelhoda
et al., 2004). To check left-maximality, each interval groups its positions by left symbol.
"""

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np

from understudy.llm.fm_index import suffix_array


def overlapping_pairs(
    text: np.ndarray, min_length: int, min_ratio: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (first position, distance, length) for maximal pairs that meet the length thresholds.

    The length must be at least ``min_length`` and at least ``min_ratio`` times the distance. Every
    such pair is reported, unless a third occurrence starts between the two. The text must end in a
    unique smallest symbol.
    """
    left = np.roll(text, 1)
    open_intervals: list[tuple[int, _ClassLists]] = []
    for position, symbol, next_lcp in _iter_suffix_leaves(text, left, min_length):
        child = _ClassLists(symbol, position)
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            length, siblings = open_intervals.pop()
            # Merge small into large, so each position is visited at most log2(n) times.
            smaller, child = (
                (child, siblings) if child.size <= siblings.size else (siblings, child)
            )
            for pos_a, pos_b in child.pairs_with(smaller, length // min_ratio, left):
                yield min(pos_a, pos_b), abs(pos_a - pos_b), length
            child.absorb(smaller)
        if next_lcp >= min_length:
            open_intervals.append((next_lcp, child))


def lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and the previous.

    If both have the same left symbol, the value is reducible: their match ends where the previous
    text position's match does. Only irreducible values need direct comparison, which takes
    O(n log n) steps in total (Karkkainen et al., 2009).
    """
    previous = np.empty_like(order)
    left = np.roll(text, 1)
    previous[order] = np.roll(order, 1)
    starts, match_ends = np.flatnonzero(left != left[previous]), np.zeros_like(order)
    n_matched, width = 0, 1
    while len(starts):
        offsets = np.arange(n_matched, n_matched + width)
        window, previous_window = (
            text.take(base[:, None] + offsets, mode="clip")
            for base in (starts, previous[starts])
        )
        mismatches = window != previous_window
        done = mismatches.any(axis=1)
        match_ends[starts[done]] = (
            starts[done] + n_matched + mismatches[done].argmax(axis=1)
        )
        starts, n_matched = starts[~done], n_matched + width
        width = min(2 * width, len(text) // max(len(starts), 1))
    return np.maximum(np.maximum.accumulate(match_ends)[order] - order, 0)


def _iter_suffix_leaves(
    text: np.ndarray, left: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Iterate over (position, left symbol, LCP with the next suffix) in suffix array order.

    Subtrees whose suffixes all have the same left symbol contain no maximal pairs and are skipped.
    """
    order = suffix_array(text)
    lcp, symbols = lcp_array(text, order), left[order]
    subtree_ids = np.cumsum(lcp < min_length)
    is_left_diverse = np.zeros(len(text) + 1, bool)
    is_left_diverse[
        subtree_ids[(lcp >= min_length) & (symbols != np.roll(symbols, 1))]
    ] = True
    leaf_indices = np.flatnonzero(is_left_diverse[subtree_ids])
    columns = (order, symbols, np.roll(lcp, -1))
    return zip(*(column[leaf_indices].tolist() for column in columns), strict=True)


class _ClassLists:
    """The positions in an LCP interval, grouped into one sorted list per left symbol."""

    __slots__ = ("lists", "size")

    def __init__(self, symbol: int, position: int):
        self.lists, self.size = {symbol: [position]}, 1

    def pairs_with(
        self, other: "_ClassLists", max_distance: int, left: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Pair each position in ``other`` with its nearest neighbours per differing left symbol."""
        for symbol, positions in other.lists.items():
            for position in positions:
                for candidate_symbol in self._classes_near(
                    position, max_distance, left
                ):
                    if candidate_symbol != symbol:
                        candidates = self.lists[candidate_symbol]
                        index = bisect(candidates, position)
                        for nearest in candidates[max(index - 1, 0) : index + 1]:
                            if abs(nearest - position) <= max_distance:
                                yield position, nearest

    def absorb(self, other: "_ClassLists") -> None:
        """Merge the positions from ``other`` into this instance."""
        for symbol, positions in other.lists.items():
            merged = self.lists.setdefault(symbol, [])
            for position in positions:
                insort(merged, position)
        self.size += other.size

    def _classes_near(
        self, position: int, max_distance: int, left: np.ndarray
    ) -> Iterator[int]:
        if len(self.lists) <= 2 * max_distance:
            return iter(self.lists)
        nearby = set(
            left[max(position - max_distance, 0) : position + max_distance + 1].tolist()
        )
        return filter(self.lists.__contains__, nearby)
