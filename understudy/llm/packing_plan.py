"""Plan sequence packing using only the histogram of piece lengths.

Patterns of up to three lengths that fill a sequence exactly are fitted to the histogram by
non-negative least squares (Krell et al., 2021). The repeat counts are rounded, and the remaining
pieces are packed with best-fit decreasing. Time and memory depend on the sequence capacity, not on
the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

_PRICING_STEPS = 24
_GRADIENT_STEPS = 60


@dataclass(frozen=True)
class Pattern:
    """A layout shared by ``repeats`` sequences, with n pieces for each ``(length, n)`` in ``runs``."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[Pattern]:
    """Return packing patterns with exactly one slot for each piece.

    ``histogram[length]`` is the number of pieces of that length, from 0 to the sequence capacity.
    """
    fitted, remaining = round_patterns(*fit_patterns(histogram), histogram)
    return fitted + best_fit_decreasing(remaining)


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return exact-fit patterns, as zero-padded rows of three lengths, and their repeat counts.

    The counts minimize the squared difference between the pieces used and the histogram. Errors are
    weighted by length, since short leftover pieces are easy to pack. There are about
    capacity^2 / 12 patterns. Each column generation step enumerates them all, adds some whose
    gradient is favourable, solves for the active patterns, and drops those with a zero count.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    rng = np.random.default_rng(0)
    patterns = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    for _ in range(_PRICING_STEPS):
        gains = weights * (
            histogram - _count_pieces_used(patterns, repeats, len(histogram))
        )
        gains[1:][histogram[1:] == 0] = -np.inf
        candidates = _generate_candidate_patterns(gains, rng)
        if not len(candidates):
            break
        # The two longest lengths uniquely identify a pattern.
        key_weights = [len(histogram), 1, 0]
        candidates = candidates[
            ~np.isin(candidates @ key_weights, patterns @ key_weights)
        ]
        patterns = np.concatenate([patterns, candidates])
        repeats = _solve_nonnegative_least_squares(
            patterns, np.pad(repeats, (0, len(candidates))), histogram, weights
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def round_patterns(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], np.ndarray]:
    """Round the repeat counts in descending order, capping each by the pieces still available.

    Return the rounded patterns and the histogram of remaining pieces.
    """
    remaining, rounded = histogram.tolist(), []
    order = np.argsort(-repeats, kind="stable")
    for lengths, target_repeats in zip(
        patterns[order].tolist(), repeats[order].tolist(), strict=True
    ):
        runs = tuple(Counter(filter(None, lengths)).items())
        feasible_repeats = min(
            round(target_repeats), *(remaining[length] // n for length, n in runs)
        )
        if feasible_repeats:
            rounded.append(Pattern(runs, feasible_repeats))
            for length, n in runs:
                remaining[length] -= n * feasible_repeats
    return rounded, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Pack pieces with best-fit decreasing, processing sequences with the same layout in one step."""
    capacity = len(histogram) - 1
    # Each entry is (free space, runs, repeats); the list stays sorted.
    sequences: list[tuple[int, tuple, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_pieces = int(histogram[length])
        while n_pieces:
            best_index = bisect_left(sequences, (length,))
            is_new = best_index == len(sequences)
            free, runs, repeats = (
                (capacity, (), n_pieces) if is_new else sequences.pop(best_index)
            )
            n_per_sequence = min(free // length, n_pieces)
            n_filled = min(repeats, n_pieces // n_per_sequence)
            insort(
                sequences,
                (
                    free - n_per_sequence * length,
                    (*runs, (length, n_per_sequence)),
                    n_filled,
                ),
            )
            if repeats > n_filled and not is_new:
                insort(sequences, (free, runs, repeats - n_filled))
            n_pieces -= n_per_sequence * n_filled
    return [Pattern(runs, repeats) for _, runs, repeats in sequences]


def _count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), n_lengths)


def _generate_candidate_patterns(
    gains: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return one error-reducing pattern for each possible longest length, if one exists.

    Scores are randomly perturbed so that patterns do not all compete for the same shorter length.
    """
    capacity = len(gains) - 1
    candidates = []
    for longest in range(-(-capacity // 3), capacity + 1):
        if gains[longest] == -np.inf:
            continue
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        scores = gains[longest] + gains[middle] + gains[remaining - middle]
        best = (scores * rng.uniform(0.01, 1, len(middle))).argmax()
        if scores[best] > 1e-6:
            candidates.append((longest, middle[best], remaining - middle[best]))
    return np.array(candidates, np.int64).reshape(-1, 3)


def _solve_nonnegative_least_squares(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Refine non-negative ``repeats`` using accelerated projected gradient descent."""
    usage_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    columns = np.ascontiguousarray(patterns.T)
    step_sizes = 1 / (weights * usage_counts)[columns].sum(axis=0)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        gains = weights * (
            histogram - _count_pieces_used(patterns, lookahead, len(histogram))
        )
        updated = np.maximum(lookahead + step_sizes * gains[columns].sum(axis=0), 0)
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats
