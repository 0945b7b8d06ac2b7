"""Exact inference over the tags of many token sequences at once, for code inside tasks.

A tagging scores the sum of ``scores[token, tag]`` and of ``transitions[tag before, tag]``. The last
row of ``transitions`` is for a sequence's first token, which has no tag before it.
"""

import sys
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

# Ship this module with the tasks, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SequenceBatch:
    """Sequences that follow each other in one array of tokens. All advance a token at a time.

    Inside, arrays have a row per tag, and the tokens stand step by step with the longest sequence
    first. So the tokens of a step, and those before them, are slices and need not be gathered.
    """

    def __init__(self, is_first: np.ndarray):
        starts = np.flatnonzero(is_first)
        lengths = np.diff(starts, append=len(is_first))
        firsts = starts[np.argsort(-lengths, kind="stable")]
        widths = (len(starts) - np.cumsum(np.bincount(lengths)))[:-1]
        offsets = np.cumsum(widths) - widths
        steps = np.repeat(np.arange(len(widths)), widths)
        self._tokens = firsts[np.arange(len(steps)) - offsets[steps]] + steps
        self._places = np.empty_like(self._tokens)
        self._places[self._tokens] = np.arange(len(steps))
        self._firsts = slice(len(starts))
        later = zip(pairwise(offsets.tolist()), widths[1:].tolist(), strict=True)
        self._later_steps = [
            (slice(before, before + n), slice(own, own + n))
            for (before, own), n in later
        ]

    def best_tags(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """The tags of each sequence's highest-scoring tagging (Viterbi, 1967)."""
        best = self._by_step(scores)
        moves = transitions[:-1]
        best[:, self._firsts] += transitions[-1, :, None]
        for before, own in self._later_steps:
            best[:, own] += (best[:, None, before] + moves[:, :, None]).max(axis=0)
        tags = best.argmax(axis=0)
        for before, own in reversed(self._later_steps):
            tags[before] = (best[:, before] + moves.take(tags[own], axis=1)).argmax(
                axis=0
            )
        return tags[self._places]

    def pair_chances(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Per token, the chance of each tag before with each own tag, by forward and backward sums.

        A tagging's chance goes with the exponential of its score. Also returns each token's share
        of the logarithm of what the chances of its sequence are divided by.
        """
        scores = self._by_step(scores)
        highest = scores.max(axis=0)
        weights = np.exp(scores - highest)
        moves = np.exp(transitions)[:, :, None]

        # Unlike NumPy's, the built-in sum adds in one order however many sequences there are.
        so_far = moves[-1] * weights
        totals = sum(so_far)
        so_far[:, self._firsts] /= totals[self._firsts]
        earlier = np.zeros((len(moves), len(totals)))
        earlier[-1, self._firsts] = 1
        for before, own in self._later_steps:
            earlier[:-1, own] = so_far[:, before]
            reached = (
                _deterministic_matmul(so_far[:, before], moves[:-1]) * weights[:, own]
            )
            totals[own] = sum(reached)
            so_far[:, own] = reached / totals[own]

        ahead = weights / totals
        backward = moves[:-1].swapaxes(0, 1)
        for before, own in reversed(self._later_steps):
            ahead[:, before] *= _deterministic_matmul(ahead[:, own], backward)

        pairs = earlier.take(self._places, axis=1)[:, None] * moves
        pairs *= ahead.take(self._places, axis=1)
        return pairs.transpose(2, 0, 1), (np.log(totals) + highest)[self._places]

    def _by_step(self, scores: np.ndarray) -> np.ndarray:
        return scores.take(self._tokens, axis=0).T.copy()


def _deterministic_matmul(chances: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """A matrix product that adds in one order, as NumPy does along the outermost axis."""
    return np.multiply(chances[:, None], moves, order="C").sum(axis=0)
