"""Estimate labeler reliability from agreement, without ground truth (Dawid and Skene, 1979).

Each labeler votes +1 or -1, or abstains with 0. A vote is correct with a labeler-specific
probability, independently of other labelers. Candidates with the same group and votes are
interchangeable, so expectation-maximisation over their counts is exact for any corpus size.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7

# Weight of the priors, as a number of pseudo-observations.
_PRIOR_STRENGTH = 10
_INITIAL_RATE = 0.3

# Cap each group's positive rate so that only votes can push a posterior above 0.5.
_MAX_RATE = 0.5


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labeler and the positive rate of each group."""

    reliabilities: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        groups: np.ndarray,
        votes: np.ndarray,
        counts: np.ndarray,
        n_groups: int,
        priors: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to rows of ``votes``, each with a group and a candidate count.

        ``priors`` are the initial reliabilities. A labeler that never overlaps with another
        provides no evidence of its reliability and keeps its prior.
        """
        model = cls(priors, np.full(n_groups, _INITIAL_RATE))
        n_votes = counts @ (votes != 0) + _PRIOR_STRENGTH
        n_candidates = np.bincount(groups, counts, n_groups) + _PRIOR_STRENGTH
        for _ in range(_MAX_ITERATIONS):
            expected_true = counts * model.posteriors(groups, votes)
            n_correct = expected_true @ (votes > 0) + (counts - expected_true) @ (
                votes < 0
            )
            reliabilities = np.maximum(
                (n_correct + _PRIOR_STRENGTH * priors) / n_votes, 0.5
            )
            n_true = (
                np.bincount(groups, expected_true, n_groups)
                + _PRIOR_STRENGTH * _INITIAL_RATE
            )
            rates = np.minimum(n_true / n_candidates, _MAX_RATE)
            deltas = np.concatenate(
                [reliabilities - model.reliabilities, rates - model.rates]
            )
            model = cls(reliabilities, rates)
            if np.abs(deltas).max() < _TOLERANCE:
                break
        return model

    def posteriors(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a positive label for each row of votes."""
        log_odds = _logit(self.rates)[groups] + votes @ _logit(self.reliabilities)
        return 1 / (1 + np.exp(-log_odds))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)
