"""A generative label model for noisy voters (labelling functions) with correlated errors.

Each example has a latent label, and each voter either flags it or abstains. A voter's probability
of flagging depends on the label and on the vote of at most one other voter. These dependencies form
the forest that maximises conditional mutual information (Chow and Liu, 1968; Friedman et al.,
1997), so two highly correlated voters are not counted as independent evidence.

Expectation-maximisation (EM) learns both the forest and the probabilities. Examples with the same
votes are interchangeable, so fitting on vote pattern counts is exact for a corpus of any size.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7

# Pseudocounts that keep probabilities away from 0 and 1: per contingency cell, and for label 1.
_CELL_PRIOR = 0.125
_POSITIVE_PRIOR = 0.1


@dataclass(frozen=True)
class CorrelatedVotes:
    """A fitted label model. All arrays have one entry per voter.

    Attributes:
        prior: the fraction of examples with label 1.
        parents: the index of the voter that each voter depends on, or -1.
        chances: the probability of a flag, given the label and the parent's vote.
        precisions: the estimated fraction of a voter's flags that are correct.
        recalls: the estimated fraction of positive examples that a voter flags.
        correlations: the within-label correlation of a voter with its parent, or 0 if it has none.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    precisions: np.ndarray
    recalls: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        unlabelled_counts: np.ndarray,
        labelled_counts: np.ndarray,
    ) -> "CorrelatedVotes":
        """Fit the model to distinct binary vote patterns and their counts.

        Agreement between voters can come from the label or from correlated errors, and EM tends to
        stay near its initialisation. It is therefore run twice: from posteriors that increase with
        the number of flags, and from the best independent-voter model. The better fit is returned.

        Args:
            votes: one row per vote pattern and one column per voter.
            unlabelled_counts: the number of unlabelled examples with each pattern.
            labelled_counts: the number with label 0 and label 1, in two columns. May be all zeros.
        """
        # Each dependency adds two parameters, penalised by the Bayesian information criterion (BIC).
        bic_penalty = np.log(unlabelled_counts.sum() + labelled_counts.sum() + np.e)

        def run_em(
            posteriors: np.ndarray, dependency_penalty: float
        ) -> "CorrelatedVotes":
            for _ in range(_MAX_ITERATIONS):
                expected_counts = labelled_counts + unlabelled_counts[
                    :, None
                ] * np.stack([1 - posteriors, posteriors], axis=1)
                model = cls._most_likely(votes, expected_counts, dependency_penalty)
                posteriors, prev_posteriors = model.posteriors(votes), posteriors
                if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
                    break
            return model

        def score_model(model: "CorrelatedVotes") -> float:
            log_probs = model._log_chances(votes)
            log_likelihood = (
                labelled_counts * log_probs
            ).sum() + unlabelled_counts @ np.logaddexp(*log_probs.T)
            return log_likelihood - bic_penalty * (model.parents >= 0).sum()

        heuristic_posteriors = 1 - 0.99 * 0.6 ** votes.sum(axis=1)
        initial_posteriors = (
            run_em(heuristic_posteriors, np.inf).posteriors(votes),
            heuristic_posteriors,
        )
        return max(
            (run_em(initial, bic_penalty) for initial in initial_posteriors),
            key=score_model,
        )

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_probs = self._log_chances(votes)
        return np.exp(log_probs[:, 1] - np.logaddexp(*log_probs.T))

    def _log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of votes with label 0 and with label 1."""
        parent_votes = votes[:, self.parents] * (self.parents >= 0)
        flag_probs = self.chances[np.arange(len(self.parents)), :, parent_votes]
        log_probs = np.log(
            np.where(votes[:, :, None] > 0, flag_probs, 1 - flag_probs)
        ).sum(axis=1)
        return log_probs + np.log([1 - self.prior, self.prior])

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, expected_counts: np.ndarray, dependency_penalty: float
    ) -> "CorrelatedVotes":
        one_hot = np.stack([1 - votes, votes]).astype(float)
        # tables[i, j, y, a, b]: count of examples with label y where voter i voted a and j voted b.
        tables = (
            np.einsum(
                "ny,ani,bnj->ijyab", expected_counts, one_hot, one_hot, optimize=True
            )
            + _CELL_PRIOR
        )
        marginal_i = tables.sum(axis=4, keepdims=True)
        marginal_j = tables.sum(axis=3, keepdims=True)
        totals = marginal_i.sum(axis=3, keepdims=True)
        mutual_info = (
            tables * np.log(tables * totals / (marginal_i * marginal_j))
        ).sum(axis=(2, 3, 4))
        parents = _maximum_spanning_forest(mutual_info - dependency_penalty)

        voters = np.arange(len(parents))
        marginal_counts = marginal_i[voters, voters]
        joint_counts = np.where(
            parents[:, None, None, None] >= 0, tables[voters, parents], marginal_counts
        )
        flag_counts = marginal_counts[:, :, 1, 0]
        label_counts = marginal_counts.sum(axis=(2, 3))
        return cls(
            prior=float(
                (expected_counts[:, 1].sum() + _POSITIVE_PRIOR)
                / (expected_counts.sum() + 1)
            ),
            parents=parents,
            chances=joint_counts[:, :, 1] / joint_counts.sum(axis=2),
            precisions=flag_counts[:, 1] / flag_counts.sum(axis=1),
            recalls=flag_counts[:, 1] / label_counts[:, 1],
            correlations=_pooled_correlations(joint_counts),
        )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent, or -1 for roots, using Prim's algorithm on positive-gain edges."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    is_unvisited = np.ones(len(gains), bool)
    while is_unvisited.any():
        next_node = np.where(is_unvisited, best_gains, -1).argmax()
        is_unvisited[next_node] = False
        is_better = is_unvisited & (gains[next_node] > best_gains)
        parents[is_better], best_gains[is_better] = (
            next_node,
            gains[next_node, is_better],
        )
    return parents


def _pooled_correlations(tables: np.ndarray) -> np.ndarray:
    totals = tables.sum(axis=(2, 3))
    covariances = (np.linalg.det(tables) / totals).sum(axis=1)
    voter_variances, parent_variances = (
        (tables.sum(axis=axis).prod(axis=2) / totals).sum(axis=1) for axis in (3, 2)
    )
    return covariances / np.sqrt(voter_variances * parent_variances)
