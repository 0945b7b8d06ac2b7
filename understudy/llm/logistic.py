"""Sparse multinomial logistic regression, trained by FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from understudy.llm.arrays import lengths_to_offsets, offsets_to_row_indices

_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class SparseRows:
    """Examples in compressed sparse row (CSR) format. Features are unique within each row."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sets(cls, rows: Sequence[Sequence[int]]) -> "SparseRows":
        """Build binary rows in which each listed feature has the value 1."""
        features = np.array([feature for row in rows for feature in row], np.int64)
        return cls(
            features,
            np.ones(len(features)),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def concatenated(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        """Concatenate ``parts`` row-wise."""
        if not parts:
            return cls.of_sets([])
        return cls(
            np.concatenate([part.features for part in parts]),
            np.concatenate([part.values for part in parts]),
            lengths_to_offsets(
                np.concatenate([np.diff(part.offsets) for part in parts])
            ),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass(frozen=True)
class Classifier:
    """A linear model that stores only features with nonzero weights.

    Attributes:
        columns: maps each feature to its column in ``weights``, or -1 if it has none.
        weights: one row per class.
        bias: one value per class.
        temperature: the divisor applied to the logits before the softmax.
    """

    columns: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the class probabilities for each row."""
        return _softmax(self._scores(rows) / self.temperature)

    def calibrated(self, rows: SparseRows, labels: np.ndarray) -> "Classifier":
        """Return a copy calibrated by temperature scaling on held-out rows (Guo et al., 2017).

        Labels are smoothed with one pseudo-error so that perfect accuracy on a small sample does
        not cause overconfidence. If ``rows`` is empty, the model is returned unchanged.
        """
        if not len(rows):
            return self
        n_classes = len(self.bias)
        smoothing = 1 / (len(rows) + 1)
        targets = (1 - smoothing) * np.eye(n_classes)[labels] + smoothing / n_classes
        logits = self._scores(rows)
        log_liks = [
            (targets * np.log(_softmax(logits / t) + 1e-300)).sum()
            for t in _TEMPERATURES
        ]
        return replace(self, temperature=float(_TEMPERATURES[np.argmax(log_liks)]))

    def _scores(self, rows: SparseRows) -> np.ndarray:
        columns = self.columns[rows.features]
        active = np.flatnonzero(columns >= 0)
        row_ids = offsets_to_row_indices(np.searchsorted(active, rows.offsets))
        columns, values = columns[active].astype(np.int64), rows.values[active]
        sums = [
            np.bincount(row_ids, coefs[columns] * values, len(rows))
            for coefs in self.weights
        ]
        return np.stack(sums, axis=1) + self.bias


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and an elastic-net penalty.

    Attributes:
        alpha: the learning rate scale.
        beta: damps the learning rate while a weight's accumulated gradients are small.
        l1: the L1 penalty. A weight stays exactly zero until its accumulated gradient exceeds this.
        l2: the L2 penalty, which shrinks nonzero weights.
        epochs: the number of passes over the examples, shuffled with a fixed seed.
        least_updates: small datasets get extra epochs to reach about this many updates.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3
    least_updates: int = 2000

    def fit(self, rows: SparseRows, targets: np.ndarray, n_features: int) -> Classifier:
        """Fit a classifier to ``targets``, the class probabilities of each row."""
        is_seen = np.zeros(n_features, bool)
        is_seen[rows.features] = True
        seen = np.flatnonzero(is_seen)
        feature_to_index = np.cumsum(is_seen) - 1
        bias_index = len(seen)
        linear_terms = np.zeros((len(seen) + 1, targets.shape[1]))
        grad_sq_sums = np.zeros_like(linear_terms)

        rng = np.random.default_rng(0)
        for _ in range(max(self.epochs, self.least_updates // max(len(rows), 1))):
            for row in rng.permutation(len(rows)):
                row_slice = slice(rows.offsets[row], rows.offsets[row + 1])
                active = np.append(
                    feature_to_index[rows.features[row_slice]], bias_index
                )
                values = np.append(rows.values[row_slice], 1)
                linear = linear_terms.take(active, axis=0)
                sq_sum = grad_sq_sums.take(active, axis=0)
                grad_norm = np.sqrt(sq_sum)
                weights = self._weights(linear, grad_norm)
                gradient = np.outer(values, _softmax(values @ weights) - targets[row])
                grad_sq_sums[active] = sq_sum = sq_sum + gradient**2
                sigma = (np.sqrt(sq_sum) - grad_norm) / self.alpha
                linear_terms[active] = linear + gradient - sigma * weights

        weights = self._weights(linear_terms, np.sqrt(grad_sq_sums)).astype(np.float32)
        nonzero = np.flatnonzero(weights[:bias_index].any(axis=1))
        columns = np.full(n_features, -1, np.int32)
        columns[seen[nonzero]] = np.arange(len(nonzero))
        return Classifier(
            columns, np.ascontiguousarray(weights[nonzero].T), weights[bias_index]
        )

    def _weights(self, linear_terms: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear_terms, -self.l1, self.l1) - linear_terms
        return soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
