"""Minimize a smooth convex function in few gradient evaluations, as each may run a Spark job."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-3


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
    max_evaluations: int,
) -> np.ndarray:
    """Run L-BFGS (Liu and Nocedal, 1989) from zero and return the best point found.

    ``hessian_diag`` is a rough estimate of the Hessian diagonal, used as a preconditioner. Without
    it, the weights of rare features would lag those of common ones by hundreds of iterations.
    """
    point = np.zeros_like(hessian_diag)
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(point)
    step = -gradient / hessian_diag
    for _ in range(max_evaluations - 1):
        new_loss, new_gradient = loss_and_gradient(point + step)
        if new_loss > loss + _SUFFICIENT_DECREASE * _dot(gradient, step):
            step = step / 4
            continue
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= _TOLERANCE * loss:
            break
        step = -_lbfgs_direction(gradient, history, hessian_diag)
    return point


def _lbfgs_direction(
    vector: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    alphas, scale = [], 1.0
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, vector) / _dot(step, grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        scale = _dot(step, grad_diff) / _dot(grad_diff, grad_diff / hessian_diag)
    vector = scale * vector / hessian_diag
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        vector = (
            vector + (alpha - _dot(grad_diff, vector) / _dot(step, grad_diff)) * step
        )
    return vector


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product whose result, unlike ``np.dot``, is independent of the thread count."""
    return float((a * b).sum())
