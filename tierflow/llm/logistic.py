"""Sparse logistic regression in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalty: float, differences: np.ndarray | None = None, tie: float = 0.0, steps: int = 600
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise mean log loss + ``penalty`` * sum of absolute weights.

    With ``differences``, each row of which is the features of a text less
    those of its changed twin, also + ``tie`` * mean squared difference of
    their scores. Accelerated proximal gradient; needs both labels, else the
    weights are 0 and the bias says which label there is.
    """
    x, y = features.astype(np.float64), labels.astype(np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    weights = np.zeros(x.shape[1])
    if not 0 < y.sum() < len(y) or not x.shape[1]:
        return weights, bias
    d = differences.astype(np.float64) if differences is not None and len(differences) else np.zeros((0, x.shape[1]))
    pull = 2 * tie / max(len(d), 1)
    bound = 0.25 * (_largest_eigenvalue(x) / len(x) + 1) + pull * _largest_eigenvalue(d)
    step, momentum = 1 / bound, 1.0
    at, at_bias = weights, bias
    for _ in range(steps):
        error = sigmoid(x @ at + at_bias) - y
        slope = x.T @ error / len(x) + pull * (d.T @ (d @ at))
        moved = at - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_bias = at_bias - step * float(error.mean())
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = (momentum - 1) / following
        at, at_bias = new + ahead * (new - weights), new_bias + ahead * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    return weights, bias


def _largest_eigenvalue(x: np.ndarray) -> float:
    """Of ``x.T @ x``, by power iteration, with a margin."""
    if not len(x):
        return 0.0
    v = np.ones(x.shape[1])
    size = 0.0
    for _ in range(20):
        v = x.T @ (x @ v)
        size = float(np.linalg.norm(v))
        if size == 0:
            return 0.0
        v /= size
    return 1.1 * size
