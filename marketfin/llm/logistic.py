"""A small logistic regression for bounded samples held in memory."""

from __future__ import annotations

import numpy as np


def fit_weights(x: np.ndarray, y: np.ndarray | None = None, weight: np.ndarray | None = None,
                ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights that minimise the mean logistic loss of ``x`` with labels ``y`` (0 or
    1; all 1 if None) plus ``ridge`` times their squared length, by Newton steps."""
    y = np.ones(len(x)) if y is None else y
    weight = np.full(len(x), 1 / max(len(x), 1)) if weight is None else weight / weight.sum()
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(z, float) / 2))
