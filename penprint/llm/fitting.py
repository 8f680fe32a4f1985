"""Numerical helpers shared by the classifiers."""

from collections.abc import Callable

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def minimise(
    loss: Callable[[np.ndarray], float],
    newton_step: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
) -> np.ndarray:
    """Minimise a convex, non-negative loss with Newton's method and a step-halving line search, from zero weights."""
    weights = np.zeros(n_weights)
    while True:
        step = newton_step(weights)
        new_weights = min(
            (weights + step / 2**n_halvings for n_halvings in range(12)), key=loss
        )
        if loss(new_weights) >= loss(weights) * (1 - 1e-6):
            return new_weights
        weights = new_weights
