"""Gradient descent utilities for the small NumPy models."""

from __future__ import annotations

import numpy as np

_MEAN_MEMORY, _SQUARE_MEMORY = 0.9, 0.99


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimiser that updates the parameter arrays in place.

    See Kingma and Ba, "Adam: A Method for Stochastic Optimization" (2014).
    """

    def __init__(self, parameters: list[np.ndarray], learning_rate: float):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate
            * (1 - _SQUARE_MEMORY**self._steps) ** 0.5
            / (1 - _MEAN_MEMORY**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_MEMORY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MEMORY) * (
                gradient * gradient - second_moment
            )
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
