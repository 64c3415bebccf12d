"""Shared utilities for training classifiers on size-limited samples."""

from collections.abc import Sequence

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


class Adam:
    """Adam optimizer that updates the parameter arrays in place. `forgetting` is 1 - beta2."""

    def __init__(self, parameters: Sequence[np.ndarray], forgetting: float = 0.001):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._forgetting = forgetting
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one update to each parameter with learning rate `rate`."""
        self._steps += 1
        bias_correction = np.sqrt(1 - (1 - self._forgetting) ** self._steps) / (
            1 - 0.9**self._steps
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += self._forgetting * (gradient**2 - second_moment)
            param -= (
                rate * bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
