"""Gradient descent for the small numpy networks of this package."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Adam:
    """Updates weights in place from their gradients."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.first = [np.zeros_like(w) for w in weights]
        self.second = [np.zeros_like(w) for w in weights]

    def step(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        for weight, slope, first, second in zip(self.weights, slopes, self.first, self.second):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            weight -= self.rate * first / (1 - 0.9 ** self.steps) / (np.sqrt(second / (1 - 0.999 ** self.steps)) + 1e-8)
