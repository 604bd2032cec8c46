"""Small linear classifiers in numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def minimise(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Weights after ``steps`` of Adam from zero."""
    weights, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slope = gradient(weights)
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


class Marks:
    """A sparse matrix of ones at the given rows and columns, and zeros elsewhere."""

    def __init__(self, row: np.ndarray, column: np.ndarray, shape: tuple[int, int]):
        self.row, self.column, self.shape = row, column, shape

    def __len__(self) -> int:
        return self.shape[0]

    @property
    def T(self) -> Marks:
        return Marks(self.column, self.row, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, vector[self.column], minlength=self.shape[0])


def with_ones(features: np.ndarray | Marks) -> np.ndarray | Marks:
    if isinstance(features, Marks):
        n, width = features.shape
        return Marks(np.append(features.row, np.arange(n)), np.append(features.column, np.full(n, width)), (n, width + 1))
    return np.column_stack([features, np.ones(len(features))])


def logistic_fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Logistic regression; the last weight is the constant."""
    x = with_ones(features)
    shrink = np.append(np.full(features.shape[1], penalty), 0)
    return minimise(lambda w: x.T @ (sigmoid(x @ w) - labels) / max(1, len(x)) + shrink * w, x.shape[1], steps)
