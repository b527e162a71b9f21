"""Logistic regression on sparse rows, fitted in numpy on bounded training sets."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_sparse(features: np.ndarray, values: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
               size: int, penalty: float = 1e-4, steps: int = 150, rate: float = 0.2) -> tuple[np.ndarray, float]:
    """Weights and intercept for rows whose entries are ``features[bounds[i]:bounds[i + 1]]``."""
    row = np.repeat(np.arange(len(labels)), np.diff(bounds))
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[features] * values, len(labels)) + weights[-1]
        miss = (sigmoid(score) - labels) / len(labels)
        slope = np.append(np.bincount(features, miss[row] * values, size) + penalty * weights[:-1], miss.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn held-back scores into probabilities (Platt scaling)."""
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    spread = float(scores.std()) or 1.0
    high, low = labels.sum(), len(labels) - labels.sum()
    smooth = np.where(labels > 0, (high + 1) / (high + 2), 1 / (low + 2))
    n = len(labels)
    slope, offset = fit_sparse(np.zeros(n, np.int64), scores / spread, np.arange(n + 1), smooth, 1, 1e-3, 400, 0.1)
    return float(slope[0]) / spread, offset
