"""Logistic regression over sparse rows, small enough to be trained on the driver."""

from __future__ import annotations

import numpy as np


def fit_logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, target: np.ndarray, size: int, ridge: float = 1e-3, rounds: int = 200) -> np.ndarray:
    """Weights for ``size`` columns and, last, the constant.

    The matrix is given by its entries. Targets are probabilities from 0 to 1.
    Both classes weigh the same in all. Steps are scaled for each column by the
    slopes met so far (Adagrad), so rare columns learn as fast as common ones.
    """
    weights, seen = np.zeros(size + 1), np.full(size + 1, 1e-8)
    positive = max(target.sum(), 1e-9)
    share = np.where(target >= 0.5, 0.5 / positive, 0.5 / max(len(target) - positive, 1e-9))
    for _ in range(rounds if len(target) else 0):
        margin = np.bincount(row, value * weights[column], minlength=len(target)) + weights[-1]
        miss = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target) * share
        slope = np.append(np.bincount(column, value * miss[row], minlength=size) + ridge * weights[:-1] / max(size, 1), miss.sum())
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights
