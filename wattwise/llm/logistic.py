"""Logistic regression on a bounded sample that fits the driver."""

from __future__ import annotations

import numpy as np


def top_curvature(rows: np.ndarray, turns: int = 20) -> float:
    """Largest eigenvalue of rows' Gram matrix, by power iteration."""
    vector = np.ones(rows.shape[1], dtype=rows.dtype)
    value = 0.0
    for _ in range(turns):
        vector = rows.T @ (rows @ vector)
        value = float(np.linalg.norm(vector))
        if value == 0:
            return 0.0
        vector /= value
    return value


def fit(
    rows: np.ndarray,
    signs: np.ndarray,
    ridge: float,
    level: np.ndarray | None = None,
    level_weight: float = 0.0,
    turns: int = 200,
) -> np.ndarray:
    """Weights (features x outputs) that minimise mean log(1 + exp(-sign * score)).

    `signs` holds +1 or -1 per row and output, 0 where a row has no say.
    `ridge` penalises squared weights.  `level` holds feature differences whose
    scores should vanish: their mean square counts `level_weight` times.
    """
    signs = signs.astype(rows.dtype)
    weights = np.zeros((rows.shape[1], signs.shape[1]), dtype=rows.dtype)
    if not len(rows):
        return weights
    steep = 0.275 * top_curvature(rows) / len(rows) + ridge
    has_level = level is not None and len(level) > 0
    if has_level:
        steep += 1.1 * level_weight * top_curvature(level) / len(level)
    ahead, before = weights, weights
    for turn in range(turns):
        pull = -signs / (1 + np.exp(np.clip(signs * (rows @ ahead), -30, 30)))
        slope = rows.T @ pull / len(rows) + ridge * ahead
        if has_level:
            slope += level_weight * (level.T @ (level @ ahead)) / len(level)
        before, weights = weights, ahead - slope / steep
        ahead = weights + turn / (turn + 3) * (weights - before)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))
