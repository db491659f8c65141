"""Kernel regression over a grid of settings, fitted for all settings and folds together.

RBF kernels are approximated with Nystrom features: similarities to a few landmark rows, turned so that their
inner products reproduce the kernel.  Rows are then only summed.  One pass gives every fold's second moments,
from which ridge regression is solved exactly, and each step of the support-vector fits is one more pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.operators.learners import nystrom_map


class KernelFeatures:
    """Feature maps of one set of landmarks, one per kernel width, each with a leading constant feature."""

    def __init__(self, landmarks: np.ndarray, gammas: list[float]):
        self.landmarks, self.gammas = landmarks, gammas
        self.maps = [nystrom_map(landmarks, g) for g in gammas]

    def __call__(self, x: np.ndarray) -> list[np.ndarray]:
        sq = (x * x).sum(axis=1)[:, None] + (self.landmarks**2).sum(axis=1) - 2.0 * x @ self.landmarks.T
        sq = np.maximum(sq, 0.0)
        return [np.column_stack([np.ones(len(x)), np.exp(-g * sq) @ m]) for g, m in zip(self.gammas, self.maps)]


def _summed(df: DataFrame, size: int, add, columns: list[str]) -> np.ndarray:
    """Sum over all rows of the vectors that ``add(total, x, y, fold)`` accumulates, combined by Spark."""

    def partial(batches):
        total = np.zeros(size)
        for rows in batches:
            if len(rows):
                add(total, np.vstack(rows.iloc[:, 0].to_numpy()), rows.iloc[:, 1].to_numpy(float), rows.iloc[:, 2].to_numpy())
        k = np.flatnonzero(total)
        yield pd.DataFrame({"k": k.astype(np.int32), "v": total[k]})

    out = np.zeros(size)
    for k, v in df.select(*columns).mapInPandas(partial, "k int, v double").groupBy("k").agg(F.sum("v")).collect():
        out[k] = v
    return out


def fold_moments(df: DataFrame, features: KernelFeatures, folds: int, response: str, fold: str = "fold", col: str = "features"):
    """Per kernel width, an array over folds of ``Z^T Z`` with ``Z`` = constant, kernel features and response."""
    widths = [m.shape[1] + 2 for m in features.maps]
    ends = np.cumsum([0, *[folds * w * w for w in widths]])

    def add(total, x, y, part):
        for phi, start, end, w in zip(features(x), ends, ends[1:], widths):
            sums, z = total[start:end].reshape(folds, w, w), np.column_stack([phi, y])
            for f in np.unique(part):
                sums[f] += z[part == f].T @ z[part == f]

    total = _summed(df, int(ends[-1]), add, [col, response, fold])
    return [total[a:b].reshape(folds, w, w) for a, b, w in zip(ends, ends[1:], widths)]


def ridge_weights(moments: np.ndarray, alpha: float) -> np.ndarray:
    """Weights that minimise squared error plus ``alpha`` times their squared length; the constant is free."""
    penalty = np.diag([0.0, *[alpha] * (len(moments) - 2)])
    return np.linalg.lstsq(moments[:-1, :-1] + penalty, moments[:-1, -1], rcond=None)[0]


def r_squared(moments: np.ndarray, weights: np.ndarray) -> float | None:
    """R2 of a linear fit on the rows behind ``moments``; None if there are no rows or the response is constant."""
    n, total, square = moments[0, 0], moments[0, -1], moments[-1, -1]
    spread = square - total * total / n if n else 0.0
    if spread <= 1e-12 * max(square, 1.0):
        return None
    signed = np.append(weights, -1.0)
    return float(1.0 - max(signed @ moments @ signed, 0.0) / spread)


def tube_weights(
    df: DataFrame, features: KernelFeatures, moments: list[np.ndarray], cs: list[float], held_out: list[int], response: str,
    epsilon: float = 0.1, bend: float = 0.5, steps: int = 40, fold: str = "fold", col: str = "features",
) -> list[np.ndarray]:
    """Support-vector regression weights per kernel width, as an array over penalties and held-out folds.

    Minimises ``|w|^2 / 2 + C * sum(max(|error| - epsilon, 0))``, its corner rounded over ``bend``.  The loss then
    bends by 1 / ``bend`` at most, so the second moments give a matrix that bounds every step, and accelerated
    steps from the ridge solution settle within a few dozen passes.  All settings share each pass.
    """
    fits = [(c, f) for c in cs for f in held_out]
    skip = np.array([f for _, f in fits])
    weights, bounds = [], []
    for sums in moments:
        train = [sums.sum(axis=0) - (sums[f] if f >= 0 else 0.0) for _, f in fits]
        weights.append(np.array([ridge_weights(m, bend / c) for m, (c, _) in zip(train, fits)]))
        free = np.diag([0.0, *[1.0] * (sums.shape[1] - 2)])
        bounds.append(np.array([np.linalg.pinv(m[:-1, :-1] * c / bend + free, hermitian=True) for m, (c, _) in zip(train, fits)]))
    ends = np.cumsum([0, *[w.size for w in weights]])
    ahead, momentum = [w.copy() for w in weights], 1.0
    for _ in range(steps):

        def add(total, x, y, part, at=tuple(ahead)):
            used = part[:, None] != skip
            for phi, w, start, end in zip(features(x), at, ends, ends[1:]):
                miss = phi @ w.T - y[:, None]
                pull = np.sign(miss) * np.clip((np.abs(miss) - epsilon) / bend, 0.0, 1.0)
                total[start:end] += (np.where(used, pull, 0.0).T @ phi).ravel()

        total = _summed(df, int(ends[-1]), add, [col, response, fold])
        grown = (1.0 + np.sqrt(1.0 + 4.0 * momentum**2)) / 2.0
        for g, (w, bound) in enumerate(zip(weights, bounds)):
            slope = total[ends[g] : ends[g + 1]].reshape(w.shape) * np.array([c for c, _ in fits])[:, None]
            slope[:, 1:] += ahead[g][:, 1:]
            new = ahead[g] - np.einsum("kij,kj->ki", bound, slope)
            ahead[g] = new + (momentum - 1.0) / grown * (new - w)
            weights[g] = new
        momentum = grown
    return [w.reshape(len(cs), len(held_out), -1) for w in weights]
