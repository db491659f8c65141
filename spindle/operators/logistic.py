"""Penalised logistic regressions for many penalties at once, by Newton steps.

A pass over the rows gives loss, gradient and curvature at the present coefficients of every fit that is
still moving.  The penalties are then dealt with on that small quadratic, so a handful of passes serves all fits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.operators.learners import row_blocks
from spindle.operators.prep import WIDTH

#: Sweeps over all coefficients between two exact solutions, and how often both are repeated at most.
_SWEEPS = 3
_ROUNDS = 100


def _newton_pass(blocks: DataFrame, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean logistic loss, its gradient and its Hessian at each row of ``w``, which has the intercept last."""
    m, d = w.shape
    one, other = np.triu_indices(d)

    def partial(batches):
        acc = np.zeros((m, 2 + d + len(one)))
        for batch in batches:
            for x, r in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x, y = np.frombuffer(x).reshape(-1, d - 1), np.frombuffer(r)[:, None]
                x = np.column_stack([x, np.ones(len(x))])
                margin = x @ w.T
                p = 0.5 + 0.5 * np.tanh(0.5 * margin)
                acc[:, 0] += len(x)
                acc[:, 1] += (np.logaddexp(0.0, margin) - y * margin).sum(axis=0)
                acc[:, 2 : 2 + d] += (p - y).T @ x
                acc[:, 2 + d :] += (p * (1.0 - p)).T @ (x[:, one] * x[:, other])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(acc.size, dtype=np.int32)), pa.array(acc.ravel())], ["k", "v"])

    acc = np.zeros(m * (2 + d + len(one)))
    for k, v in blocks.mapInArrow(partial, "k int, v double").groupBy("k").agg(F.sum("v")).collect():
        acc[k] = v
    acc = acc.reshape(m, -1)
    acc = acc[:, 1:] / np.maximum(acc[:, :1], 1.0)
    hessian = np.zeros((m, d, d))
    hessian[:, one, other] = hessian[:, other, one] = acc[:, 1 + d :]
    return acc[:, 0], acc[:, 1 : 1 + d], hessian


def _quadratic_optimum(a: np.ndarray, b: np.ndarray, l1: np.ndarray, z: np.ndarray) -> np.ndarray:
    """The ``z`` with the least ``z.a.z / 2 - b.z + l1.|z|``.

    Coordinate descent finds which terms are not zero; a linear system then solves those, as far as no sign changes.
    """
    z = z.copy()
    used = np.flatnonzero(np.diag(a) > 0)
    for _ in range(_ROUNDS):
        for j in np.tile(used, _SWEEPS):
            rest = b[j] - a[j] @ z + a[j, j] * z[j]
            z[j] = np.sign(rest) * max(abs(rest) - l1[j], 0.0) / a[j, j]
        left = np.flatnonzero(z)
        own = z[left]
        exact = np.linalg.lstsq(a[np.ix_(left, left)], b[left] - l1[left] * np.sign(own), rcond=None)[0]
        crossing = (l1[left] > 0) & (exact * own < 0)
        share = np.where(crossing, own / np.where(crossing, own - exact, 1.0), 1.0)
        z[left] = np.where(crossing & (share == share.min(initial=1.0)), 0.0, own + share.min(initial=1.0) * (exact - own))
        if not crossing.any() and _distance(a @ z - b, z, l1) <= 1e-12 * max(np.abs(b).max(), 1.0):
            break
    return z


def _distance(slope: np.ndarray, w: np.ndarray, l1: np.ndarray) -> float:
    """How far ``w`` is from an optimum: the largest slope that the L1 penalty doesn't balance."""
    return np.where(w != 0, np.abs(slope + l1 * np.sign(w)), np.maximum(np.abs(slope) - l1, 0.0)).max()


def logistic_fits(
    df: DataFrame, penalties: list[tuple[float, float]], response: str = "y", width: int = WIDTH, col: str = "features",
    tol: float = 1e-10, most_passes: int = 200,
) -> np.ndarray:
    """Coefficients, with the intercept last, that minimise the mean logistic loss plus ``l1 * |w|_1 + l2 / 2 * |w|^2``.

    One row per ``(l1, l2)``.  The intercept is free.  A step that doesn't lower the objective is halved.
    """
    blocks = row_blocks(df, col, response, None).persist()
    penalised = np.append(np.ones(width), 0.0)
    l1, l2 = (np.array(p, dtype=float)[:, None] * penalised for p in zip(*penalties, strict=True))
    w = np.zeros((len(penalties), width + 1))
    tried, best, moving = w.copy(), np.full(len(w), np.inf), np.arange(len(w))
    for _ in range(most_passes):
        loss, gradient, hessian = _newton_pass(blocks, tried[moving])
        still = []
        for i, value, g, h in zip(moving, loss, gradient, hessian, strict=True):
            x = tried[i]
            value += l1[i] @ np.abs(x) + l2[i] @ (x * x) / 2
            if value > best[i] + 1e-14 * abs(best[i]):
                tried[i] = (w[i] + x) / 2
                if np.abs(tried[i] - w[i]).max() > 1e-12 * max(np.abs(w[i]).max(), 1.0):
                    still.append(i)
                continue
            w[i], best[i] = x, value
            if _distance(g + l2[i] * x, x, l1[i]) > tol:
                tried[i] = _quadratic_optimum(h + np.diag(l2[i]), h @ x - g, l1[i], x)
                still.append(i)
        moving = np.array(still, dtype=int)
        if not len(moving):
            break
    blocks.unpersist()
    return w
