"""Fitted jobs checked against NumPy versions, optimality conditions and round trips."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.functions.hashing import unit_hash
from spindle.operators import learners as L
from spindle.operators import matrix as M
from spindle.operators import prep
from spindle.plans import models, points
from spindle.sources.tables import read_table


def _arrays(df, cols):
    rows = df.collect()
    return [np.array([r[c] for r in rows]) for c in cols]


def test_logistic_regularized_is_the_optimum(spark, small_dir):
    coef = {r["term"]: r["coef"] for r in models.logistic_regularized(spark, small_dir).collect()}
    std = prep.standardize(points.valid_points(spark, small_dir))
    x, y = _arrays(std, ["features", "y"])
    x = np.vstack(x)
    w = np.array([coef[f"f{j}"] for j in range(12)])
    b = coef["intercept"]
    s = 2 * y - 1
    m = x @ w + b
    p = 1 / (1 + np.exp(s * m))
    grad_w = w - (s * p) @ x
    grad_b = -(s * p).sum()
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


@pytest.mark.parametrize("loss,reg,iters", [("hinge", 0.01, 30), ("logistic", 0.0, 30), ("squared", 0.0, 5)])
def test_descent_matches_numpy(spark, small_dir, loss, reg, iters):
    pts = points.valid_points(spark, small_dir)
    w, _ = L.descent(pts, loss, iters, 1.0 if loss != "squared" else 0.01, reg, tol=0.0)
    x, y = _arrays(pts, ["features", "y"])
    x = np.vstack(x)
    v = np.zeros(12)
    for t in range(1, iters + 1):
        m = x @ v
        if loss == "hinge":
            s = 2 * y - 1
            g = (np.where(s * m < 1, -s, 0.0) @ x) / len(y)
        elif loss == "logistic":
            g = ((1 / (1 + np.exp(-m)) - y) @ x) / len(y)
        else:
            g = ((m - y) @ x) / len(y)
        eta = (1.0 if loss != "squared" else 0.01) / math.sqrt(t)
        v = v * (1 - eta * reg) - eta * g
    assert w == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_entries_round_trip(spark, odd_dir):
    raw = read_table(spark, odd_dir, "labeled_points")
    entries = M.to_entries(raw)
    widths = raw.select("point_id", F.size("features").alias("width"))
    back = {r["point_id"]: r["features"] for r in M.to_vectors(entries, widths).collect()}
    for r in raw.collect():
        got, want = back[r["point_id"]], r["features"]
        assert len(got) == len(want)
        assert all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(got, want))
    twice = M.transpose(M.transpose(entries))
    # repr makes NaN entries comparable (nan != nan as floats).
    assert sorted(map(repr, map(tuple, twice.collect()))) == sorted(map(repr, map(tuple, entries.collect())))


def test_libsvm_lines_read_back(spark, small_dir):
    lines = {r["point_id"]: r["line"] for r in points.libsvm_export(spark, small_dir).collect()}
    raw = {r["point_id"]: r for r in read_table(spark, small_dir, "labeled_points").collect()}
    for pid, line in lines.items():
        parts = line.split(" ")
        assert float(parts[0]) == raw[pid]["label"]
        vals = [float(p.split(":")[1]) for p in parts[1:]]
        idx = [int(p.split(":")[0]) for p in parts[1:]]
        assert idx == list(range(1, 13)) and vals == raw[pid]["features"]


def test_cross_validation_matches_lstsq(spark, small_dir):
    got = {r["fold"]: r["mse"] for r in models.cross_validate(spark, small_dir).collect()}
    pts = prep.folds(points.valid_points(spark, small_dir), 5, 42)
    x, y, f = _arrays(pts, ["features", "target", "fold"])
    x = np.vstack(x)
    mses = []
    for k in range(5):
        tr, te = f != k, f == k
        a = np.hstack([np.ones((tr.sum(), 1)), x[tr]])
        coef = np.linalg.lstsq(a, y[tr], rcond=None)[0]
        pred = np.hstack([np.ones((te.sum(), 1)), x[te]]) @ coef
        mses.append(float(((pred - y[te]) ** 2).mean()))
        assert got[k] == pytest.approx(mses[-1], rel=1e-6)
    assert got[-1] == pytest.approx(np.mean(mses), rel=1e-6)


def test_least_squares_matches_lstsq(spark, small_dir):
    rows = {r["term"]: r for r in models.least_squares_fit(spark, small_dir).collect()}
    x, y = _arrays(points.valid_points(spark, small_dir), ["features", "target"])
    x = np.vstack(x)
    a = np.hstack([np.ones((len(y), 1)), x])
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    assert rows["intercept"]["coef"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    assert [rows[f"f{j}"]["coef"] for j in range(12)] == pytest.approx(coef[1:], rel=1e-6, abs=1e-6)
    mse = float(((a @ coef - y) ** 2).mean())
    assert rows["f0"]["mse"] == pytest.approx(mse, rel=1e-6)


def test_split_counts_follow_the_hash(spark, small_dir):
    out = models.decision_tree_train_eval(spark, small_dir).first()
    pts = points.valid_points(spark, small_dir)
    n_train = pts.filter(unit_hash(42, "point_id") < 0.7).count()
    assert out["n_train"] == n_train and out["n_test"] == pts.count() - n_train
    assert 0.0 <= out["test_error"] <= 1.0


def test_svd_reconstruction_is_best_rank3(spark, small_dir):
    rec = {r["point_id"]: r["features"] for r in models.svd_reconstruct(spark, small_dir).collect()}
    pts = points.valid_points(spark, small_dir).collect()
    a = np.array([r["features"] for r in pts])
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    best = (u[:, :3] * s[:3]) @ vt[:3]
    got = np.array([rec[r["point_id"]] for r in pts])
    assert np.abs(got - best).max() < 1e-8


def test_explained_variance_ends_at_100(spark, small_dir):
    rows = sorted(models.explained_variance(spark, small_dir).collect(), key=lambda r: r["component"])
    assert rows[-1]["cumulative_pct"] == pytest.approx(100.0)
    assert all(a["variance"] >= b["variance"] for a, b in zip(rows, rows[1:]))
