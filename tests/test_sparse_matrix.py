"""Decomposition of sparse tables against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.operators import matrix as M
from spindle.plans import ratings


def entries(spark, dense):
    i, j = np.nonzero(dense)
    return spark.createDataFrame([(f"r{a}", int(b) * 10, float(dense[a, b])) for a, b in zip(i, j, strict=True)], "i string, j int, v double")


def check(found, dense, k):
    s = np.linalg.svd(dense, compute_uv=False)[:k]
    assert found.values == pytest.approx(s, rel=1e-3)
    v = found.vectors
    assert np.allclose(v.T @ v, np.eye(len(s)), atol=1e-6)
    assert (np.linalg.norm(dense.T @ (dense @ v) - v * found.values**2, axis=0) <= 0.01 * found.values**2).all()


def test_sparse_svd_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(M, "_ENTRIES", 500)
    monkeypatch.setattr(M, "_COLUMN_BLOCK", 64)
    rng = np.random.default_rng(4)
    dense = rng.integers(1, 6, (400, 150)) * (rng.random((400, 150)) < 0.1).astype(float)
    dense[:, 3] = rng.integers(1, 6, 400)  # one column that every row fills
    rows, names = M.sparse_rows(entries(spark, dense))
    rows = rows.cache()
    found = M.sparse_svd(rows, names, 5)
    assert names.tolist() == [10 * j for j in range(150)]
    check(found, dense, 5)
    left = {(r.i, r.component): r.u for r in M.left_factor(rows, found).collect()}
    u = np.array([[left[f"r{i}", c] for c in range(1, 6)] for i in range(400)])
    assert np.allclose(u, dense @ found.vectors / found.values)


@pytest.mark.parametrize("dense", [np.eye(3), np.outer([1, 2, 3, 4.0], [2, 0.5]), np.array([[2.0]]), np.zeros((2, 2))])
def test_small_and_flat_matrices(spark, dense):
    found = M.sparse_svd(*M.sparse_rows(entries(spark, dense)), 5)
    s = np.linalg.svd(dense, compute_uv=False)
    s = s[s > 1e-9 * max(s.max(), 1e-9)]
    assert found.values == pytest.approx(s)
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(len(s)))


def test_rating_components(spark, small_dir):
    got = ratings.ratings_svd(spark, small_dir).toPandas()
    current = ratings._current(spark, small_dir).select("user_name", "movie_id", F.col("rating").cast("double")).toPandas()
    dense = current.pivot(index="user_name", columns="movie_id", values="rating").fillna(0)
    wide = got.pivot(index="movie_id", columns="component", values="v").loc[dense.columns]
    values = got.drop_duplicates("component").sort_values("component").singular_value.to_numpy()
    check(M.SparseSvd(values, wide.to_numpy(), dense.columns.to_numpy()), dense.to_numpy(), 5)
    assert (wide.to_numpy()[np.abs(wide.to_numpy()).argmax(axis=0), range(5)] > 0).all()
