"""Tables stored as folders, resumed streams, sessions without a checkpoint folder, and exact fits."""

import hashlib
import os
import subprocess
import sys

import numpy as np
import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from spindle.operators import learners as L
from spindle.operators import matrix as M
from spindle.plans import models, ratings


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory):
    """The same tables, each as a folder of part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("movie_ratings", "labeled_points"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [ratings.ratings_upsert, models.nb_gaussian_stream])
def test_streams_read_folders_and_resume(spark, small_dir, folder_dir, tmp_path, job):
    expected = rows_of(job(spark, small_dir))
    state = str(tmp_path / "state")
    assert expected and rows_of(job(spark, folder_dir, state)) == expected
    # A stop after the state was written and before the stream noted the batch.
    commits = os.path.join(state, "checkpoint", "commits")
    last = max((c for c in os.listdir(commits) if c.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert rows_of(job(spark, folder_dir, state)) == expected


def test_global_order_without_checkpoint_folder():
    code = (
        "from pyspark.sql import SparkSession\n"
        "from spindle.operators.ordering import global_index\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert global_index(s.range(5), ['id']).count() == 5\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root, timeout=120)


def test_svd_finds_no_component_beyond_the_rank(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=(200, 2)) @ rng.normal(size=(2, 12)) * 1000
    s, _ = M.svd(spark.createDataFrame([(r.tolist(),) for r in a], "features array<double>").repartition(5), 3)
    assert s == pytest.approx(np.linalg.svd(a, compute_uv=False)[:2])


def test_regularization_path_starts_at_the_first_useful_penalty(spark, small_dir):
    rows = models.regularization_path(spark, small_dir, steps=6).select("step", "zero_pct").distinct().collect()
    zero = {r.step: r.zero_pct for r in rows}
    assert zero[0] == 100 and zero[1] < 100


def test_tree_accepts_categories_that_training_lacks(spark, folder_dir, tmp_path):
    points = spark.read.parquet(f"{folder_dir}/labeled_points.parquet")
    _, test = models._split(models._vectors(spark, folder_dir), 0.7, 42)
    one = test.agg(F.min("point_id")).first()[0]
    new = F.transform("features", lambda x, i: F.when((i == 7) & (F.col("point_id") == one), 2.0).otherwise(x))
    points.withColumn("features", new).write.parquet(str(tmp_path / "labeled_points.parquet"))
    assert models.regression_tree_two_stage(spark, str(tmp_path)).first().test_rmse > 0


def test_tube_descent_never_ends_above_its_start(spark, small_dir):
    train, _, landmarks, proj = models._kernel_setup(spark, small_dir, 16, 0.1)
    b, w = L.ridge_solve(L.kernel_stats(train, landmarks, proj, 0.1, "target"), 0.1)
    b, w, _, n, objectives = L.kernel_tube_descent(train, landmarks, proj, 0.1, b, w, 0.1, "target", 10.0, 8)
    loss = L.kernel_gradient(train, landmarks, proj, 0.1, b, w, 0.1, "target")[4]
    assert float(w @ w) / (20 * n) + loss / n == pytest.approx(min(objectives)) and min(objectives) <= objectives[0]


def test_learning_curve_equals_least_squares_on_each_share(spark, small_dir):
    points = models.valid_points(spark, small_dir).toPandas()
    fold = points["point_id"].map(lambda i: int(int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32 * 10))
    share = points["point_id"].map(lambda i: int(hashlib.md5(f"43:{i}".encode()).hexdigest()[:8], 16) / 2**32)
    x = np.column_stack([np.vstack(points["features"]), np.ones(len(points))])
    y = points["target"].to_numpy()
    for r in models.learning_curve(spark, small_dir).collect():
        train = ((fold > 0) & (share < r.fraction)).to_numpy()
        assert r.n_train == train.sum()
        if r.n_train > 30:
            beta = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
            test = (fold == 0).to_numpy()
            assert r.test_mse == pytest.approx(np.mean((x[test] @ beta - y[test]) ** 2), rel=1e-6)
