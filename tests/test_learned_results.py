"""Learners against NumPy and Spark's own estimators, and jobs whose results can be computed another way."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import Binarizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from spindle.functions.hashing import unit_hash
from spindle.operators import kernels as K
from spindle.operators import learners as L
from spindle.operators import stats as S
from spindle.operators import text as X
from spindle.plans import mail, models, points


def curve_points(spark, n=90, folds=3):
    """Points on a noisy curve, made up for the tests."""
    rng = np.random.default_rng(5)
    x = rng.uniform(-2, 2, (n, 2))
    y = np.sin(x[:, 0]) + x[:, 1] + rng.normal(0, 0.1, n)
    rows = [(a.tolist(), float(b), i % folds) for i, (a, b) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(rows, "features array<double>, target double, fold int")


def test_kernel_ridge_on_all_landmarks_is_exact(spark):
    x, y, df = curve_points(spark)
    features = K.KernelFeatures(x, [0.5])
    moments = K.fold_moments(df, features, 3, "target")[0]
    weights = K.ridge_weights(moments.sum(axis=0), 0.1)
    # The same problem in dual form, with an intercept.
    kernel = np.exp(-0.5 * ((x[:, None] - x[None]) ** 2).sum(axis=2))
    system = np.block([[kernel + 0.1 * np.eye(len(x)), np.ones((len(x), 1))], [np.ones((1, len(x))), np.zeros((1, 1))]])
    dual = np.linalg.solve(system, np.append(y, 0.0))
    fitted = features(x)[0] @ weights
    assert np.abs(fitted - kernel @ dual[:-1] - dual[-1]).max() < 1e-5
    r2 = 1 - ((fitted - y) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert K.r_squared(moments.sum(axis=0), weights) == pytest.approx(r2, abs=1e-6)


def test_tube_weights_leave_out_the_fold_and_reach_the_optimum(spark):
    x, y, df = curve_points(spark)
    features = K.KernelFeatures(x[:20], [0.5])
    moments = K.fold_moments(df, features, 3, "target")
    fits = K.tube_weights(df, features, moments, [1.0, 10.0], [0, -1], "target", steps=150)[0]
    phi = features(x)[0]
    for c, per_fold in zip((1.0, 10.0), fits):
        for held, w in zip((0, -1), per_fold):
            used = np.arange(len(y)) % 3 != held
            miss = (phi @ w - y)[used]
            pull = np.sign(miss) * np.clip((np.abs(miss) - 0.1) / 0.5, 0, 1)
            slope = c * phi[used].T @ pull + np.append(0.0, w[1:])
            assert np.abs(slope).max() < 0.05 * c


def test_r_squared_needs_a_varying_response():
    assert K.r_squared(np.zeros((3, 3)), np.zeros(2)) is None
    assert K.r_squared(np.array([[2.0, 0, 6], [0, 1, 0], [6, 0, 18]]), np.array([3.0, 0])) is None


def test_kernel_grid_marks_one_best_setting_a_model(spark, small_dir):
    rows = models.kernel_grid_search(spark, small_dir).collect()
    assert len(rows) == len({r[:3] for r in rows}) == 40
    for model in ("ridge", "svr"):
        own = [r for r in rows if r.model == model]
        best, = [r for r in own if r.best]
        assert best.mean_r2 == max(r.mean_r2 for r in own) > 0.5


def test_weighted_median(spark):
    rng = np.random.default_rng(3)
    weights = rng.uniform(0.1, 2, 7).tolist()
    rows = rng.integers(0, 5, (20, 7)).astype(float)
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "i int, preds array<double>")
    got = dict(df.select("i", L.weighted_median(F.col("preds"), weights)).collect())
    for i, row in enumerate(rows):
        order = np.argsort(row, kind="stable")
        reached = np.cumsum(np.array(weights)[order]) >= sum(weights) / 2
        assert got[i] == row[order][reached.argmax()]


def test_boosting_stops_at_a_perfect_tree_and_improves_on_one_tree(spark, small_dir):
    steps = spark.createDataFrame([([float(i)], float(i // 2)) for i in range(8)], "f array<double>, y double")
    betas, errors, rmse = L.boost_trees(steps.select(array_to_vector("f").alias("vec"), "y"), "y", 5, 3)
    assert (len(betas), errors, rmse) == (1, [0.0], 0.0)
    assert L.boost_trees(steps.select(array_to_vector("f").alias("vec"), "y").limit(0), "y", 5, 3) == ([], [], None)
    one, four = (models.adaboost_regressor(spark, small_dir, rounds=r).collect() for r in (1, 4))
    assert len(four) == 4 and all(0 < r.weighted_error < 0.5 for r in four)
    assert four[0].train_rmse < one[0].train_rmse


def test_bagged_trees_beat_the_larger_class(spark, small_dir):
    rows = models.bagged_trees(spark, small_dir, sizes=(1, 5), max_depth=6, k=3).collect()
    means = {r.trees: r for r in rows if r.fold == -1}
    share = points.valid_points(spark, small_dir).agg(F.avg("y")).first()[0]
    assert len(rows) == 8 and means[5].n_test == points.valid_points(spark, small_dir).count()
    assert means[5].accuracy > max(share, 1 - share)


def test_covariance_far_from_zero(spark):
    x = np.random.default_rng(2).normal(1e8, 1.0, (50, 3))
    df = spark.createDataFrame([(r.tolist(),) for r in x], "features array<double>")
    n, mean, cov = S.covariance(df, 3)
    assert n == 50 and np.allclose(mean, x.mean(axis=0)) and np.allclose(cov, np.cov(x.T), atol=1e-6)
    assert {r.value for r in S.covariance_matrix(df.limit(1), 3).collect()} == {None}


def test_hashed_counts_of_empty_and_repeated_words(spark):
    df = spark.createDataFrame([(1, ""), (2, " a  b\na "), (3, None), (4, "a")], "message_id long, text string")
    rows = {(r[0], r[1]): r[2] for r in X.hashed_counts(df).collect()}
    assert sorted((k[0], v) for k, v in rows.items()) == [(2, 1), (2, 2), (4, 1)]


def test_bernoulli_tables_match_spark_ml(spark, small_dir):
    tables = mail.nb_bernoulli_mail(spark, small_dir).toPandas().sort_values(["label", "bucket"])
    corpus = mail._corpus(spark, small_dir)
    stages = X.nb_pipeline(1.0).getStages()[:-1]
    counted = stages[1].transform(stages[0].transform(corpus))
    present = Binarizer(inputCol="features", outputCol="present", threshold=0.0).transform(counted)
    model = NaiveBayes(featuresCol="present", labelCol="label", modelType="bernoulli").fit(present)
    assert np.abs(tables.log_likelihood.to_numpy().reshape(2, -1) - model.theta.toArray()).max() < 1e-9


def test_smoothing_search_matches_fits_per_fold(spark, small_dir):
    got = {r.smoothing: r for r in mail.grid_search_nb(spark, small_dir).collect()}
    corpus = mail._corpus(spark, small_dir).withColumn("fold", F.floor(unit_hash(42, "message_id") * 5)).cache()
    accuracy = []
    for fold in range(5):
        scored = X.nb_pipeline(1.0).fit(corpus.filter(F.col("fold") != fold)).transform(corpus.filter(F.col("fold") == fold))
        accuracy.append(scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0])
    assert got[1.0].mean_accuracy == pytest.approx(np.mean(accuracy))
    assert [s for s, r in got.items() if r.best] == [min(got, key=lambda s: (-got[s].mean_accuracy, s))]


def test_categories_are_numbered_from_zero(spark, small_dir):
    raw = points.valid_points(spark, small_dir).select("point_id", "features").toPandas().set_index("point_id")
    x = np.vstack(raw.features)
    want, categorical = x.copy(), []
    for j in range(x.shape[1]):
        levels = sorted(set(x[:, j]), key=lambda v: (v != 0, v))
        if len(levels) <= 4:
            categorical.append(j)
            want[:, j] = [levels.index(v) for v in x[:, j]]
    got = points.index_categorical(spark, small_dir).toPandas().set_index("point_id").loc[raw.index]
    assert np.array_equal(np.vstack(got.features), want)
    assert all(list(c) == categorical for c in got.categorical)


def test_isotonic_error_is_that_of_interpolated_steps(spark, small_dir):
    row = models.isotonic_train_eval(spark, small_dir).first()
    pts = points.valid_points(spark, small_dir).withColumn("u", unit_hash(11, "point_id"))
    rows = pts.select("u", F.col("features")[0], "target", "weight").collect()
    train, test = sorted(r[1:] for r in rows if r[0] < 0.6), [r for r in rows if r[0] >= 0.6]
    blocks = []
    for x in sorted({r[0] for r in train}):
        own = [(t, w) for v, t, w in train if v == x]
        blocks.append([[x], sum(t * w for t, w in own), sum(w for _, w in own)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            xs, s, w = blocks.pop()
            blocks[-1] = [blocks[-1][0] + xs, blocks[-1][1] + s, blocks[-1][2] + w]
    knots = [(x, s / w) for xs, s, w in blocks for x in xs]
    fitted = np.interp([r[1] for r in test], *zip(*knots))
    assert (row.n_train, row.n_test) == (len(train), len(test))
    assert row.test_mse == pytest.approx(np.mean((fitted - [r[2] for r in test]) ** 2), rel=1e-6)


def test_projection_and_reconstruction_from_components(spark, small_dir):
    raw = points.valid_points(spark, small_dir).select("point_id", "features").toPandas().set_index("point_id")
    x = np.vstack(raw.features)
    values, vectors = np.linalg.eigh(np.cov(x.T))
    top = vectors[:, np.argsort(values)[::-1][:3]]
    projected = models.pca_project(spark, small_dir).toPandas().set_index("point_id").loc[raw.index]
    assert np.allclose(np.abs(projected[["pc1", "pc2", "pc3"]].to_numpy()), np.abs(x @ top), atol=1e-6)
    rebuilt = models.pca_reconstruct(spark, small_dir).toPandas().set_index("point_id").loc[raw.index]
    assert np.allclose(np.vstack(rebuilt.features), (x - x.mean(axis=0)) @ top @ top.T + x.mean(axis=0), atol=1e-6)


@pytest.mark.parametrize("job", [models.random_forest_train_eval, models.gbt_train_eval])
def test_ensembles_beat_the_larger_class(spark, small_dir, job):
    row = job(spark, small_dir).first()
    share = points.valid_points(spark, small_dir).agg(F.avg("y")).first()[0]
    assert row.test_error < min(share, 1 - share) and not math.isnan(row.test_error)
