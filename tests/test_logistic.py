"""Penalised logistic fits: optimality of each fit, and passes shared by all of them."""

import numpy as np

from spindle.operators.logistic import logistic_fits
from spindle.plans import models
from spindle.sources.tables import POINTS_SCHEMA


def made_up_points(n=300):
    """Random features, one of them constant and two nearly alike."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 12))
    x[:, 3], x[:, 4] = 0.0, x[:, 5] + 0.01 * x[:, 4]
    return x, (x[:, 0] - x[:, 5] + rng.normal(size=n) > 0.3).astype(float)


def test_each_fit_is_the_optimum_of_its_objective(spark):
    x, y = made_up_points()
    df = spark.createDataFrame([(row.tolist(), label) for row, label in zip(x, y.tolist(), strict=True)], "features array<double>, y double")
    penalties = [(0.1, 0.0), (0.001, 0.0), (0.0, 0.1), (0.0, 1e-5), (10.0, 0.0)]
    for (l1, l2), w in zip(penalties, logistic_fits(df, penalties), strict=True):
        rest = 1 / (1 + np.exp(-(x @ w[:-1] + w[-1]))) - y
        slope = x.T @ rest / len(y) + l2 * w[:-1]
        assert abs(rest.mean()) < 1e-8 and w[3] == 0
        assert np.allclose(slope[w[:-1] != 0], -l1 * np.sign(w[:-1][w[:-1] != 0]), atol=1e-8)
        assert (np.abs(slope) <= l1 + 1e-8).all()
    assert not w[:-1].any()


def jobs_of(spark, query, folder):
    spark.sparkContext.setJobGroup(query.__name__, "counted")
    try:
        query(spark, folder).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.__name__))


def test_all_penalties_share_their_passes(spark, tmp_path):
    x, y = made_up_points()
    rows = [(i, 2 * label - 1, "a", 0.0, 1.0, row.tolist()) for i, (row, label) in enumerate(zip(x, y.tolist(), strict=True))]
    spark.createDataFrame(rows, POINTS_SCHEMA).write.parquet(f"{tmp_path}/labeled_points.parquet")
    assert jobs_of(spark, models.logistic_penalty_grid, str(tmp_path)) < 80
    assert jobs_of(spark, models.regularization_path, str(tmp_path)) < 80
