"""Recommendations outside a user's history, held-out measures, basket suggestions and model comparisons."""

import numpy as np
import pytest
from helpers import duck_rows, rows_of
from pyspark.sql import functions as F

from spindle.operators import learners as L
from spindle.operators import recommend as R
from spindle.plans import models, ratings


def test_no_user_is_recommended_a_movie_they_rated(spark, small_dir):
    rows = ratings.recommend_exclude_seen(spark, small_dir).collect()
    seen = {}
    for r in ratings.ratings_ingest(spark, small_dir).collect():
        seen.setdefault(r.user_name, set()).add(r.movie_id)
    movies = set().union(*seen.values())
    got = {}
    for r in sorted(rows, key=lambda r: (r.user_name, r.position)):
        got.setdefault(r.user_name, []).append(r)
    assert set(got) == {u for u, s in seen.items() if movies - s}
    for user, best in got.items():
        ids = {r.movie_id for r in best}
        assert [r.position for r in best] == list(range(1, min(5, len(movies - seen[user])) + 1))
        assert len(ids) == len(best) and ids <= movies - seen[user]
        assert all(a.predicted >= b.predicted for a, b in zip(best, best[1:]))


def test_holdout_sizes_match_reference_sql(spark, small_dir):
    got = ratings.als_holdout_mse(spark, small_dir, ranks=(4,), regs=(0.1,))
    assert got.first().test_mse >= 0
    assert rows_of(got.select("n_train", "n_test", "n_scored")) == duck_rows(small_dir, ratings.HOLDOUT_SIZES_SQL)[1]


def test_popular_movies_skip_the_history(spark):
    rows = [(0, 1), (0, 2), (1, 2), (1, 3), (2, 2), (3, 1), (3, 2), (3, 3), (3, 4)]
    got = R.popular_unseen(spark.createDataFrame(rows, "user_index int, movie_id int"), 2)
    # Movie 2 has four ratings, 1 and 3 have two each, 4 has one; user 3 rated them all.
    assert rows_of(got) == [(0, 3), (0, 4), (1, 1), (1, 4), (2, 1), (2, 3)]


def test_hit_rates_are_shares(spark, small_dir):
    row = ratings.recommendation_hit_rate(spark, small_dir).first()
    assert row.n_users > 0 and all(0 <= v <= 1 for v in row[1:])


def test_fold_descent_equals_a_fit_without_the_fold(spark, small_dir):
    pts = models.prep.folds(models.valid_points(spark, small_dir), 3, 42).cache()
    together, _ = L.fold_descent(pts, "hinge", 8, reg=0.01, fold="fold", held_out=(0, 1, 2))
    for f in range(3):
        alone, _ = L.descent(pts.filter(F.col("fold") != f), "hinge", 8, reg=0.01)
        assert together[f] == pytest.approx(alone)


def test_gaussian_odds_leave_out_the_fold(spark, small_dir):
    pts = models.prep.folds(models.valid_points(spark, small_dir), 3, 42).cache()
    frame = pts.withColumn("odds", L.gaussian_fold_log_odds(pts)).toPandas()
    x, y = np.vstack(frame["features"]), frame["y"].to_numpy()
    for f in range(3):
        train, want = (frame["fold"] != f).to_numpy(), 0.0
        floor = 1e-9 * x[train].var(axis=0).max()
        for c, sign in ((1.0, 1), (0.0, -1)):
            part = x[train & (y == c)]
            var = part.var(axis=0) + floor
            want = want + sign * (np.log(len(part)) - 0.5 * (np.log(var) + (x[~train] - part.mean(axis=0)) ** 2 / var).sum(axis=1))
        assert frame["odds"][~train].to_numpy() == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_parallel_seeds_cluster_every_point(spark, small_dir):
    rows = models.kmeans_parallel_init(spark, small_dir).collect()
    x = np.vstack([r.features for r in models.valid_points(spark, small_dir).collect()])
    assert sum(r["size"] for r in rows) == len(x)
    assert rows[0].total_cost == pytest.approx(sum(r.cost for r in rows))
    assert rows[0].total_cost <= ((x - x.mean(axis=0)) ** 2).sum()


def test_penalty_grid_agrees_with_the_single_fit(spark, small_dir):
    grid = models.logistic_penalty_grid(spark, small_dir, strengths=(1.0,)).filter("penalty = 'l2'")
    single = {r.term: r.coef for r in models.logistic_regularized(spark, small_dir).collect()}
    assert {r.term: r.coef for r in grid.collect()} == pytest.approx(single, abs=1e-5)
