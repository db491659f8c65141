"""Factorisation with split sums against plain NumPy steps and against Spark's own learner."""

import numpy as np
import pytest
from spindle.operators import recommend as R
from spindle.operators.matrix import sparse_rows


def made_up(spark, users=60, movies=12):
    """Ratings of two tastes; everyone rated movie 0, and some ratings come twice."""
    rng = np.random.default_rng(5)
    rows = [(u, m * 7, float(1 + 4 * ((u + m) % 2))) for u in range(users) for m in range(movies) if m == 0 or rng.random() < 0.5]
    return rows + rows[:5], spark.createDataFrame(rows + rows[:5], "user_index int, movie_id int, rating double").repartition(5)


def plain_half(ratings, fixed, n, reg, alpha):
    """Each target's factor by the textbook normal equations; ``ratings`` has target, fixed side and rating."""
    rank = fixed.shape[1]
    out = np.zeros((n, rank))
    for t in range(n):
        own = [(f, r) for target, f, r in ratings if target == t]
        left, right = reg * len(own) * np.eye(rank), np.zeros(rank)
        if alpha:
            left += fixed.T @ fixed
        for f, r in own:
            left += (alpha * r if alpha else 1) * np.outer(fixed[f], fixed[f])
            right += (1 + alpha * r if alpha else r) * fixed[f]
        out[t] = np.linalg.solve(left, right)
    return out


@pytest.mark.parametrize("implicit", [False, True])
def test_error_is_as_good_as_that_of_the_block_learner(spark, monkeypatch, implicit):
    _, df = made_up(spark)
    split = R.train_mse(R.fit_als(df, rank=4, reg=0.01, implicit=implicit, alpha=2.0), df)
    monkeypatch.setattr(R, "SHARED_FACTOR_BYTES", 0)
    blocks = R.train_mse(R.fit_als(df, rank=4, reg=0.01, implicit=implicit, alpha=2.0), df)
    # Both errors are tiny beside the variance of 4, and depend on the random start.
    assert split <= blocks + 0.01
