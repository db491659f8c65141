"""Item-based recommendation against dense NumPy products."""

import numpy as np
import pytest

from spindle.operators.recommend import recommend_similar
from spindle.plans import ratings


def expected(rows, n):
    users, movies = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a = np.zeros((len(users), len(movies)))
    for user, movie, rating in rows:
        a[users.index(user), movies.index(movie)] = rating
    length = np.linalg.norm(a, axis=0)
    scores = np.round(a @ (a.T @ a / np.outer(length, length)), 6)
    out = []
    for u, user in enumerate(users):
        open_movies = sorted((-s, m) for m, s, seen in zip(movies, scores[u], a[u], strict=True) if not seen and s > 0)
        out += [(user, i, m, pytest.approx(-s, abs=2e-6)) for i, (s, m) in enumerate(open_movies[:n], 1)]
    return out


@pytest.mark.parametrize("tile", [3, 128])
def test_best_similar_movies(spark, tile):
    rng = np.random.default_rng(6)
    rows = [(f"u{i // 12:02}", int(m) + 100, float(rng.integers(1, 6))) for i, m in enumerate(np.argsort(rng.random((20, 12)), axis=1).ravel()) if rng.random() < 0.4]
    # Two movies that only one user rated, with equal scores for nobody else, and a pair of twins.
    rows += [("alone", 900, 3.0), ("alone", 901, 3.0), ("u00", 500, 2.0), ("u00", 501, 2.0), ("u01", 500, 4.0), ("u01", 501, 4.0)]
    df = spark.createDataFrame(rows, "user_name string, movie_id int, rating double")
    got = sorted(map(tuple, recommend_similar(df, 5, tile).collect()))
    assert got == expected(rows, 5)
    assert not any(r[0] == "alone" for r in got)
    assert recommend_similar(df.filter("1 = 0")).count() == 0


def test_recommendations_of_the_tables(spark, small_dir):
    current = [tuple(r) for r in ratings._current(spark, small_dir).select("user_name", "movie_id", "rating").collect()]
    got = ratings.item_based_recommend(spark, small_dir).toPandas()
    want = expected(current, 5)
    assert len(got) == len(want)
    key = ["user_name", "position"]
    assert got.sort_values(key).score.tolist() == [s for *_, s in sorted(want, key=lambda r: r[:2])]
    assert (got.title.notna()).all()
