"""Recommender jobs: who gets recommendations, what a report line holds, and how the lines are written."""

from pathlib import Path

from spindle.plans import ratings
from spindle.session import checkpoint_root


def known(spark, data_dir):
    """Movies that each user rated, and the titles."""
    seen = {}
    for row in ratings.ratings_ingest(spark, data_dir).select("user_name", "movie_id").distinct().collect():
        seen.setdefault(row.user_name, set()).add(row.movie_id)
    return seen, {row.movie_id: row.title for row in ratings.catalog_ingest(spark, data_dir).collect()}


def check_report(rows, seen, titles):
    assert sorted(row.user_name for row in rows) == sorted(seen)
    movies = set().union(*seen.values())
    by_entry = {f"{m}:{titles.get(m) or ''}": m for m in movies}
    for row in rows:
        # Titles may hold commas, so entries are taken off the front one after another.
        left, found = row.recommendations + ",", []
        while left:
            entry = max((e for e in by_entry if left.startswith(e + ",")), key=len)
            found.append(by_entry[entry])
            left = left[len(entry) + 1 :]
        assert len(found) == len(set(found)) == min(5, len(movies))


def test_report_has_five_movies_for_every_user_and_sorted_lines(spark, small_dir):
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "spindle"
    before = set(folder.glob("als-report-*"))
    rows = ratings.als_recommend_report(spark, small_dir).collect()
    check_report(rows, *known(spark, small_dir))
    (written,) = set(folder.glob("als-report-*")) - before
    lines = [line for part in sorted((written / "lines").glob("part-*")) for line in part.read_text().splitlines()]
    assert lines == [f"({row.user_name},{row.recommendations})" for row in sorted(rows, key=lambda row: row.user_name.encode())]


def test_implicit_report_has_five_movies_for_every_user(spark, small_dir):
    check_report(ratings.als_implicit_recommend(spark, small_dir).collect(), *known(spark, small_dir))


def test_history_lists_rated_titles_beside_five_recommended_ones(spark, small_dir):
    seen, titles = known(spark, small_dir)
    users = sorted(seen)[:2]
    rows = ratings.history_vs_recommended(spark, small_dir, [*users, "nobody of this name"]).collect()
    assert {row.user_name for row in rows} == set(users)
    for user in users:
        own = [row for row in rows if row.user_name == user]
        assert sorted((row.movie_id, row.title) for row in own if row.kind == "seen") == sorted((m, titles[m]) for m in seen[user] if m in titles)
        recommended = [row.movie_id for row in own if row.kind == "recommended"]
        assert len(set(recommended)) == len(recommended) == 5 and set(recommended) <= set(titles)
