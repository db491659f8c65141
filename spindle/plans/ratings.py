"""Movie-recommender jobs over ``movie_ratings`` and ``movie_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.functions.hashing import unit_hash, unit_hash_sql
from spindle.operators import matrix as M
from spindle.operators import recommend as R
from spindle.operators.ordering import top_k_per_group
from spindle.session import checkpointed, table_source, work_path
from spindle.sources.sinks import tuple_line, write_and_reload, write_lines, write_table
from spindle.sources.tables import read_table
from spindle.streaming.ratings_upsert import run_upsert

# DuckDB text of the rating validation: trimmed user, known movie, rating 1..5 or -1 (read as 3).
CLEAN_RATINGS_SQL = """
SELECT trim(user_name, ' \t\r\n') AS user_name, movie_id,
       CASE WHEN rating = -1 THEN 3.0 ELSE CAST(rating AS DOUBLE) END AS rating, rated_at, loaded_at
FROM movie_ratings
WHERE length(trim(user_name, ' \t\r\n')) > 0 AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND (rating BETWEEN 1 AND 5 OR rating = -1)
"""

CURRENT_RATINGS_SQL = f"""
SELECT user_name, movie_id, rating, rated_at, n_deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name, movie_id
                               ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_name, movie_id) AS n_deliveries
  FROM ({CLEAN_RATINGS_SQL})) WHERE rn = 1
"""

CATALOG_SQL = """
SELECT movie_id, max(title COLLATE "binary") AS title FROM movie_catalog WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

USER_DICTIONARY_SQL = f"""
SELECT user_name, CAST(row_number() OVER (ORDER BY user_name) - 1 AS INTEGER) AS user_index
FROM (SELECT DISTINCT user_name FROM ({CLEAN_RATINGS_SQL}))
"""

RATINGS_PROFILE_SQL = f"""
WITH d AS ({USER_DICTIONARY_SQL}), m AS (SELECT DISTINCT movie_id FROM ({CLEAN_RATINGS_SQL}))
SELECT 'user' AS dimension, count(*) AS n, avg(user_index) AS mean, stddev_pop(user_index) AS stdev,
       CAST(min(user_index) AS DOUBLE) AS min, CAST(max(user_index) AS DOUBLE) AS max FROM d
UNION ALL
SELECT 'movie', count(*), avg(movie_id), stddev_pop(movie_id), CAST(min(movie_id) AS DOUBLE),
       CAST(max(movie_id) AS DOUBLE) FROM m
"""

BINARIZE_RATINGS_SQL = f"""
SELECT user_name, movie_id, CAST(rating > 4 AS INTEGER) AS liked FROM ({CURRENT_RATINGS_SQL})
"""

USER_RATING_RANK_SQL = f"""
SELECT user_name, movie_id, CAST(row_number() OVER (PARTITION BY user_name
       ORDER BY rating DESC, rated_at DESC, movie_id ASC) AS INTEGER) AS position FROM ({CURRENT_RATINGS_SQL})
"""

MOST_RATED_MOVIES_SQL = f"""
WITH c AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ({CURRENT_RATINGS_SQL})
           GROUP BY movie_id ORDER BY n_ratings DESC, movie_id ASC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id ASC) AS INTEGER) AS position,
       c.movie_id, coalesce(t.title, '') AS title, n_ratings, mean_rating
FROM c LEFT JOIN ({CATALOG_SQL}) t USING (movie_id)
"""

MOVIE_PAIR_SIMILARITY_SQL = f"""
WITH cur AS (SELECT user_name, movie_id, rating AS r FROM ({CURRENT_RATINGS_SQL})),
n AS (SELECT CAST(count(DISTINCT user_name) AS DOUBLE) AS n FROM cur),
s AS (SELECT movie_id, sum(r) AS s, sum(r * r) AS q FROM cur GROUP BY movie_id),
d AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.r * b.r) AS dot
      FROM cur a JOIN cur b ON a.user_name = b.user_name AND a.movie_id < b.movie_id GROUP BY 1, 2)
SELECT movie_a, movie_b,
       1.0 / (1.0 + sqrt(greatest(sa.q + sb.q - 2 * dot, 0.0))) AS euclidean_sim,
       CASE WHEN sa.q > 0 AND sb.q > 0 THEN 0.5 + 0.5 * dot / (sqrt(sa.q) * sqrt(sb.q)) END AS cosine_sim,
       CASE WHEN n.n < 3 THEN 1.0
            WHEN n.n * sa.q - sa.s * sa.s > 0 AND n.n * sb.q - sb.s * sb.s > 0
            THEN 0.5 + 0.5 * (n.n * dot - sa.s * sb.s) / sqrt((n.n * sa.q - sa.s * sa.s) * (n.n * sb.q - sb.s * sb.s))
       END AS pearson_sim
FROM d JOIN s sa ON sa.movie_id = d.movie_a JOIN s sb ON sb.movie_id = d.movie_b, n
"""

HISTORY_SEEN_SQL = f"""
WITH v AS ({CLEAN_RATINGS_SQL}),
u AS (SELECT user_name FROM v GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 3)
SELECT DISTINCT v.user_name, 'seen' AS kind, v.movie_id, t.title
FROM v JOIN u USING (user_name) JOIN ({CATALOG_SQL}) t USING (movie_id)
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = R.clean_ratings(read_table(spark, data_dir, "movie_ratings"))
    return clean


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.current_ratings(_clean(spark, data_dir))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clean_catalog(read_table(spark, data_dir, "movie_catalog"))


def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ratings, map -1 to 3, write the clean table and a quarantine table with reasons."""
    clean, quarantine = R.clean_ratings(read_table(spark, data_dir, "movie_ratings"))
    out = work_path(spark, "ratings")
    quarantine.write.parquet(f"{out}/quarantine")
    return write_and_reload(spark, clean, f"{out}/clean")


def ratings_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge deliveries as a stream into the current-ratings table (latest rating per pair).

    With the ``state_dir`` of an earlier call the stream goes on where that one stopped.
    """
    return run_upsert(spark, table_source(data_dir, "movie_ratings"), state_dir or work_path(spark, "current-ratings"))


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per movie id; rows without an id dropped."""
    return _catalog(spark, data_dir)


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversible dense user ids, saved beside the models that use them."""
    d = R.user_dictionary(_clean(spark, data_dir))
    return write_and_reload(spark, d, work_path(spark, "user-dictionary"))


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of dense user ids and of distinct movie ids."""
    clean = _clean(spark, data_dir)
    users = clean.agg(F.count_distinct("user_name").alias("n")).select(*R.dense_id_stats(F.col("n"), "user"))
    movies = R.id_stats(clean.select("movie_id").distinct(), "movie_id", "movie")
    return users.unionByName(movies)


def binarize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """liked = 1 when the current rating is above four stars."""
    cur = _current(spark, data_dir)
    return cur.select("user_name", "movie_id", (F.col("rating") > 4).cast("int").alias("liked"))


def user_rating_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current ratings ranked best first (rating, then newest, then movie id)."""
    # A user has one current rating per movie, so the catalogue bounds each window.
    best_first = Window.partitionBy("user_name").orderBy(F.desc("rating"), F.desc("rated_at"), F.asc("movie_id"))
    return _current(spark, data_dir).select(
        "user_name", "movie_id", F.row_number().over(best_first).cast("int").alias("position")
    )


def most_rated_movies(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The movies with the most current ratings, with titles and mean rating."""
    counts = _current(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    best = counts.orderBy(F.desc("n_ratings"), F.asc("movie_id")).limit(top)
    titled = best.join(_catalog(spark, data_dir), "movie_id", "left")
    w = Window.orderBy(F.desc("n_ratings"), F.asc("movie_id"))
    return titled.select(
        F.row_number().over(w).cast("int").alias("position"),
        "movie_id",
        F.coalesce("title", F.lit("")).alias("title"),
        "n_ratings",
        "mean_rating",
    )


def movie_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean, cosine and Pearson similarity of co-rated movie pairs."""
    return R.pair_similarity(_current(spark, data_dir))


def ratings_svd(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k strongest components of the user-by-movie matrix; each user's side is written beside it.

    Absent ratings are 0.  A component is a pattern of taste: movies, and users, can be compared by
    their few values instead of all ratings.
    """
    out = work_path(spark, "ratings-svd")
    current = _current(spark, data_dir).select(F.col("user_name").alias("i"), F.col("movie_id").alias("j"), F.col("rating").alias("v"))
    rows, movies = M.sparse_rows(checkpointed(current))
    rows = write_and_reload(spark, rows, f"{out}/rows")
    found = M.sparse_svd(rows, movies, k)
    users = M.left_factor(rows, found).select(F.col("i").alias("user_name"), "component", "u")
    write_table(users, f"{out}/users")
    values = [
        (c + 1, int(movie), float(s), float(v)) for c, s in enumerate(found.values) for movie, v in zip(movies, found.vectors[:, c], strict=True)
    ]
    return spark.createDataFrame(values, "component int, movie_id int, singular_value double, v double")


def _fit_encoded(spark: SparkSession, data_dir: str, **als_args):
    clean = _clean(spark, data_dir)
    dictionary = R.user_dictionary(clean).cache()
    encoded = R.encode_users(clean, dictionary).select("user_index", "movie_id", "rating").cache()
    return R.fit_als(encoded, **als_args), dictionary, encoded


def als_recommend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ALS (rank 50, 10 iterations, reg 1e-4); top five 'id:title' per user, sorted."""
    model, dictionary, _ = _fit_encoded(spark, data_dir, rank=50, iterations=10, reg=1e-4)
    out = work_path(spark, "als-report")
    model.write().save(f"{out}/model")
    dictionary.write.parquet(f"{out}/user_dictionary")
    report = R.recommendation_report(R.recommendations(model, 5), dictionary, _catalog(spark, data_dir))
    report = write_and_reload(spark, report, f"{out}/table")
    write_lines(report, tuple_line("user_name", "recommendations"), f"{out}/lines", ["user_name"])
    return report


def als_implicit_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-feedback ALS (rank 10, alpha 40); top five 'id:title' per user."""
    model, dictionary, _ = _fit_encoded(
        spark, data_dir, rank=10, iterations=10, reg=0.01, implicit=True, alpha=40.0
    )
    return R.recommendation_report(R.recommendations(model, 5), dictionary, _catalog(spark, data_dir))


def als_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MSE of 6 explicit and 12 implicit ALS settings (10 iterations each)."""
    clean = _clean(spark, data_dir)
    dictionary = R.user_dictionary(clean)
    encoded = checkpointed(R.encode_users(clean, dictionary).select("user_index", "movie_id", "rating"))
    rows = []
    for implicit, alphas in ((False, [None]), (True, [1.0, 40.0])):
        for rank in (10, 50):
            for reg in (1.0, 0.01, 0.0001):
                for alpha in alphas:
                    model = R.fit_als(
                        encoded, rank=rank, iterations=10, reg=reg, implicit=implicit, alpha=alpha or 1.0
                    )
                    rows.append((implicit, rank, reg, alpha, R.train_mse(model, encoded)))
    return spark.createDataFrame(
        rows, "implicit boolean, rank int, reg double, alpha double, train_mse double"
    )


def chosen_users(clean: DataFrame, n: int = 3) -> DataFrame:
    """The n most active users (ties by name), the default audience of the history report."""
    return (
        clean.groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.desc("c"), F.asc("user_name"))
        .limit(n)
        .select("user_name")
    )


def history_vs_recommended(spark: SparkSession, data_dir: str, users: list[str] | None = None) -> DataFrame:
    """Titles each chosen user rated beside the titles recommended to them."""
    model, dictionary, _ = _fit_encoded(spark, data_dir, rank=50, iterations=10, reg=1e-4)
    clean = _clean(spark, data_dir)
    catalog = _catalog(spark, data_dir)
    if users is None:
        chosen = chosen_users(clean)
    else:
        chosen = spark.createDataFrame([(u,) for u in users], "user_name string")
    seen = (
        clean.join(chosen, "user_name", "left_semi")
        .select("user_name", "movie_id")
        .distinct()
        .join(catalog, "movie_id")
        .select("user_name", F.lit("seen").alias("kind"), "movie_id", "title")
    )
    targets = dictionary.join(chosen, "user_name", "left_semi")
    # Movies without a title give way to the next ones, so ask for as many more as there are.
    untitled = model.itemFactors.join(catalog, F.col("id") == F.col("movie_id"), "left_anti").count()
    recs = R.recommendations(model, 5 + untitled, targets.select("user_index")).join(catalog, "movie_id")
    recommended = (
        top_k_per_group(recs, ["user_index"], ["rank"], 5)
        .join(dictionary, "user_index")
        .select("user_name", F.lit("recommended").alias("kind"), "movie_id", "title")
    )
    return seen.unionByName(recommended)


def recommend_exclude_seen(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each user's best n movies among those that they have not rated, with titles."""
    model, dictionary, encoded = _fit_encoded(spark, data_dir, rank=50, iterations=10, reg=1e-4)
    best = R.recommend_unseen(model, encoded.select("user_index", "movie_id").distinct(), n)
    return (
        best.join(_catalog(spark, data_dir), "movie_id", "left")
        .join(dictionary, "user_index")
        .select("user_name", "position", "movie_id", F.coalesce("title", F.lit("")).alias("title"),
                F.col("score").cast("double").alias("predicted"))
    )


# Sizes of the held-out split: ratings in each part, and test ratings whose user and movie are both in train.
HOLDOUT_SIZES_SQL = f"""
WITH r AS (SELECT user_name, movie_id, {unit_hash_sql(111, "user_name || ':' || movie_id")} < 0.8 AS train
           FROM ({CURRENT_RATINGS_SQL}))
SELECT count(*) FILTER (WHERE train) AS n_train, count(*) FILTER (WHERE NOT train) AS n_test,
       count(*) FILTER (WHERE NOT train AND user_name IN (SELECT user_name FROM r WHERE train)
                          AND movie_id IN (SELECT movie_id FROM r WHERE train)) AS n_scored
FROM r
"""


def _holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current ratings with dense user ids, 80% to train on and 20% to test with, by a hash of user and movie."""
    current = _current(spark, data_dir).select("user_name", "movie_id", "rating")
    encoded = R.encode_users(current, R.user_dictionary(current))
    u = unit_hash(111, F.concat_ws(":", "user_name", F.col("movie_id").cast("string")))
    rows = checkpointed(encoded.select("user_index", "movie_id", "rating", (u < 0.8).alias("in_train")))
    return rows.filter("in_train").drop("in_train"), rows.filter("NOT in_train").drop("in_train")


def item_based_recommend(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each user's n unrated movies that are most like the rated ones, with titles."""
    best = R.recommend_similar(_current(spark, data_dir).select("user_name", "movie_id", "rating"), n)
    titled = best.join(_catalog(spark, data_dir), "movie_id", "left")
    return titled.select("user_name", "position", "movie_id", F.coalesce("title", F.lit("")).alias("title"), "score")


def als_holdout_mse(spark: SparkSession, data_dir: str, ranks=(10, 50), regs=(1.0, 0.01, 0.0001)) -> DataFrame:
    """Mean squared error of explicit ALS settings on ratings that no fit has seen."""
    train, test = _holdout(spark, data_dir)
    n_train, n_test = train.count(), test.count()
    rows = []
    for rank in ranks:
        for reg in regs:
            n_scored, mse = 0, None
            if n_train:
                # Test rows whose user or movie has no factors are dropped by the model.
                scored = R.fit_als(train, rank=rank, iterations=10, reg=reg).transform(test)
                n_scored, mse = scored.agg(F.count(F.lit(1)), F.avg((F.col("prediction") - F.col("rating")) ** 2)).first()
            rows.append((rank, reg, n_train, n_test, n_scored, mse))
    return spark.createDataFrame(rows, "rank int, reg double, n_train bigint, n_test bigint, n_scored bigint, test_mse double")


def recommendation_hit_rate(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Share of liked held-out movies among n recommendations, by ALS and by plain popularity."""
    train, test = _holdout(spark, data_dir)
    seen = train.select("user_index", "movie_id")
    liked = test.filter("rating > 4").select("user_index", "movie_id").join(seen, "user_index", "left_semi")
    users = liked.groupBy("user_index").agg(F.count(F.lit(1)).alias("n_liked"))
    asked = checkpointed(seen.join(users, "user_index", "left_semi"))
    if asked.isEmpty():
        als = popular = asked
    else:
        als = R.recommend_unseen(R.fit_als(train, rank=50, iterations=10, reg=1e-4), asked, n)
        popular = R.popular_unseen(seen, n)
    scored = users
    for name, recommended in (("popular", popular), ("als", als)):
        hits = liked.join(recommended, ["user_index", "movie_id"], "left_semi").groupBy("user_index").agg(
            F.count(F.lit(1)).alias(name)
        )
        scored = scored.join(hits, "user_index", "left")
    measures = []
    for name in ("popular", "als"):
        hits = F.coalesce(name, F.lit(0))
        measures += [F.avg(hits / n).alias(f"{name}_precision"), F.avg(hits / F.col("n_liked")).alias(f"{name}_recall")]
    return scored.agg(F.count(F.lit(1)).alias("n_users"), *measures)
