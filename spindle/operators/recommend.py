"""Movie-rating preparation, user dictionaries, ALS factorisation and reports.

Ratings arrive dirty: padded user names, a -1 "watched, no score" sentinel that
stands for 3, NULLs, out-of-range values, late rows, re-ratings and repeated
deliveries.  ``clean_ratings`` validates and quarantines; ``current_ratings``
keeps the latest rating per (user, movie) and is associative, so merging
deliveries batch by batch gives the same table as one pass over everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.operators import matrix
from spindle.operators.factorise import Loss, factorise
from spindle.operators.ordering import global_index, top_k_per_group
from spindle.session import checkpointed, work_path
from spindle.sources.sinks import write_and_reload

SENTINEL, SENTINEL_VALUE = -1, 3.0
INT_MAX = 2147483647
#: Movie factors up to this size are sent to every task.
SHARED_FACTOR_BYTES = 256 << 20


def rating_problem(user: str = "user", movie: str = "movie_id", rating: str = "rating"):
    """Reason a rating row is rejected, or NULL when it is valid."""
    u, m, r = F.col(user), F.col(movie), F.col(rating)
    return (
        F.when(u.isNull() | (F.length(u) == 0), F.lit("empty user"))
        .when(m.isNull(), F.lit("missing movie"))
        .when(r.isNull(), F.lit("missing rating"))
        .when(~(r.between(1, 5) | (r == SENTINEL)), F.lit("rating out of range"))
    )


def clean_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ratings into a typed clean table and a quarantine table with reasons."""
    staged = raw.withColumn("user", F.trim(F.col("user_name"), F.lit(" \t\r\n"))).withColumn("problem", rating_problem())
    clean = staged.filter(F.col("problem").isNull()).select(
        F.col("user").alias("user_name"),
        "movie_id",
        F.when(F.col("rating") == SENTINEL, F.lit(SENTINEL_VALUE))
        .otherwise(F.col("rating").cast("double"))
        .alias("rating"),
        "rated_at",
        "loaded_at",
    )
    quarantine = staged.filter(F.col("problem").isNotNull()).select(
        "user_name", "movie_id", "rating", "rated_at", "loaded_at", F.col("problem").alias("reason")
    )
    return clean, quarantine


def _winner():
    return F.struct("rated_at", "loaded_at", "rating")


def current_ratings(clean: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Latest rating per (user, movie): greatest rated_at, then loaded_at, then rating."""
    if "n_deliveries" not in clean.columns:
        clean = clean.withColumn("n_deliveries", F.lit(1).cast("long"))
    agg = clean.groupBy("user_name", "movie_id").agg(
        F.max_by(F.struct("rating", "rated_at", "loaded_at"), _winner()).alias("w"),
        F.sum("n_deliveries").cast("long").alias("n_deliveries"),
    )
    cols = [
        "user_name",
        "movie_id",
        F.col("w.rating").alias("rating"),
        F.col("w.rated_at").alias("rated_at"),
    ]
    if keep_loaded_at:
        cols.append(F.col("w.loaded_at").alias("loaded_at"))
    return agg.select(*cols, "n_deliveries")


def clean_catalog(raw: DataFrame) -> DataFrame:
    """One title per movie id (greatest in code-point order); rows without an id dropped."""
    return raw.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.max("title").alias("title"))


def user_dictionary(clean: DataFrame) -> DataFrame:
    """Dense 0-based ids in ascending byte order of user name; fails past the int range."""
    users = clean.select("user_name").distinct()
    indexed = global_index(users, ["user_name"], "idx")
    checked = F.when(
        F.col("idx") > F.lit(INT_MAX), F.raise_error(F.lit("more users than fit in an int id"))
    ).otherwise(F.col("idx"))
    return indexed.select("user_name", checked.cast("int").alias("user_index"))


def encode_users(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    return ratings.join(dictionary, "user_name")


def id_stats(ids: DataFrame, col: str, dimension: str) -> DataFrame:
    """n, mean, population stdev, min and max of a column of distinct ids."""
    c = F.col(col).cast("double")
    return ids.agg(
        F.lit(dimension).alias("dimension"),
        F.count(F.lit(1)).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_pop(c).alias("stdev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def dense_id_stats(n: Column, dimension: str) -> list:
    """The columns of ``id_stats`` for the ids 0 to n - 1, which follow from their number alone."""
    n = n.cast("double")
    some = n > 0
    return [
        F.lit(dimension).alias("dimension"),
        n.cast("long").alias("n"),
        F.when(some, (n - 1) / 2).alias("mean"),
        F.when(some, F.sqrt((n * n - 1) / 12)).alias("stdev"),
        F.when(some, F.lit(0.0)).alias("min"),
        F.when(some, n - 1).alias("max"),
    ]


def fit_als(
    ratings: DataFrame,
    rank: int = 50,
    iterations: int = 10,
    reg: float = 1e-4,
    implicit: bool = False,
    alpha: float = 1.0,
    seed: int = 42,
) -> ALSModel:
    """Alternating least squares on ``user_index, movie_id, rating``.

    While the movies' factors are small enough to share, each movie's ratings are summed where they lie.
    A larger catalogue is fitted in blocks of movies, where all ratings of one movie meet in one task.
    """
    n_movies = ratings.select("movie_id").distinct().count()
    if 0 < n_movies * rank * 8 <= SHARED_FACTOR_BYTES:
        return factorise(ratings, rank, iterations, Loss(reg, implicit, alpha), seed)
    blocks = max(10, ratings.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        implicitPrefs=implicit,
        alpha=alpha,
        userCol="user_index",
        itemCol="movie_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
    )
    return als.fit(ratings)


def recommendations(model: ALSModel, n: int = 5, users: DataFrame | None = None) -> DataFrame:
    """Top-n items per user as rows ``user_index, rank, movie_id, score``."""
    recs = model.recommendForAllUsers(n) if users is None else model.recommendForUserSubset(users, n)
    return recs.select(
        "user_index", F.posexplode("recommendations").alias("rank", "rec")
    ).select("user_index", "rank", F.col("rec.movie_id").alias("movie_id"), F.col("rec.rating").alias("score"))


def recommend_unseen(model: ALSModel, seen: DataFrame, n: int = 5) -> DataFrame:
    """Top-n movies per user outside ``seen``, as rows ``user_index, position, movie_id, score``.

    ``seen`` holds distinct ``user_index, movie_id``.  A user with s seen movies has n unseen ones among the best
    s + n, so users are asked in tiers of similar s; rows asked for stay in proportion to the ratings.
    """
    tiered = checkpointed(
        seen.groupBy("user_index").agg(F.ceil(F.log(4.0, F.count(F.lit(1)) + n)).cast("int").alias("tier"))
    )
    parts = [
        recommendations(model, 4**tier, tiered.filter(F.col("tier") == tier).select("user_index"))
        for (tier,) in sorted(tiered.select("tier").distinct().collect())
    ]
    if not parts:
        return seen.sparkSession.createDataFrame([], "user_index int, position int, movie_id int, score float")
    unseen = reduce(DataFrame.unionByName, parts).join(seen, ["user_index", "movie_id"], "left_anti")
    best = top_k_per_group(unseen, ["user_index"], [F.desc("score"), F.asc("movie_id")], n)
    return best.select("user_index", "position", "movie_id", "score")


def popular_unseen(seen: DataFrame, n: int = 5) -> DataFrame:
    """Each user's n most rated movies outside ``seen`` (ties to the smaller id), as ``user_index, movie_id``.

    Movies are numbered by popularity; a user with s seen movies has n unseen ones among the first s + n numbers.
    """
    counts = seen.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    ranked = global_index(counts, [F.desc("n_ratings"), F.asc("movie_id")], "number").select("movie_id", "number")
    last = F.least(F.count(F.lit(1)) + n, F.lit(ranked.count())) - 1
    numbers = seen.groupBy("user_index").agg(F.sequence(F.lit(0).cast("long"), last).alias("numbers"))
    taken = seen.join(ranked, "movie_id").select("user_index", "number")
    unseen = numbers.select("user_index", F.explode("numbers").alias("number")).join(
        taken, ["user_index", "number"], "left_anti"
    )
    return top_k_per_group(unseen, ["user_index"], ["number"], n).join(ranked, "number").select("user_index", "movie_id")


def recommendation_report(recs: DataFrame, dictionary: DataFrame, catalog: DataFrame) -> DataFrame:
    """One ``id:title,...`` string per user name in descending score order."""
    titled = recs.join(catalog, "movie_id", "left").withColumn(
        "entry", F.concat(F.col("movie_id").cast("string"), F.lit(":"), F.coalesce("title", F.lit("")))
    )
    per_user = titled.groupBy("user_index").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "entry"))), lambda s: s["entry"]),
            ",",
        ).alias("recommendations")
    )
    return per_user.join(dictionary, "user_index").select("user_name", "recommendations")


def train_mse(model: ALSModel, ratings: DataFrame) -> float | None:
    """Mean squared error of predictions against the input ratings."""
    scored = model.transform(ratings)
    return scored.agg(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).first()[0]


def pair_similarity(current: DataFrame, rows_per_task: int = 2048) -> DataFrame:
    """Euclidean, cosine and Pearson similarity of movie columns of the user x movie matrix.

    Absent entries are 0 and N counts all users.  Pair sums come from a self-join
    on user; a user with many ratings is split into ``ceil(count / rows_per_task)``
    salt groups on one side (the other side is replicated per salt), so a single
    heavy user never lands in one task, and the pair sums are combined map-side.
    """
    # Materialised once: the matrix feeds the user count, the salts, both join sides and the column sums.
    m = checkpointed(current.select("user_name", "movie_id", F.col("rating").cast("double").alias("r")))
    n_users = m.select("user_name").distinct().count()
    per_user = m.groupBy("user_name").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_task)).cast("int").alias("salts")
    )
    sized = m.join(per_user, "user_name")
    left = sized.select(
        "user_name",
        F.pmod(F.xxhash64("movie_id"), F.col("salts")).cast("int").alias("salt"),
        F.col("movie_id").alias("movie_a"),
        F.col("r").alias("ra"),
    )
    right = sized.select(
        "user_name",
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        F.col("movie_id").alias("movie_b"),
        F.col("r").alias("rb"),
    )
    dots = (
        left.join(right, ["user_name", "salt"])
        .filter(F.col("movie_a") < F.col("movie_b"))
        .groupBy("movie_a", "movie_b")
        .agg(F.sum(F.col("ra") * F.col("rb")).alias("dot"))
    )
    stats = m.groupBy("movie_id").agg(F.sum("r").alias("s"), F.sum(F.col("r") * F.col("r")).alias("q"))
    sa = stats.select(F.col("movie_id").alias("movie_a"), F.col("s").alias("sa"), F.col("q").alias("qa"))
    sb = stats.select(F.col("movie_id").alias("movie_b"), F.col("s").alias("sb"), F.col("q").alias("qb"))
    j = dots.join(sa, "movie_a").join(sb, "movie_b")
    n = F.lit(float(n_users))
    dist = F.sqrt(F.greatest(F.col("qa") + F.col("qb") - 2 * F.col("dot"), F.lit(0.0)))
    norms = F.sqrt(F.col("qa")) * F.sqrt(F.col("qb"))
    var_a = n * F.col("qa") - F.col("sa") * F.col("sa")
    var_b = n * F.col("qb") - F.col("sb") * F.col("sb")
    pearson = F.when(n < 3, F.lit(1.0)).otherwise(
        F.when(
            (var_a > 0) & (var_b > 0),
            0.5 + 0.5 * (n * F.col("dot") - F.col("sa") * F.col("sb")) / F.sqrt(var_a * var_b),
        )
    )
    return j.select(
        F.col("movie_a").cast("int").alias("movie_a"),
        F.col("movie_b").cast("int").alias("movie_b"),
        (1.0 / (1.0 + dist)).alias("euclidean_sim"),
        F.when(norms > 0, 0.5 + 0.5 * F.col("dot") / norms).alias("cosine_sim"),
        pearson.alias("pearson_sim"),
    )


def recommend_similar(ratings: DataFrame, n: int = 5, tile: int = 512) -> DataFrame:
    """Each user's best n movies by their likeness to the movies that the user rated.

    ``ratings`` has ``user_name, movie_id, rating`` with positive ratings, one per user and movie.  A
    movie's score is the sum of the user's ratings, each times the cosine of both movies' rating columns,
    rounded to 6 decimals.  That is the rating matrix times the table of cosines, which is made and used
    in tiles of ``tile`` movies: each user's ratings are multiplied where they lie, so no movie is a join key.
    Movies that nobody rated along with one of the user's are left out.
    """
    entries = ratings.select(F.col("user_name").alias("i"), F.col("movie_id").alias("j"), F.col("rating").alias("v"))
    rows, movies = matrix.sparse_rows(checkpointed(entries))
    rows = write_and_reload(rows.sparkSession, rows, work_path(rows.sparkSession, "rating-rows"))
    schema = "user_name string, movie_id int, score double"
    found = []
    for start, cosines in matrix.cosine_tiles(rows, movies, tile):
        held = rows.sparkSession.sparkContext.broadcast(cosines)

        def best(batches: Iterator[pd.DataFrame], start: int = start, held: Broadcast = held) -> Iterator[pd.DataFrame]:
            width = held.value.shape[1]
            for piece, row, col, val in matrix.row_slices(batches):
                score = matrix.sparse_product(row, col, val, len(piece), held.value)
                score = np.where(score > 0, np.round(score, 6), -1.0)
                seen = (col >= start) & (col < start + width)
                score[row[seen], col[seen] - start] = -1.0
                # A stable sort leaves equal scores in the order of the movie ids.
                order = np.argsort(-score, axis=1, kind="stable")[:, :n]
                user, at = np.nonzero(np.take_along_axis(score, order, axis=1) >= 0)
                movie = order[user, at]
                yield pd.DataFrame({"user_name": piece["i"].to_numpy()[user], "movie_id": movies[start + movie], "score": score[user, movie]})

        found.append(write_and_reload(rows.sparkSession, rows.mapInPandas(best, schema), work_path(rows.sparkSession, "similar-movies")))
    if not found:
        return rows.sparkSession.createDataFrame([], "user_name string, position int, movie_id int, score double")
    ranked = Window.partitionBy("user_name").orderBy(F.desc("score"), "movie_id")
    best_of_all = reduce(DataFrame.unionByName, found).withColumn("position", F.row_number().over(ranked).cast("int"))
    return best_of_all.filter(F.col("position") <= n).select("user_name", "position", "movie_id", "score")
