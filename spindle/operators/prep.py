"""Observation validation and feature preparation on ``features array<double>``.

Column statistics (means, deviations, extremes) are one aggregate whose result is
a handful of numbers per feature; they are applied back as literal expressions,
so scaling never joins or shuffles the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.functions.hashing import unit_hash
from spindle.operators.ordering import global_index

WIDTH = 12


def point_problem(width: int = WIDTH) -> Column:
    """Reason an observation is rejected, or NULL when it is valid."""
    f = F.col("features")
    return (
        F.when(F.col("label").isNull() | ~F.col("label").isin(1.0, -1.0), F.lit("bad label"))
        .when(f.isNull() | (F.size(f) != width), F.lit("wrong width"))
        .when(~F.forall(f, lambda x: x.isNotNull() & ~F.isnan(x)), F.lit("missing value"))
    )


def validate_points(raw: DataFrame, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """Valid points with ``y`` in {0, 1}, and the quarantined rows with a reason."""
    staged = raw.withColumn("problem", point_problem(width))
    valid = staged.filter(F.col("problem").isNull()).select(
        "point_id",
        F.when(F.col("label") == 1.0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("y"),
        "class_name",
        "target",
        "weight",
        "features",
    )
    quarantine = staged.filter(F.col("problem").isNotNull()).select(
        *raw.columns, F.col("problem").alias("reason")
    )
    return valid, quarantine


def feature_stats(df: DataFrame, width: int = WIDTH, col: str = "features") -> dict[str, list]:
    """Per-feature mean, population stdev, min and max in one aggregate."""
    exprs = []
    for j in range(width):
        x = F.col(col)[j]
        exprs += [F.avg(x), F.stddev_pop(x), F.min(x), F.max(x)]
    row = df.agg(*exprs).first()
    vals = list(row)
    return {
        "mean": vals[0::4],
        "std": vals[1::4],
        "min": vals[2::4],
        "max": vals[3::4],
    }


def _rebuild(col: str, width: int, fn) -> Column:
    return F.array(*[fn(j, F.col(col)[j]) for j in range(width)])


def standardize(df: DataFrame, width: int = WIDTH, col: str = "features") -> DataFrame:
    """Z-scores with the population deviation; a constant feature becomes 0."""
    s = feature_stats(df, width, col)

    def z(j, x):
        sd = s["std"][j]
        if sd is None or sd == 0:
            return F.lit(0.0)
        return (x - F.lit(s["mean"][j])) / F.lit(sd)

    return df.withColumn(col, _rebuild(col, width, z))


def center(df: DataFrame, width: int = WIDTH, col: str = "features") -> DataFrame:
    """Subtract each feature's mean."""
    s = feature_stats(df, width, col)
    return df.withColumn(col, _rebuild(col, width, lambda j, x: x - F.lit(s["mean"][j])))


def min_max_scale(df: DataFrame, width: int = WIDTH, col: str = "features") -> DataFrame:
    """``(x - min) / (max - min)``; 0.5 when a feature is constant."""
    s = feature_stats(df, width, col)

    def mm(j, x):
        lo, hi = s["min"][j], s["max"][j]
        if hi == lo:
            return F.lit(0.5)
        return (x - F.lit(lo)) / F.lit(hi - lo)

    return df.withColumn(col, _rebuild(col, width, mm))


def impute_mean(df: DataFrame, width: int = WIDTH, col: str = "features") -> DataFrame:
    """Replace NaN or NULL elements by the mean of the feature's other values."""
    def present(x):
        return F.when(x.isNotNull() & ~F.isnan(x), x)

    row = df.agg(*[F.avg(present(F.col(col)[j])) for j in range(width)]).first()
    means = list(row)

    def fill(j, x):
        fill_value = F.lit(means[j]).cast("double")
        return F.when(x.isNull() | F.isnan(x), fill_value).otherwise(x)

    return df.withColumn(col, _rebuild(col, width, fill))


def categorical_levels(df: DataFrame, max_categories: int = 4, width: int = WIDTH, col: str = "features") -> dict[int, list[float]]:
    """Distinct values of each feature with at most ``max_categories`` of them.

    An approximate distinct count first rules out continuous features; the exact
    values are then gathered only for the few remaining ones.
    """
    approx = df.agg(*[F.approx_count_distinct(F.col(col)[j]) for j in range(width)]).first()
    candidates = [j for j in range(width) if approx[j] <= max_categories * 10]
    if not candidates:
        return {}
    pairs = (
        df.select(F.posexplode(col).alias("j", "v"))
        .filter(F.col("j").isin(candidates))
        .groupBy("j", "v")
        .count()
    )
    per = pairs.groupBy("j").agg(F.count(F.lit(1)).alias("k"))
    small = pairs.join(per.filter(F.col("k") <= max_categories), "j").select("j", "v").collect()
    levels: dict[int, list[float]] = {}
    for r in small:
        levels.setdefault(int(r["j"]), []).append(float(r["v"]))
    return {j: sorted(v, key=lambda x: (x != 0.0, x)) for j, v in sorted(levels.items())}


def index_categorical(df: DataFrame, max_categories: int = 4, width: int = WIDTH, col: str = "features") -> DataFrame:
    """Re-code low-arity features as 0..m-1 (0.0 first when present, then ascending)."""
    levels = categorical_levels(df, max_categories, width, col)

    def code(j, x):
        if j not in levels:
            return x
        expr = None
        for idx, v in enumerate(levels[j]):
            expr = (F.when(x == F.lit(v), F.lit(float(idx))) if expr is None else expr.when(x == F.lit(v), F.lit(float(idx))))
        return expr
    cats = F.array(*[F.lit(j) for j in sorted(levels)]).cast("array<int>")
    return df.withColumn(col, _rebuild(col, width, code)).withColumn("categorical", cats)


def random_split_part(seed: int, key: str, train_share: float) -> Column:
    return F.when(unit_hash(seed, key) < train_share, F.lit("train")).otherwise(F.lit("test"))


def split(df: DataFrame, train_share: float, seed: int, key: str = "point_id") -> tuple[DataFrame, DataFrame]:
    """Train and test rows by a hash of seed and key, independent of partitioning."""
    u = unit_hash(seed, key)
    return df.filter(u < train_share), df.filter(u >= train_share)


def folds(df: DataFrame, k: int, seed: int = 42, key: str = "point_id") -> DataFrame:
    return df.withColumn("fold", F.floor(unit_hash(seed, key) * k).cast("int"))


def bootstrap_sample(df: DataFrame, ratio: float = 1.0, seed: int = 42, key: str = "point_id") -> DataFrame:
    """Exactly ``round(n * ratio)`` draws with replacement: draw r takes row floor(u_r * n)."""
    numbered = global_index(df.select(key), [key], "row")
    n = numbered.count()
    m = int(round(n * ratio))
    spark = df.sparkSession
    draws = spark.range(m).select(
        F.col("id").alias("draw"), F.floor(unit_hash(seed, F.col("id")) * F.lit(n)).cast("long").alias("row")
    )
    return draws.join(numbered, "row").select("draw", key)


def one_hot_append(df: DataFrame, cat_col: str, col: str = "features") -> DataFrame:
    """Append one 0/1 column per distinct category (sorted ascending) to the features."""
    cats = [r[0] for r in df.select(cat_col).distinct().orderBy(cat_col).collect()]
    hot = F.array(*[F.when(F.col(cat_col) == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)) for c in cats])
    return df.withColumn(col, F.concat(F.col(col), hot))


def map_elements(col: str = "features") -> dict[str, Column]:
    """Element-wise transforms: half-away-from-zero rounding, floor, ln(1+|x|), 2x+1."""
    f = F.col(col)
    return {
        "rounded": F.transform(f, lambda x: F.round(x, 0)),
        "floored": F.transform(f, lambda x: F.floor(x).cast("double")),
        "log1p_abs": F.transform(f, lambda x: F.log1p(F.abs(x))),
        "scaled": F.transform(f, lambda x: x * 2.0 + 1.0),
    }


def slice_elements(col: str = "features", head: int = 6) -> dict[str, Column]:
    """0-based half-open slices: head [0, head), tail [head, end), even positions, reversed."""
    f = F.col(col)
    return {
        "head": F.slice(f, 1, head),
        "tail": F.when(F.size(f) > head, F.slice(f, head + 1, F.greatest(F.size(f) - head, F.lit(1)))).otherwise(
            F.array().cast("array<double>")
        ),
        "evens": F.filter(f, lambda _x, i: i % 2 == 0),
        "reversed": F.reverse(f),
    }


def set_region(col: str, start: int, stop: int, value: float) -> Column:
    """Features with positions [start, stop) overwritten by a constant."""
    return F.transform(
        F.col(col), lambda x, i: F.when((i >= start) & (i < stop), F.lit(float(value))).otherwise(x)
    )
