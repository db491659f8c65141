"""Column statistics, similarity and split scores over observation tables.

Second moments of a fixed-width table are one aggregate of ``d(d+1)/2`` sums
that Spark combines map-side; only the ``d x d`` result reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.operators.ordering import prefix_sums
from spindle.operators.prep import WIDTH


def column_summary(df: DataFrame, width: int = WIDTH, col: str = "features") -> DataFrame:
    """Per feature: mean, sample variance, min, max, non-zeros, L1 and L2 norms."""
    per = []
    for j in range(width):
        x = F.col(col)[j]
        per.append(
            F.struct(
                F.lit(j).alias("feature"),
                F.avg(x).alias("mean"),
                F.var_samp(x).alias("variance"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
                F.count_if(x != 0).alias("nnz"),
                F.sum(F.abs(x)).alias("norm_l1"),
                F.sqrt(F.sum(x * x)).alias("norm_l2"),
            )
        )
    return df.agg(F.array(*per).alias("s")).select(F.explode("s").alias("s")).select("s.*")


def covariance(df: DataFrame, width: int = WIDTH, col: str = "features") -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, column means and the sample covariance (NaN below two rows).

    A first pass takes the means and a second one sums products of centred values, which keeps full
    precision where a column's mean is far from 0.
    """
    x = [F.col(col)[j] for j in range(width)]
    n, *means = df.agg(F.count(F.lit(1)), *[F.avg(v) for v in x]).first()
    if n < 2:
        return n, np.array([math.nan if m is None else m for m in means]), np.full((width, width), math.nan)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    centred = [v - F.lit(m) for v, m in zip(x, means)]
    sums = df.agg(*[F.sum(centred[i] * centred[j]) for i, j in pairs]).first()
    cov = np.zeros((width, width))
    for (i, j), v in zip(pairs, sums):
        cov[i, j] = cov[j, i] = v / (n - 1)
    return n, np.array(means), cov


def covariance_matrix(df: DataFrame, width: int = WIDTH, col: str = "features") -> DataFrame:
    """Sample covariance of every ordered feature pair; null below two rows."""
    n, _, cov = covariance(df, width, col)
    cells = [(i, j, float(cov[i, j]) if n > 1 else None) for i in range(width) for j in range(width)]
    return df.sparkSession.createDataFrame(cells, "i int, j int, value double")


def column_cosine(df: DataFrame, width: int = WIDTH, col: str = "features") -> DataFrame:
    """Exact cosine of every column pair i < j; NULL when a column has zero norm."""
    x = [F.col(col)[j] for j in range(width)]
    sq = [F.sum(v * v) for v in x]
    cells = []
    for i in range(width):
        for j in range(i + 1, width):
            denom = F.sqrt(sq[i]) * F.sqrt(sq[j])
            cells.append(
                F.struct(
                    F.lit(i).alias("i"),
                    F.lit(j).alias("j"),
                    F.when(denom > 0, F.sum(x[i] * x[j]) / denom).alias("cosine"),
                )
            )
    return df.agg(F.array(*cells).alias("c")).select(F.explode("c").alias("c")).select("c.*")


def column_cosine_sampled(
    df: DataFrame, threshold: float = 0.5, width: int = WIDTH, col: str = "features",
    key: str = "point_id", seed: int = 7, oversample: float = 1000.0,
) -> DataFrame:
    """DIMSUM estimate of column cosines, accurate for pairs at or above ``threshold``.

    Each entry is kept with probability ``min(1, sqrt(g) / |c_j|)`` (``g`` grows with
    ``log n / threshold``), decided by a hash of row and column, and kept pairs are
    scaled by ``1 / (min(sqrt g, |c_i|) min(sqrt g, |c_j|))``, so heavy columns are
    sampled down and the pair work per row stays bounded.  Estimates may exceed 1.
    """
    from spindle.functions.hashing import unit_hash

    norms_row = df.agg(*[F.sqrt(F.sum(F.col(col)[j] * F.col(col)[j])) for j in range(width)]).first()
    norms = [float(v or 0.0) for v in norms_row]
    n = df.count()
    gamma = oversample * math.log(max(n, 2)) / threshold
    sg = math.sqrt(gamma)
    probs = [sg / c if c > 0 else 0.0 for c in norms]
    scale = [min(sg, c) if c > 0 else 1.0 for c in norms]
    kept = []
    for j in range(width):
        if norms[j] == 0:
            continue
        u = unit_hash(seed, F.concat_ws(":", F.col(key).cast("string"), F.lit(str(j))))
        kept.append(
            F.when((F.col(col)[j] != 0) & (u < F.lit(probs[j])),
                   F.struct(F.lit(j).alias("j"), (F.col(col)[j] / F.lit(scale[j])).alias("w")))
        )
    entries = df.select(F.filter(F.array(*kept).cast("array<struct<j:int,w:double>>"), lambda s: s.isNotNull()).alias("e"))
    pairs = entries.select(
        F.explode(
            F.flatten(
                F.transform(
                    "e",
                    lambda a: F.transform(
                        F.filter("e", lambda b: b["j"] > a["j"]),
                        lambda b: F.struct(a["j"].alias("i"), b["j"].alias("j"), (a["w"] * b["w"]).alias("p")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.i").alias("i"), F.col("p.j").alias("j")).agg(F.sum("p.p").alias("cosine"))


def gini_split(df: DataFrame, feature: int, threshold: float, label: str = "class_name", col: str = "features") -> DataFrame:
    """Weighted and unweighted Gini impurity of the split ``x_feature < threshold``."""
    side = F.when(F.col(col)[feature] < F.lit(threshold), F.lit("left")).otherwise(F.lit("right"))
    counts = df.groupBy(side.alias("side"), label).agg(F.count(F.lit(1)).alias("c"))
    per_side = counts.groupBy("side").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("c")).alias("sq")
    )
    gini = F.when(F.col("n") > 0, 1.0 - F.col("sq") / (F.col("n") * F.col("n"))).otherwise(0.0)
    g = per_side.select("side", "n", gini.alias("g"))
    return g.agg(
        F.coalesce(F.sum(F.when(F.col("side") == "left", F.col("n"))), F.lit(0)).cast("long").alias("n_left"),
        F.coalesce(F.sum(F.when(F.col("side") == "right", F.col("n"))), F.lit(0)).cast("long").alias("n_right"),
        (F.sum(F.col("g") * F.col("n")) / F.sum("n")).alias("weighted"),
        F.sum("g").alias("unweighted"),
    )


def best_split(df: DataFrame, width: int = WIDTH, label: str = "class_name", col: str = "features") -> DataFrame:
    """Lowest weighted Gini over every feature and observed value (left is ``x < t``).

    Class counts per (feature, value) are turned into counts of rows strictly
    below each value by a distributed prefix sum, so no feature's values are
    gathered into one task.
    """
    classes = [r[0] for r in df.select(label).distinct().orderBy(label).collect()]
    per = (
        df.select(F.posexplode(col).alias("feature", "t"), label)
        .groupBy("feature", "t")
        .agg(*[F.count_if(F.col(label) == F.lit(c)).cast("double").alias(f"c{k}") for k, c in enumerate(classes)])
    )
    names = [f"c{k}" for k in range(len(classes))]
    pre = prefix_sums(per, ["feature", "t"], names)
    per_feature = pre.groupBy("feature").agg(
        *[F.min_by(f"before_{c}", "t").alias(f"start_{c}") for c in names], *[F.sum(c).alias(f"total_{c}") for c in names]
    )
    # One row per feature: a broadcast spares the shuffle of all values into as few tasks.
    j = pre.join(F.broadcast(per_feature), "feature")
    left = [F.col(f"before_{c}") - F.col(f"start_{c}") for c in names]
    right = [F.col(f"total_{c}") - lv for c, lv in zip(names, left)]
    nl = sum(left[1:], left[0])
    nr = sum(right[1:], right[0])

    def gini(parts, n):
        sq = sum([p * p for p in parts[1:]], parts[0] * parts[0])
        return F.when(n > 0, 1.0 - sq / (n * n)).otherwise(0.0)

    score = (gini(left, nl) * nl + gini(right, nr) * nr) / (nl + nr)
    scored = j.select(F.col("feature").cast("int").alias("feature"), F.col("t").alias("threshold"), score.alias("gini"))
    best = scored.agg(F.min_by(F.struct("feature", "threshold", "gini"), F.struct("gini", "feature", "threshold")).alias("b"))
    return best.select("b.*")


def information_gain(df: DataFrame, width: int = WIDTH, label: str = "class_name", col: str = "features") -> DataFrame:
    """ID3 gain and C4.5 gain ratio per feature, each distinct value a category."""
    n = F.col("n")
    cls = df.groupBy(label).agg(F.count(F.lit(1)).alias("c"))
    total = df.count()
    h_s = cls.agg(-F.sum((F.col("c") / total) * F.log2(F.col("c") / total))).first()[0] or 0.0
    cells = df.select(F.posexplode(col).alias("feature", "v"), label).groupBy("feature", "v", label).agg(
        F.count(F.lit(1)).alias("c")
    )
    vc = cells.groupBy("feature", "v").agg(F.sum("c").alias("n"))
    ent = cells.join(vc, ["feature", "v"]).groupBy("feature", "v", "n").agg(
        (-F.sum((F.col("c") / n) * F.log2(F.col("c") / n))).alias("h")
    )
    per_feature = ent.groupBy("feature").agg(
        (F.lit(h_s) - F.sum((n / total) * F.col("h"))).alias("gain"),
        (-F.sum((n / total) * F.log2(n / total))).alias("split_info"),
    )
    ratio = F.when(F.col("split_info") > 0, F.col("gain") / F.col("split_info"))
    rows = per_feature.select(F.col("feature").cast("int").alias("feature"), "gain", ratio.alias("gain_ratio")).cache()
    mean_gain = rows.agg(F.avg("gain")).first()[0]
    pick = (
        rows.filter((F.col("gain") >= F.lit(mean_gain)) & F.col("gain_ratio").isNotNull())
        .agg(F.min_by("feature", F.struct(-F.col("gain_ratio"), F.col("feature"))))
        .first()[0]
    )
    return rows.withColumn("chosen", F.col("feature") == F.lit(pick) if pick is not None else F.lit(False))


def label_entropy(df: DataFrame, label: str) -> DataFrame:
    """Class counts, shares and Shannon entropy (base 2)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    shares = counts.withColumn("share", F.col("n") / F.lit(total))
    h = shares.agg(-F.sum(F.col("share") * F.log2("share"))).first()[0]
    return shares.withColumn("entropy", F.lit(h))
