"""Learners composed from DataFrame aggregates, plus thin wrappers of ``pyspark.ml``.

Iterative fits (gradient descent, k-means, AdaBoost.R2) run one distributed
aggregate per iteration over a persisted training table; only the model (a
weight vector, a few centres) lives on the driver between iterations.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions.vectors import vsum
from spindle.operators.ordering import top_k_per_group
from spindle.operators.prep import WIDTH
from spindle.session import checkpointed


def with_vector(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


# ---------------------------------------------------------------- gradient descent

def row_blocks(df: DataFrame, col: str, response: str, fold: str | None) -> DataFrame:
    """Rows packed once per Arrow batch as binary float blocks, so that each pass only multiplies matrices."""

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                x, r, f = (batch.column(0).flatten(), batch.column(1), batch.column(2))
                blocks = [np.ascontiguousarray(c.to_numpy(zero_copy_only=False), dtype=float).tobytes() for c in (x, r, f)]
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in blocks], ["x", "r", "f"])

    part = F.lit(-1.0) if fold is None else F.col(fold).cast("double")
    rows = df.select(F.col(col).alias("x"), F.col(response).cast("double").alias("r"), part.alias("f"))
    return rows.mapInArrow(pack, "x binary, r binary, f binary")


def _gradient_pass(blocks: DataFrame, w: np.ndarray, held_out: np.ndarray, loss: str) -> tuple[np.ndarray, np.ndarray]:
    """Summed row gradients at each weight vector (a row of ``w``) over the rows outside its held-out fold."""
    m, d = w.shape

    def partial(batches):
        acc = np.zeros((m, d + 1))
        for batch in batches:
            for x, r, f in zip(*(batch.column(i).to_pylist() for i in range(3))):
                x, y, f = np.frombuffer(x).reshape(-1, d), np.frombuffer(r)[:, None], np.frombuffer(f)[:, None]
                margin = x @ w.T
                if loss == "squared":
                    coef = margin - y
                elif loss == "logistic":
                    coef = 1.0 / (1.0 + np.exp(-margin)) - y
                else:
                    sign = 2.0 * y - 1.0
                    coef = np.where(sign * margin < 1.0, -sign, 0.0)
                used = f != held_out
                acc[:, :d] += np.where(used, coef, 0.0).T @ x
                acc[:, d] += used.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(acc.size, dtype=np.int32)), pa.array(acc.ravel())], ["k", "v"])

    acc = np.zeros(m * (d + 1))
    for k, v in blocks.mapInArrow(partial, "k int, v double").groupBy("k").agg(F.sum("v")).collect():
        acc[k] = v
    acc = acc.reshape(m, d + 1)
    return acc[:, :d], acc[:, d]


def fold_descent(
    df: DataFrame, loss: str, iterations: int, step: float = 1.0, reg: float = 0.0, response: str = "y",
    width: int = WIDTH, tol: float = 0.001, col: str = "features", fold: str | None = None, held_out: tuple[int, ...] = (0,),
) -> tuple[np.ndarray, int]:
    """Full-batch (sub)gradient descent without intercept from zero, one weight vector per held-out fold.

    ``w <- w (1 - eta reg) - eta mean(g)`` with ``eta = step / sqrt(t)``; a vector rests once
    ``|dw| < tol * max(|w|, 1)``.  Losses: ``squared``, ``logistic``, ``hinge``.  All folds share one pass over the
    persisted rows per iteration; the weights travel in the task closure, so no plan is recompiled.
    """
    if loss not in ("squared", "logistic", "hinge"):
        raise ValueError(loss)
    blocks = row_blocks(df, col, response, fold).persist()
    folds = np.array(held_out, dtype=float)
    w, moving, t_done = np.zeros((len(folds), width)), np.ones(len(folds), dtype=bool), 0
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, iterations + 1):
            g_sum, n = _gradient_pass(blocks, w[moving], folds[moving], loss)
            eta = step / math.sqrt(t)
            new = w[moving] * (1.0 - eta * reg) - eta * g_sum / np.maximum(n, 1.0)[:, None]
            size = np.maximum(np.linalg.norm(new, axis=1), 1.0)
            converged = np.linalg.norm(new - w[moving], axis=1) < tol * size
            w[moving] = new
            moving[np.flatnonzero(moving)[converged]] = False
            t_done = t
            if not moving.any():
                break
    blocks.unpersist()
    return w, t_done


def descent(df: DataFrame, loss: str, iterations: int, step: float = 1.0, reg: float = 0.0, **options) -> tuple[np.ndarray, int]:
    """One weight vector fitted to all rows by the descent of ``fold_descent``."""
    w, t = fold_descent(df, loss, iterations, step, reg, **options)
    return w[0], t


# ---------------------------------------------------------------- least squares

def ols_stats(df: DataFrame, group: str | None = None, response: str = "target", width: int = WIDTH, col: str = "features") -> dict:
    """Sufficient statistics per group: n, sum x, X^T X, sum y, X^T y, sum y^2."""
    x = [F.col(col)[j] for j in range(width)]
    y = F.col(response)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    exprs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    exprs += [F.sum(v).alias(f"sx{j}") for j, v in enumerate(x)]
    exprs += [F.sum(v * y).alias(f"sxy{j}") for j, v in enumerate(x)]
    exprs += [F.sum(x[i] * x[j]).alias(f"g{i}_{j}") for i, j in pairs]
    rows = (df.groupBy(group).agg(*exprs) if group else df.agg(*exprs)).collect()
    out = {}
    for r in rows:
        sxx = np.zeros((width, width))
        for i, j in pairs:
            sxx[i, j] = sxx[j, i] = r[f"g{i}_{j}"]
        out[r[group] if group else None] = {
            "n": float(r["n"]), "sy": float(r["sy"]), "syy": float(r["syy"]),
            "sx": np.array([r[f"sx{j}"] for j in range(width)], dtype=float),
            "sxy": np.array([r[f"sxy{j}"] for j in range(width)], dtype=float),
            "sxx": sxx,
        }
    return out


def add_stats(parts: list[dict]) -> dict:
    keys = ["n", "sy", "syy", "sx", "sxy", "sxx"]
    return {k: sum(p[k] for p in parts) for k in keys}


def ols_solve(s: dict) -> tuple[float, np.ndarray] | None:
    """Intercept and minimum-norm feature coefficients from sufficient statistics."""
    n = s["n"]
    if n == 0:
        return None
    mx, my = s["sx"] / n, s["sy"] / n
    cxx = s["sxx"] - n * np.outer(mx, mx)
    cxy = s["sxy"] - n * mx * my
    scale = max(np.abs(cxx).max(), 1e-300)
    w = np.linalg.pinv(cxx, rcond=1e-12, hermitian=True) @ cxy if scale > 0 else np.zeros_like(mx)
    return float(my - w @ mx), w


def sse_from_stats(s: dict, b: float, w: np.ndarray) -> float:
    """Sum of squared residuals of ``b + w.x`` over the rows behind ``s``."""
    return float(
        s["syy"] - 2 * (b * s["sy"] + w @ s["sxy"]) + s["n"] * b * b + 2 * b * (w @ s["sx"]) + w @ s["sxx"] @ w
    )


def linear_prediction(b: float, w: np.ndarray, col: str = "features"):
    return F.lit(float(b)) + vsum([F.col(col)[j] * F.lit(float(w[j])) for j in range(len(w))])


# ---------------------------------------------------------------- nearest neighbours

def _pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def knn_candidates(
    train: DataFrame, queries: DataFrame, k: int, block_rows: int = 4096, max_pivots: int = 128,
    key: str = "point_id", col: str = "features", label: str = "class_name",
) -> DataFrame:
    """Exact k nearest training rows per query by (squared distance, key).

    Training rows are grouped by their nearest pivot (a hashed sample of rows).  A query first searches its own
    group, which bounds its k-th distance; then it visits only the groups that the triangle inequality can't rule
    out.  Of equal training vectors the k smallest keys are enough, so copies don't swell a group.  Large groups are
    cut into blocks; each pair of a query block and a training block is one task that keeps k rows per query.
    """
    rows = top_k_per_group(train.select(key, col, label), [col], [key], k, "copy").drop("copy")
    sample = rows.orderBy(F.xxhash64(key), key).limit(max_pivots).select(col).collect()
    if not sample:
        return queries.sparkSession.createDataFrame([], "qid long, tid long, tlabel string, d2 double, rank int")
    pivots = np.array([r[0] for r in sample], dtype=float)

    def nearest_pivot(batches):
        for pdf in batches:
            if len(pdf):
                dist = _pivot_distances(np.vstack(pdf["f"].to_numpy()), pivots)
                yield pdf.assign(g=dist.argmin(axis=1).astype("int32"), dist=dist.min(axis=1))

    named = rows.select(F.col(key).alias("id"), F.col(col).alias("f"), F.col(label).alias("label"))
    t = checkpointed(named.mapInPandas(nearest_pivot, "id long, f array<double>, label string, g int, dist double"))
    groups = {r["g"]: r for r in t.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.max("dist").alias("radius")).collect()}
    radius = np.array([groups[g]["radius"] if g in groups else -np.inf for g in range(len(pivots))])
    known = np.isfinite(radius)

    def groups_to_visit(batches):
        """The nearest group without a bound yet; with one, every other group that may hold a nearer row."""
        for pdf in batches:
            if len(pdf):
                dist = _pivot_distances(np.vstack(pdf["f"].to_numpy()), pivots)
                own = np.where(known, dist, np.inf).argmin(axis=1)
                mine = np.arange(len(pivots)) == own[:, None]
                bound = pdf["bound"].to_numpy(dtype=float)[:, None]
                # The slack covers rounding of the distances.
                near = known & (dist - radius <= bound + 1e-9 * (1.0 + dist + np.where(known, radius, 0.0)))
                q, g = np.nonzero(np.where(np.isnan(bound), mine, near & ~mine))
                yield pd.DataFrame({"id": pdf["id"].to_numpy()[q], "f": pdf["f"].to_numpy()[q], "g": g.astype("int32")})

    asked = queries.select(F.col(key).alias("id"), F.col(col).alias("f"))
    visit = "id long, f array<double>, g int"
    first = checkpointed(_search_groups(
        asked.withColumn("bound", F.lit(float("nan"))).mapInPandas(groups_to_visit, visit), t, groups, k, block_rows))
    # Fewer than k rows found: no bound, so every group is visited.
    bounds = first.groupBy(F.col("qid").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.sqrt(F.max("d2"))).otherwise(float("inf")).alias("bound"))
    second = _search_groups(asked.join(bounds, "id").select("id", "f", "bound").mapInPandas(groups_to_visit, visit),
                            t, groups, k, block_rows)
    return top_k_per_group(first.unionByName(second), ["qid"], ["d2", "tid"], k, "rank")


def _search_groups(visits: DataFrame, t: DataFrame, groups: dict, k: int, block_rows: int) -> DataFrame:
    """The k nearest rows of each visited group per query, as ``qid, tid, tlabel, d2``."""
    visits = checkpointed(visits)
    asked = dict(visits.groupBy("g").count().collect())
    if not asked:
        return visits.sparkSession.createDataFrame([], "qid long, tid long, tlabel string, d2 double")

    def blocks(counts: dict):
        return F.element_at(F.array(*[F.lit(math.ceil(counts.get(g, 0) / block_rows)) for g in range(max(groups) + 1)]), F.col("g") + 1)

    tb, qb = blocks({g: r["n"] for g, r in groups.items()}), blocks(asked)
    t = t.filter(F.col("g").isin(list(asked))).select(
        "g", F.col("id").alias("tid"), F.col("f").alias("tf"), F.col("label").alias("tlabel"),
        F.pmod(F.xxhash64("id"), tb).cast("int").alias("tb"), F.explode(F.sequence(F.lit(0), qb - 1)).alias("qb"),
    )
    q = visits.select(
        "g", F.col("id").alias("qid"), F.col("f").alias("qf"),
        F.pmod(F.xxhash64("id"), qb).cast("int").alias("qb"), F.explode(F.sequence(F.lit(0), tb - 1)).alias("tb"),
    )
    schema = T.StructType([
        T.StructField("qid", T.LongType()), T.StructField("tid", T.LongType()),
        T.StructField("tlabel", T.StringType()), T.StructField("d2", T.DoubleType()),
    ])

    def local_topk(qpdf: pd.DataFrame, tpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or tpdf.empty:
            return pd.DataFrame({c: [] for c in schema.names})
        tx = np.vstack(tpdf["tf"].to_numpy()).astype(float)
        tids = tpdf["tid"].to_numpy()
        order = np.argsort(tids, kind="stable")
        tx, tids, tl = tx[order], tids[order], tpdf["tlabel"].to_numpy()[order]
        tn = (tx * tx).sum(axis=1)
        qx_all, qids = np.vstack(qpdf["qf"].to_numpy()).astype(float), qpdf["qid"].to_numpy()
        kk = min(k, len(tids))
        extra = min(len(tids), kk + 8)
        out_q, out_t, out_l, out_d = [], [], [], []
        for s in range(0, len(qids), 1024):
            qx = qx_all[s : s + 1024]
            qn = (qx * qx).sum(axis=1)
            # Candidates by the BLAS form |q|^2 + |t|^2 - 2 q.t, then exact distances on them.
            approx = qn[:, None] + tn[None, :] - 2.0 * (qx @ tx.T)
            cand = np.argpartition(approx, extra - 1, axis=1)[:, :extra] if extra < len(tids) else np.tile(np.arange(len(tids)), (len(qx), 1))
            exact = ((qx[:, None, :] - tx[cand]) ** 2).sum(axis=2)
            # Rounding of the BLAS form is below this margin, so a row outside the
            # candidates cannot beat the exact k-th distance unless the margin check fails.
            margin = 1e-9 * (qn + tn.max() + 1.0)
            if extra < len(tids):
                outside = np.partition(approx, extra - 1, axis=1)[:, extra - 1]
            else:
                outside = np.full(len(qx), np.inf)
            for r in range(len(qx)):
                d, c = exact[r], cand[r]
                ranked = np.lexsort((tids[c], d))[:kk]
                if d[ranked[-1]] + margin[r] >= outside[r] - margin[r]:
                    full = ((tx - qx[r]) ** 2).sum(axis=1)
                    pick = np.lexsort((tids, full))[:kk]
                    dist = full[pick]
                else:
                    pick, dist = c[ranked], d[ranked]
                out_q.append(np.full(kk, qids[s + r]))
                out_t.append(tids[pick])
                out_l.append(tl[pick])
                out_d.append(dist)
        return pd.DataFrame({
            "qid": np.concatenate(out_q), "tid": np.concatenate(out_t),
            "tlabel": np.concatenate(out_l), "d2": np.concatenate(out_d),
        })

    return q.groupBy("g", "qb", "tb").cogroup(t.groupBy("g", "qb", "tb")).applyInPandas(local_topk, schema)


def majority_vote(neighbours: DataFrame) -> DataFrame:
    """Most votes per query; a tie goes to the tied label holding the nearest neighbour."""
    votes = neighbours.groupBy("qid", "tlabel").agg(F.count(F.lit(1)).alias("v"), F.min("rank").alias("best"))
    return votes.groupBy("qid").agg(
        F.min_by("tlabel", F.struct(-F.col("v"), F.col("best"))).alias("prediction")
    )


# ---------------------------------------------------------------- k-means

def nearest_centre(centres: list[np.ndarray], col: str = "features", width: int = WIDTH):
    """(cluster, squared distance) of the nearest centre; ties go to the lower number, and without centres both are null."""
    if not centres:
        return F.lit(None).cast("int"), F.lit(None).cast("double")
    d = [vsum([(F.col(col)[j] - F.lit(float(c[j]))) * (F.col(col)[j] - F.lit(float(c[j]))) for j in range(width)]) for c in centres]
    best_i, best_d = F.lit(0), d[0]
    for i in range(1, len(d)):
        better = d[i] < best_d
        best_i = F.when(better, F.lit(i)).otherwise(best_i)
        best_d = F.when(better, d[i]).otherwise(best_d)
    return best_i, best_d


def first_distinct_vectors(df: DataFrame, k: int, key: str = "point_id", col: str = "features") -> list[np.ndarray]:
    """The first k different vectors in ascending order of the key (fewer if fewer exist), one small pass each."""
    found: list[np.ndarray] = []
    rest = df
    while len(found) < k:
        first = rest.agg(F.min_by(col, key)).first()[0]
        if first is None:
            break
        found.append(np.array(first, dtype=float))
        rest = rest.filter(F.col(col) != F.array(*[F.lit(float(v)) for v in first]))
    return found


def parallel_seeds(df: DataFrame, k: int, seed: int = 42, col: str = "features") -> list[np.ndarray]:
    """Start centres by k-means|| seeding: Spark's k-means stopped before its first iteration."""
    start = KMeans(featuresCol="vec", k=k, initMode="k-means||", maxIter=0, seed=seed)
    return [np.asarray(c) for c in start.fit(with_vector(df, col)).clusterCenters()]


def kmeans(df: DataFrame, init: list[np.ndarray], max_iter: int = 20, tol: float = 1e-4, width: int = WIDTH, col: str = "features"):
    """Lloyd iterations from given centres; one grouped aggregate per iteration."""
    data = df.select(col).persist()
    centres = [np.array(c, dtype=float) for c in init]
    iters = 0
    for _ in range(max_iter):
        cid, _ = nearest_centre(centres, col, width)
        rows = data.groupBy(cid.alias("c")).agg(*[F.avg(F.col(col)[j]) for j in range(width)]).collect()
        new = [c.copy() for c in centres]
        for r in rows:
            new[int(r[0])] = np.array([float(v) for v in list(r)[1:]])
        iters += 1
        moved = max(np.linalg.norm(a - b) for a, b in zip(new, centres))
        centres = new
        if moved <= tol:
            break
    cid, d2 = nearest_centre(centres, col, width)
    summary = data.groupBy(cid.alias("cluster")).agg(F.count(F.lit(1)).alias("size"), F.sum(d2).alias("cost")).collect()
    data.unpersist()
    return centres, {int(r["cluster"]): (int(r["size"]), float(r["cost"])) for r in summary}, iters


# ---------------------------------------------------------------- Gaussian naive Bayes

def gaussian_state(df: DataFrame, label: str = "class_name", width: int = WIDTH, col: str = "features") -> DataFrame:
    """Mergeable state per class (and for all rows, class NULL): count, mean and M2 per feature."""
    def agg_for(frame, key):
        exprs = [F.count(F.lit(1)).alias("n")]
        for j in range(width):
            x = F.col(col)[j]
            exprs += [F.avg(x).alias(f"m{j}"), (F.var_pop(x) * F.count(F.lit(1))).alias(f"q{j}")]
        return frame.groupBy(key).agg(*exprs) if key else frame.agg(*exprs)

    per_class = agg_for(df, label).withColumnRenamed(label, "class_name")
    overall = agg_for(df, None).withColumn("class_name", F.lit(None).cast("string"))
    wide = per_class.unionByName(overall)
    return wide.select(
        "class_name", "n",
        F.explode(F.array(*[F.struct(F.lit(j).alias("feature"), F.col(f"m{j}").alias("mean"), F.col(f"q{j}").alias("m2")) for j in range(width)])).alias("s"),
    ).select("class_name", F.col("s.feature").alias("feature"), F.col("n").cast("long").alias("n"), "s.mean", "s.m2")


def merge_gaussian_state(a: DataFrame, b: DataFrame) -> DataFrame:
    """Chan et al. pairwise merge of (n, mean, M2) per class and feature."""
    keys = ["class_name", "feature"]
    j = a.alias("a").join(b.alias("b"), [a["class_name"].eqNullSafe(b["class_name"]), a["feature"] == b["feature"]], "full")
    na, nb = F.coalesce(F.col("a.n"), F.lit(0)), F.coalesce(F.col("b.n"), F.lit(0))
    ma, mb = F.coalesce(F.col("a.mean"), F.lit(0.0)), F.coalesce(F.col("b.mean"), F.lit(0.0))
    qa, qb = F.coalesce(F.col("a.m2"), F.lit(0.0)), F.coalesce(F.col("b.m2"), F.lit(0.0))
    n = na + nb
    delta = mb - ma
    mean = F.when(n > 0, ma + delta * nb / n)
    m2 = qa + qb + F.when(n > 0, delta * delta * na * nb / n).otherwise(0.0)
    return j.select(
        F.coalesce(F.col("a.class_name"), F.col("b.class_name")).alias("class_name"),
        F.coalesce(F.col("a.feature"), F.col("b.feature")).alias("feature"),
        n.cast("long").alias("n"), mean.alias("mean"), m2.alias("m2"),
    ).select(*keys, "n", "mean", "m2")


def gaussian_model(state: DataFrame) -> DataFrame:
    """Priors, means and variances (plus 1e-9 x the largest overall variance) from the state; no rows from an empty one."""
    overall = state.filter(F.col("class_name").isNull())
    vmax, total = overall.agg(F.max(F.col("m2") / F.col("n")), F.max("n")).first()
    per = state.filter(F.col("class_name").isNotNull())
    return per.select(
        "class_name", F.col("feature").cast("int").alias("feature"),
        (F.col("n") / F.lit(float(total or 0))).alias("prior"), "mean",
        (F.col("m2") / F.col("n") + F.lit(1e-9 * float(vmax or 0))).alias("variance"),
    )


def gaussian_fold_log_odds(df: DataFrame, fold: str = "fold", width: int = WIDTH, col: str = "features"):
    """Log odds of ``y`` = 1 by a Gaussian naive Bayes fitted on all folds but the row's own.

    One aggregate gives count, mean and squared deviations per fold and class; a fold's model merges the others'.
    """
    x = [F.col(col)[j] for j in range(width)]
    rows = df.groupBy(fold, "y").agg(F.count(F.lit(1)), *[F.avg(v) for v in x], *[F.var_pop(v) for v in x]).collect()

    def merged(parts):
        n, mean, var = (np.array([r[2] for r in parts], dtype=float)[:, None],
                        np.array([r[3 : 3 + width] for r in parts]), np.array([r[3 + width :] for r in parts]))
        centre = (n * mean).sum(axis=0) / n.sum()
        return n.sum(), centre, (n * (var + (mean - centre) ** 2)).sum(axis=0) / n.sum()

    odds = F.lit(None).cast("double")
    for held in sorted({r[0] for r in rows}):
        train = [r for r in rows if r[0] != held]
        classes = [[r for r in train if r[1] == y] for y in (1.0, 0.0)]
        if not all(classes):
            value = F.lit(math.inf if classes[0] else -math.inf)
        else:
            floor = max(1e-9 * merged(train)[2].max(), 1e-300)
            value = F.lit(0.0)
            for part, sign in zip(classes, (1.0, -1.0)):
                n, mean, var = merged(part)
                var = var + floor
                value = value + sign * float(math.log(n) - 0.5 * np.log(var).sum())
                value = value - sign * vsum([(x[j] - float(mean[j])) * (x[j] - float(mean[j])) / float(2 * var[j]) for j in range(width)])
        odds = F.when(F.col(fold) == held, value).otherwise(odds)
    return odds


# ---------------------------------------------------------------- boosted regression trees

def boost_trees(df: DataFrame, response: str, rounds: int, max_depth: int, col: str = "vec"):
    """AdaBoost.R2 with linear loss: ``beta`` and weighted error per round, and the ensemble's training RMSE.

    Each round stores the rows once with their new weight and all predictions so far, so the next tree and the
    final median read them instead of running earlier trees again.  A perfect tree ends the boosting, and a
    tree with a weighted error of one half or more ends it without being kept.
    """
    data = checkpointed(df.select(col, response, F.lit(1.0).alias("w"), F.array().cast("array<double>").alias("preds")))
    betas, errors = [], []
    for r in range(rounds if not data.isEmpty() else 0):
        tree = DecisionTreeRegressor(featuresCol=col, labelCol=response, weightCol="w", maxDepth=max_depth, seed=42 + r).fit(data)
        scored = tree.transform(data).withColumn("err", F.abs(F.col("prediction") - F.col(response)))
        worst, missed, total = scored.agg(F.max("err"), F.sum(F.col("w") * F.col("err")), F.sum("w")).first()
        error = missed / (worst * total) if worst else 0.0
        if error >= 0.5:
            break
        beta = max(error / (1.0 - error), 1e-10)
        betas.append(beta)
        errors.append(error)
        weight = F.col("w") / total * F.pow(F.lit(beta), 1.0 - F.col("err") / (worst or 1.0))
        data = checkpointed(scored.select(col, response, weight.alias("w"), F.array_append("preds", F.col("prediction")).alias("preds")))
        if not worst:
            break
    if not betas:
        return betas, errors, None
    median = weighted_median(F.col("preds"), [math.log(1.0 / b) for b in betas])
    return betas, errors, data.agg(F.sqrt(F.avg((median - F.col(response)) ** 2))).first()[0]


# ---------------------------------------------------------------- weighted median

def weighted_median(preds, weights: list[float]):
    """The value of the array ``preds`` at which the cumulative weight, in order of value, reaches half."""
    w = F.lit([float(v) for v in weights])
    pairs = F.array_sort(F.transform(preds, lambda p, i: F.struct(p.alias("p"), F.get(w, i).alias("w"))))
    half = 0.5 * math.fsum(weights)
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("median"))
    # The last value stands in where rounding keeps the sum just below half.
    return F.aggregate(
        pairs, start,
        lambda acc, t: F.struct(
            (acc["sum"] + t["w"]).alias("sum"),
            F.when((acc["sum"] >= half) & acc["median"].isNotNull(), acc["median"]).otherwise(t["p"]).alias("median"),
        ),
        lambda acc: acc["median"],
    )


# ---------------------------------------------------------------- kernel features

def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    d2 = ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)
    return np.exp(-gamma * d2)


def nystrom_map(landmarks: np.ndarray, gamma: float, rcond: float = 1e-10) -> np.ndarray:
    """``K_LL^(-1/2)`` with tiny eigenvalues dropped (columns of the feature map)."""
    kll = rbf(landmarks, landmarks, gamma)
    vals, vecs = np.linalg.eigh(kll)
    keep = vals > rcond * vals.max()
    return vecs[:, keep] / np.sqrt(vals[keep])


def kernel_stats(df: DataFrame, landmarks: np.ndarray, proj: np.ndarray, gamma: float, response: str, col: str = "features"):
    """Sufficient statistics of the Nystrom features, summed per partition in NumPy."""
    m = proj.shape[1]
    schema = "k int, v double"

    def partial(batches):
        acc = np.zeros(1 + m + 1 + m + m * m + 1)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[col].to_numpy())
            y = pdf[response].to_numpy(dtype=float)
            phi = rbf(x, landmarks, gamma) @ proj
            acc[0] += len(y)
            acc[1 : 1 + m] += phi.sum(axis=0)
            acc[1 + m] += y.sum()
            acc[2 + m : 2 + 2 * m] += phi.T @ y
            acc[2 + 2 * m : 2 + 2 * m + m * m] += (phi.T @ phi).ravel()
            acc[-1] += (y * y).sum()
        yield pd.DataFrame({"k": np.arange(len(acc), dtype=np.int32), "v": acc})

    rows = df.select(col, response).mapInPandas(partial, schema).groupBy("k").agg(F.sum("v").alias("v")).collect()
    acc = np.zeros(1 + m + 1 + m + m * m + 1)
    for r in rows:
        acc[r["k"]] = r["v"]
    return {
        "n": acc[0], "sx": acc[1 : 1 + m], "sy": acc[1 + m], "sxy": acc[2 + m : 2 + 2 * m],
        "sxx": acc[2 + 2 * m : 2 + 2 * m + m * m].reshape(m, m), "syy": acc[-1],
    }


def ridge_solve(s: dict, alpha: float) -> tuple[float, np.ndarray]:
    n = s["n"]
    mx, my = s["sx"] / n, s["sy"] / n
    cxx = s["sxx"] - n * np.outer(mx, mx)
    cxy = s["sxy"] - n * mx * my
    w = np.linalg.solve(cxx + alpha * np.eye(len(mx)), cxy)
    return float(my - w @ mx), w


def kernel_predict(df: DataFrame, landmarks, proj, gamma, b, w, key: str, col: str = "features", extra: list[str] = ()):
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("prediction", T.DoubleType())] +
                          [T.StructField(e, T.DoubleType()) for e in extra])

    def score(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[col].to_numpy())
            phi = rbf(x, landmarks, gamma) @ proj
            out = pd.DataFrame({key: pdf[key].to_numpy(), "prediction": b + phi @ w})
            for e in extra:
                out[e] = pdf[e].to_numpy(dtype=float)
            yield out

    return df.select(key, col, *extra).mapInPandas(score, schema)


def kernel_gradient(df: DataFrame, landmarks, proj, gamma, b, w, epsilon: float, response: str, col: str = "features"):
    """Mean subgradient of the epsilon-insensitive loss and the count outside the tube."""
    m = len(w)

    def partial(batches):
        acc = np.zeros(m + 4)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[col].to_numpy())
            y = pdf[response].to_numpy(dtype=float)
            phi = rbf(x, landmarks, gamma) @ proj
            r = b + phi @ w - y
            s = np.where(r > epsilon, 1.0, np.where(r < -epsilon, -1.0, 0.0))
            acc[:m] += phi.T @ s
            acc[m] += s.sum()
            acc[m + 1] += (s != 0).sum()
            acc[m + 2] += len(y)
            acc[m + 3] += np.maximum(np.abs(r) - epsilon, 0.0).sum()
        yield pd.DataFrame({"k": np.arange(m + 4, dtype=np.int32), "v": acc})

    rows = df.select(col, response).mapInPandas(partial, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()
    acc = np.zeros(m + 4)
    for r in rows:
        acc[r["k"]] += r["v"]
    return acc[:m], acc[m], acc[m + 1], acc[m + 2], acc[m + 3]


def kernel_tube_descent(train, landmarks, proj, gamma, b, w, epsilon, response, c, iterations):
    """Subgradient steps on ``|w|^2 / (2 c n)`` plus the mean tube loss, from a start that is never made worse.

    Returns the best intercept and weights, the rows outside their tube, the row count and every step's objective.
    """
    best, objectives = None, []
    for t in range(1, iterations + 2):
        g, gb, outside, n, loss = kernel_gradient(train, landmarks, proj, gamma, b, w, epsilon, response)
        lam = 1.0 / (c * n)
        objectives.append(lam / 2 * float(w @ w) + loss / n)
        if best is None or objectives[-1] < best[0]:
            best = (objectives[-1], b, w, outside, n)
        eta = 1.0 / math.sqrt(t)
        w, b = w - eta * (lam * w + g / n), b - eta * gb / n
    return *best[1:], objectives
