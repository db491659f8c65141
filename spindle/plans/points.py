"""Jobs over ``labeled_points``: validation, preparation, matrices and statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.hashing import unit_hash, unit_hash_sql
from spindle.functions.vectors import vsum
from spindle.operators import matrix as M
from spindle.operators import prep
from spindle.operators import stats as S
from spindle.operators.prep import WIDTH
from spindle.operators.ordering import global_index
from spindle.session import checkpointed, work_path
from spindle.sources.sinks import write_and_reload
from spindle.sources.tables import read_table

# DuckDB text of point validation: label +-1, exactly 12 features, none NaN or NULL.
VALID_POINTS_SQL = """
SELECT point_id, CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END AS y, class_name, target, weight, features
FROM labeled_points
WHERE label IN (1.0, -1.0) AND len(features) = 12
  AND len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0
"""

TABLE_SHAPE_SQL = f"""
SELECT count(*) AS n_rows, (SELECT count(*) FROM ({VALID_POINTS_SQL})) AS n_valid,
       CAST(min(len(features)) AS INTEGER) AS min_width, CAST(max(len(features)) AS INTEGER) AS max_width
FROM labeled_points
"""

VECTOR_PROFILE_SQL = """
SELECT point_id, CAST(len(features) AS INTEGER) AS size,
       CAST(len(list_filter(features, lambda x: x <> 0)) AS INTEGER) AS nnz,
       sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm2
FROM labeled_points
"""

TO_ENTRIES_SQL = """
SELECT point_id AS i, CAST(j - 1 AS INTEGER) AS j, features[j] AS v
FROM (SELECT point_id, features, unnest(range(1, len(features) + 1)) AS j FROM labeled_points)
WHERE features[j] <> 0
"""

TRANSPOSE_ENTRIES_SQL = f"SELECT j AS i, i AS j, v FROM ({TO_ENTRIES_SQL})"

GRAM_MATRIX_SQL = f"""
WITH e AS (SELECT i, j, v FROM ({TO_ENTRIES_SQL}) WHERE i IN (SELECT point_id FROM ({VALID_POINTS_SQL})))
SELECT a.j AS r, b.j AS c, sum(a.v * b.v) AS value FROM e a JOIN e b ON a.i = b.i GROUP BY 1, 2
"""

_FEATURE_ROWS = f"""
SELECT point_id, CAST(j AS INTEGER) AS feature, features[j + 1] AS x
FROM (SELECT point_id, features, unnest(range(12)) AS j FROM ({VALID_POINTS_SQL}))
"""

MATRIX_REDUCE_SQL = f"""
WITH f AS ({_FEATURE_ROWS})
SELECT feature, sum(x) AS col_sum, max(x) AS col_max, arg_max(point_id, (x, -point_id)) AS argmax,
       sum(sum(x)) OVER () AS total
FROM f GROUP BY feature
"""

ROW_SUMS_SQL = f"""
SELECT point_id, list_sum(features) AS row_sum, list_max(features) AS row_max,
       CAST(list_position(features, list_max(features)) - 1 AS INTEGER) AS argmax
FROM ({VALID_POINTS_SQL})
"""

PROJECT_ROWS_SQL = f"""
SELECT point_id, list_sum(features) AS y0,
       list_sum(list_transform(range(12), lambda j: CASE WHEN j % 2 = 0 THEN features[j + 1] ELSE -features[j + 1] END)) AS y1
FROM ({VALID_POINTS_SQL})
"""

MAP_FEATURES_SQL = f"""
SELECT point_id,
       list_transform(features, lambda x: CAST(sign(x) * floor(abs(x) + 0.5) AS DOUBLE)) AS rounded,
       list_transform(features, lambda x: CAST(floor(x) AS DOUBLE)) AS floored,
       list_transform(features, lambda x: ln(1 + abs(x))) AS log1p_abs,
       list_transform(features, lambda x: 2 * x + 1) AS scaled
FROM ({VALID_POINTS_SQL})
"""

SLICE_FEATURES_SQL = """
SELECT point_id, features[1:6] AS head,
       CASE WHEN len(features) > 6 THEN features[7:] ELSE []::DOUBLE[] END AS tail,
       list_filter(features, lambda x, i: i % 2 = 1) AS evens, list_reverse(features) AS reversed
FROM labeled_points
"""

MATRIX_REGION_SQL = f"""
SELECT point_id, features[3:5] AS block,
       list_transform(range(12), lambda j: CASE WHEN j BETWEEN 2 AND 4 THEN 0.0 ELSE features[j + 1] END) AS features
FROM ({VALID_POINTS_SQL})
"""


def _split_sql(seed: int, share: float) -> str:
    return f"CASE WHEN {unit_hash_sql(seed, 'point_id')} < {share} THEN 'train' ELSE 'test' END"


RANDOM_SPLIT_SQL = f"SELECT point_id, {_split_sql(42, 0.7)} AS part FROM labeled_points"

ASSIGN_FOLDS_SQL = f"""
SELECT point_id, CAST(floor({unit_hash_sql(42, 'point_id')} * 5) AS INTEGER) AS fold
FROM ({VALID_POINTS_SQL})
"""

BOOTSTRAP_SAMPLE_SQL = f"""
WITH v AS (SELECT point_id, row_number() OVER (ORDER BY point_id) - 1 AS rn FROM ({VALID_POINTS_SQL})),
n AS (SELECT count(*) AS n FROM v),
d AS (SELECT r AS draw, CAST(floor({unit_hash_sql(42, 'r')} * (SELECT n FROM n)) AS BIGINT) AS rn
      FROM (SELECT unnest(range((SELECT n FROM n))) AS r))
SELECT d.draw, v.point_id FROM d JOIN v USING (rn)
"""

COLUMN_SUMMARY_SQL = f"""
SELECT feature, avg(x) AS mean, var_samp(x) AS variance, min(x) AS min, max(x) AS max,
       count(*) FILTER (WHERE x <> 0) AS nnz, sum(abs(x)) AS norm_l1, sqrt(sum(x * x)) AS norm_l2
FROM ({_FEATURE_ROWS}) GROUP BY feature
"""

COVARIANCE_MATRIX_SQL = f"""
WITH f AS ({_FEATURE_ROWS})
SELECT a.feature AS i, b.feature AS j, covar_samp(a.x, b.x) AS value
FROM f a JOIN f b ON a.point_id = b.point_id GROUP BY 1, 2
"""

COLUMN_COSINE_SQL = f"""
WITH f AS ({_FEATURE_ROWS})
SELECT a.feature AS i, b.feature AS j,
       CASE WHEN sum(a.x * a.x) > 0 AND sum(b.x * b.x) > 0
            THEN sum(a.x * b.x) / (sqrt(sum(a.x * a.x)) * sqrt(sum(b.x * b.x))) END AS cosine
FROM f a JOIN f b ON a.point_id = b.point_id AND a.feature < b.feature GROUP BY 1, 2
"""

_SCALE_STATS = f"""
SELECT feature, avg(x) AS m, stddev_pop(x) AS sd, min(x) AS lo, max(x) AS hi FROM ({_FEATURE_ROWS}) GROUP BY feature
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({_FEATURE_ROWS}), s AS ({_SCALE_STATS})
SELECT point_id, list(CASE WHEN sd = 0 THEN 0.0 ELSE (x - m) / sd END ORDER BY feature) AS features
FROM f JOIN s USING (feature) GROUP BY point_id
"""

CENTER_FEATURES_SQL = f"""
WITH f AS ({_FEATURE_ROWS}), s AS ({_SCALE_STATS})
SELECT point_id, list(x - m ORDER BY feature) AS features FROM f JOIN s USING (feature) GROUP BY point_id
"""

MIN_MAX_SCALE_SQL = f"""
WITH f AS ({_FEATURE_ROWS}), s AS ({_SCALE_STATS})
SELECT point_id, list(CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY feature) AS features
FROM f JOIN s USING (feature) GROUP BY point_id
"""

IMPUTE_MEAN_SQL = """
WITH r AS (SELECT point_id, features FROM labeled_points WHERE len(features) = 12),
f AS (SELECT point_id, j AS feature, features[j + 1] AS x FROM (SELECT point_id, features, unnest(range(12)) AS j FROM r)),
s AS (SELECT feature, avg(x) FILTER (WHERE x IS NOT NULL AND NOT isnan(x)) AS m FROM f GROUP BY feature)
SELECT point_id, list(CASE WHEN x IS NULL OR isnan(x) THEN m ELSE x END ORDER BY feature) AS features
FROM f JOIN s USING (feature) GROUP BY point_id
"""

GINI_SPLIT_SCORE_SQL = f"""
WITH c AS (SELECT features[1] < 0 AS left_side, class_name, count(*) AS c FROM ({VALID_POINTS_SQL}) GROUP BY 1, 2),
s AS (SELECT left_side, sum(c) AS n, 1 - sum(c * c) / (sum(c) * sum(c)) AS g FROM c GROUP BY 1)
SELECT CAST(coalesce(sum(n) FILTER (WHERE left_side), 0) AS BIGINT) AS n_left,
       CAST(coalesce(sum(n) FILTER (WHERE NOT left_side), 0) AS BIGINT) AS n_right,
       sum(g * n) / sum(n) AS weighted, sum(g) AS unweighted FROM s
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH p AS (SELECT y, CASE WHEN features[1] > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM ({VALID_POINTS_SQL})),
c AS (SELECT y, prediction, count(*) AS n FROM p GROUP BY 1, 2),
t AS (SELECT sum(n) FILTER (WHERE y = prediction) AS k, sum(n) AS total FROM c)
SELECT y, prediction, n, CAST(t.k AS BIGINT) AS n_correct, t.k / t.total AS accuracy, 1 - t.k / t.total AS error_rate
FROM c, t
"""

ROC_AUC_SQL = f"""
WITH v AS (SELECT y, features[1] AS s FROM ({VALID_POINTS_SQL})),
pos AS (SELECT s FROM v WHERE y = 1.0), neg AS (SELECT s FROM v WHERE y = 0.0)
SELECT (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
         (SELECT sum(CASE WHEN pos.s > neg.s THEN 1.0 WHEN pos.s = neg.s THEN 0.5 ELSE 0.0 END) FROM pos, neg)
         / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
"""

NB_GAUSSIAN_FIT_SQL = f"""
WITH f AS (SELECT v.class_name, r.feature, r.x FROM ({_FEATURE_ROWS}) r JOIN ({VALID_POINTS_SQL}) v USING (point_id)),
n AS (SELECT count(*) AS n FROM ({VALID_POINTS_SQL})),
eps AS (SELECT 1e-9 * max(vp) AS e FROM (SELECT feature, var_pop(x) AS vp FROM f GROUP BY feature))
SELECT class_name, feature, count(*) / (SELECT n FROM n) AS prior, avg(x) AS mean,
       var_pop(x) + (SELECT e FROM eps) AS variance
FROM f GROUP BY class_name, feature
"""

_CLASS_MEANS = f"""
SELECT class_name, feature, avg(x) AS m FROM ({_FEATURE_ROWS}) r JOIN ({VALID_POINTS_SQL}) v USING (point_id)
GROUP BY class_name, feature
"""

ASSIGN_CLUSTERS_SQL = f"""
WITH d AS (SELECT r.point_id, c.class_name AS cluster, sum((r.x - c.m) * (r.x - c.m)) AS sq_dist
           FROM ({_FEATURE_ROWS}) r JOIN ({_CLASS_MEANS}) c USING (feature) GROUP BY 1, 2)
SELECT point_id, arg_min(cluster, (sq_dist, cluster)) AS cluster, min(sq_dist) AS sq_dist FROM d GROUP BY point_id
"""

CLUSTERING_COST_SQL = f"SELECT count(*) AS n, sum(sq_dist) AS cost FROM ({ASSIGN_CLUSTERS_SQL})"

CENTROID_OFFSETS_SQL = f"""
WITH r AS (SELECT r.point_id, r.feature, r.x, c.m FROM ({_FEATURE_ROWS}) r JOIN ({VALID_POINTS_SQL}) v USING (point_id)
           JOIN ({_CLASS_MEANS}) c ON c.class_name = v.class_name AND c.feature = r.feature)
SELECT point_id, list(x - m ORDER BY feature) AS diff, sum((x - m) * (x - m)) AS sq_dist,
       sqrt(sum((x - m) * (x - m))) AS dist, sum(x * m) AS dot FROM r GROUP BY point_id
"""

CONCAT_FEATURES_SQL = f"""
WITH c AS (SELECT list(DISTINCT class_name ORDER BY class_name) AS cs FROM ({VALID_POINTS_SQL}))
SELECT point_id, list_concat(features, list_transform(c.cs, lambda k: CASE WHEN k = class_name THEN 1.0 ELSE 0.0 END)) AS features
FROM ({VALID_POINTS_SQL}), c
"""

LIBSVM_EXPORT_SQL = """
SELECT point_id, CAST(label AS VARCHAR) || ' ' ||
       array_to_string(list_transform(range(12), lambda j: CAST(j + 1 AS VARCHAR) || ':' || CAST(features[j + 1] AS VARCHAR)), ' ') AS line
FROM labeled_points
WHERE label IN (1.0, -1.0) AND len(features) = 12
  AND len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0
"""


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = prep.validate_points(read_table(spark, data_dir, "labeled_points"))
    return valid


def points_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate observations, map labels to 0/1, quarantine malformed rows, write the clean table."""
    valid, quarantine = prep.validate_points(read_table(spark, data_dir, "labeled_points"))
    out = work_path(spark, "points")
    quarantine.write.parquet(f"{out}/quarantine")
    return write_and_reload(spark, valid, f"{out}/clean")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, valid rows and the range of vector widths."""
    raw = read_table(spark, data_dir, "labeled_points")
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(prep.point_problem().isNull()).alias("n_valid"),
        F.min(F.size("features")).cast("int").alias("min_width"),
        F.max(F.size("features")).cast("int").alias("max_width"),
    )


def vector_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, non-zero count and Euclidean norm of every vector, malformed ones included."""
    f = F.col("features")
    return read_table(spark, data_dir, "labeled_points").select(
        "point_id",
        F.size(f).cast("int").alias("size"),
        F.size(F.filter(f, lambda x: x != 0)).cast("int").alias("nnz"),
        F.sqrt(F.aggregate(f, F.lit(0.0), lambda s, x: s + x * x)).alias("norm2"),
    )


def to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense vectors as a sparse entry table (all rows, any width)."""
    return M.to_entries(read_table(spark, data_dir, "labeled_points"))


def transpose_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry table with row and column swapped."""
    return M.transpose(M.to_entries(read_table(spark, data_dir, "labeled_points")))


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``A^T A`` of the valid points, from their entry table."""
    entries = M.to_entries(valid_points(spark, data_dir))
    return M.gram(entries)


def matrix_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column totals, maxima with the row holding them, and the grand total."""
    return M.column_reduce(valid_points(spark, data_dir))


def row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row totals, maxima and the position of the maximum."""
    r = M.row_reduce()
    return valid_points(spark, data_dir).select("point_id", *[v.alias(k) for k, v in r.items()])


PROJECTION = np.array([[1.0, 1.0 if i % 2 == 0 else -1.0] for i in range(WIDTH)])


def project_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors times a fixed 12 x 2 matrix: the sum and the alternating sum."""
    return valid_points(spark, data_dir).select("point_id", *M.project("features", PROJECTION, WIDTH, ["y0", "y1"]))


def class_means(valid: DataFrame, width: int = WIDTH) -> DataFrame:
    """Mean feature vector per class (one row per class)."""
    return valid.groupBy("class_name").agg(
        F.array(*[F.avg(F.col("features")[j]) for j in range(width)]).alias("centre")
    )


def with_class_row(valid: DataFrame, per_class: DataFrame, broadcast_rows: int = 10_000) -> DataFrame:
    """Add each point's row of a table per class; up to ``broadcast_rows`` classes the points aren't shuffled."""
    per_class = checkpointed(per_class)
    if per_class.count() <= broadcast_rows:
        per_class = F.broadcast(per_class)
    same = valid["class_name"].eqNullSafe(per_class["class_name"])
    return valid.join(per_class, same).drop(per_class["class_name"])


def centroid_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference, distance and dot product between each point and its class mean."""
    valid = valid_points(spark, data_dir)
    j = with_class_row(valid, class_means(valid))
    diff = F.zip_with("features", "centre", lambda x, m: x - m)
    sq = vsum([(F.col("features")[i] - F.col("centre")[i]) * (F.col("features")[i] - F.col("centre")[i]) for i in range(WIDTH)])
    return j.select(
        "point_id",
        diff.alias("diff"),
        sq.alias("sq_dist"),
        F.sqrt(sq).alias("dist"),
        vsum([F.col("features")[i] * F.col("centre")[i] for i in range(WIDTH)]).alias("dot"),
    )


MATRIX_ELEMENTWISE_SQL = f"""
WITH v AS ({VALID_POINTS_SQL}), f AS ({_FEATURE_ROWS}),
m AS (SELECT class_name, feature, max(x) AS b FROM f JOIN v USING (point_id) GROUP BY ALL)
SELECT point_id, list(x + b ORDER BY f.feature) AS total, list(x * b ORDER BY f.feature) AS product,
       list(CASE WHEN b <> 0 THEN x / b END ORDER BY f.feature) AS ratio,
       list(x < b ORDER BY f.feature) AS below, list(x = b ORDER BY f.feature) AS equal
FROM f JOIN v USING (point_id) JOIN m ON m.feature = f.feature AND m.class_name IS NOT DISTINCT FROM v.class_name
GROUP BY point_id
"""


def matrix_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, product, ratio and comparisons of every feature with its maximum in the point's class."""
    valid = valid_points(spark, data_dir)
    maxima = valid.groupBy("class_name").agg(F.array(*[F.max(F.col("features")[j]) for j in range(WIDTH)]).alias("top"))

    def each(fn):
        return F.zip_with("features", "top", fn)

    return with_class_row(valid, maxima).select(
        "point_id",
        each(lambda a, b: a + b).alias("total"),
        each(lambda a, b: a * b).alias("product"),
        each(lambda a, b: F.when(b != 0, a / b)).alias("ratio"),
        each(lambda a, b: a < b).alias("below"),
        each(lambda a, b: a == b).alias("equal"),
    )


MATRIX_STACK_RESHAPE_SQL = f"""
WITH s AS (SELECT features, row_number() OVER (ORDER BY {unit_hash_sql(42, 'point_id')} >= 0.7, point_id) - 1 AS r,
                  count(*) OVER () AS n FROM ({VALID_POINTS_SQL})),
e AS (SELECT r, n, unnest(range(12)) AS c, features FROM s)
SELECT r + n * (c % 2) AS i, CAST(c // 2 AS INTEGER) AS j, features[c + 1] AS v FROM e
"""


def matrix_stack_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows stacked on test rows, reshaped in column-major order to twice the rows and half the columns."""
    in_test = unit_hash(42, "point_id") >= 0.7
    rows = valid_points(spark, data_dir).select("point_id", "features", in_test.alias("in_test"))
    stacked = global_index(rows, ["in_test", "point_id"], "row")
    n = stacked.count()
    cells = stacked.select("row", F.posexplode("features").alias("column", "v"))
    return cells.select(
        (F.col("row") + n * (F.col("column") % 2)).cast("long").alias("i"),
        F.floor(F.col("column") / 2).cast("int").alias("j"),
        "v",
    )


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded, floored, ln(1+|x|) and 2x+1 versions of every vector."""
    return valid_points(spark, data_dir).select("point_id", *[c.alias(k) for k, c in prep.map_elements().items()])


def slice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head, tail, even positions and reversal of every vector (all rows)."""
    raw = read_table(spark, data_dir, "labeled_points")
    return raw.select("point_id", *[c.alias(k) for k, c in prep.slice_elements().items()])


def concat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features followed by one-hot class columns."""
    return prep.one_hot_append(valid_points(spark, data_dir), "class_name").select("point_id", "features")


def matrix_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read block 2..4 of every vector and overwrite it with 0.0."""
    return valid_points(spark, data_dir).select(
        "point_id", F.slice("features", 3, 3).alias("block"), prep.set_region("features", 2, 5, 0.0).alias("features")
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores with the population standard deviation."""
    return prep.standardize(valid_points(spark, data_dir)).select("point_id", "features")


def center_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features minus their means."""
    return prep.center(valid_points(spark, data_dir)).select("point_id", "features")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features rescaled to [0, 1]."""
    return prep.min_max_scale(valid_points(spark, data_dir)).select("point_id", "features")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing elements replaced by the feature mean (rows with 12 features)."""
    rows = read_table(spark, data_dir, "labeled_points").filter(F.size("features") == WIDTH)
    return prep.impute_mean(rows).select("point_id", "features")


def index_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-arity features re-coded as category indices."""
    return prep.index_categorical(valid_points(spark, data_dir)).select("point_id", "features", "categorical")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 assignment by hash of seed 42 and point id."""
    return read_table(spark, data_dir, "labeled_points").select(
        "point_id", prep.random_split_part(42, "point_id", 0.7).alias("part")
    )


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """n draws with replacement, each taking the row numbered floor(u_r * n)."""
    return prep.bootstrap_sample(valid_points(spark, data_dir), 1.0, 42)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five disjoint folds by hash."""
    return prep.folds(valid_points(spark, data_dir), 5, 42).select("point_id", "fold")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature mean, variance, extremes, non-zeros and norms."""
    return S.column_summary(valid_points(spark, data_dir))


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of all 144 ordered feature pairs."""
    return S.covariance_matrix(valid_points(spark, data_dir))


def column_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosine of every feature pair."""
    return S.column_cosine(valid_points(spark, data_dir))


def column_cosine_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled (DIMSUM) cosine estimates for pairs above 0.5."""
    return S.column_cosine_sampled(valid_points(spark, data_dir), 0.5).select(
        F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"), "cosine"
    )


def gini_split_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini impurity of splitting on feature 0 at zero."""
    return S.gini_split(valid_points(spark, data_dir), 0, 0.0)


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature and observed value with the lowest weighted Gini."""
    return S.best_split(valid_points(spark, data_dir))


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain and gain ratio per feature, and the C4.5 choice."""
    return S.information_gain(valid_points(spark, data_dir))


def libsvm_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points as LibSVM lines with the original +-1 label, written as a text folder."""
    raw = read_table(spark, data_dir, "labeled_points")
    valid = raw.filter(prep.point_problem().isNull())
    terms = F.transform(
        "features", lambda x, i: F.concat((i + 1).cast("string"), F.lit(":"), x.cast("string"))
    )
    lines = valid.select("point_id", F.concat_ws(" ", F.col("label").cast("string"), F.array_join(terms, " ")).alias("line"))
    out = work_path(spark, "libsvm")
    lines.select("line").write.text(out)
    return lines


_CLASS_FEATURE_ROWS = f"""
SELECT r.point_id, r.feature, r.x, v.class_name FROM ({_FEATURE_ROWS}) r JOIN ({VALID_POINTS_SQL}) v USING (point_id)
"""

BEST_SPLIT_SQL = f"""
WITH f AS ({_CLASS_FEATURE_ROWS}),
t AS (SELECT DISTINCT feature, x AS t FROM f),
c AS (SELECT t.feature, t.t, f.class_name, count(*) FILTER (WHERE f.x < t.t) AS l,
             count(*) FILTER (WHERE f.x >= t.t) AS r
      FROM t JOIN f USING (feature) GROUP BY 1, 2, 3),
g AS (SELECT feature, t, sum(l) AS nl, sum(r) AS nr,
             CASE WHEN sum(l) > 0 THEN 1 - sum(l * l) / (sum(l) * sum(l)) ELSE 0 END AS gl,
             CASE WHEN sum(r) > 0 THEN 1 - sum(r * r) / (sum(r) * sum(r)) ELSE 0 END AS gr
      FROM c GROUP BY 1, 2)
SELECT CAST(feature AS INTEGER) AS feature, t AS threshold, (gl * nl + gr * nr) / (nl + nr) AS gini
FROM g ORDER BY gini, feature, threshold LIMIT 1
"""

INFORMATION_GAIN_SQL = f"""
WITH f AS ({_CLASS_FEATURE_ROWS}),
n AS (SELECT count(*) AS n FROM ({VALID_POINTS_SQL})),
hs AS (SELECT -sum(p * log2(p)) AS h FROM (SELECT count(*) / (SELECT n FROM n) AS p FROM ({VALID_POINTS_SQL}) GROUP BY class_name)),
cv AS (SELECT feature, x, class_name, count(*) AS c FROM f GROUP BY 1, 2, 3),
hv AS (SELECT feature, x, sum(c) AS nv FROM cv GROUP BY 1, 2),
e AS (SELECT cv.feature, cv.x, hv.nv, -sum(cv.c / hv.nv * log2(cv.c / hv.nv)) AS h
      FROM cv JOIN hv USING (feature, x) GROUP BY 1, 2, 3),
g AS (SELECT feature, (SELECT h FROM hs) - sum(nv / (SELECT n FROM n) * h) AS gain,
             -sum(nv / (SELECT n FROM n) * log2(nv / (SELECT n FROM n))) AS si FROM e GROUP BY feature),
r AS (SELECT feature, gain, CASE WHEN si > 0 THEN gain / si END AS gain_ratio FROM g),
pick AS (SELECT feature FROM r WHERE gain >= (SELECT avg(gain) FROM r) AND gain_ratio IS NOT NULL
         ORDER BY gain_ratio DESC, feature LIMIT 1)
SELECT CAST(feature AS INTEGER) AS feature, gain, gain_ratio,
       coalesce(feature = (SELECT feature FROM pick), false) AS chosen FROM r
"""


KNN_CLASSIFY_SQL = f"""
WITH v AS (SELECT *, {unit_hash_sql(42, 'point_id')} AS u FROM ({VALID_POINTS_SQL})),
tr AS (SELECT * FROM v WHERE u < 0.7), te AS (SELECT * FROM v WHERE u >= 0.7),
d AS (SELECT te.point_id AS qid, tr.point_id AS tid, tr.class_name AS lab,
             list_sum(list_transform(range(12), lambda j: (te.features[j + 1] - tr.features[j + 1]) * (te.features[j + 1] - tr.features[j + 1]))) AS d2
      FROM te, tr),
r AS (SELECT qid, tid, lab, row_number() OVER (PARTITION BY qid ORDER BY d2, tid) AS rk FROM d QUALIFY rk <= 3),
votes AS (SELECT qid, lab, count(*) AS n, min(rk) AS best FROM r GROUP BY 1, 2),
pred AS (SELECT qid, arg_min(lab, (-n, best)) AS prediction FROM votes GROUP BY qid)
SELECT qid AS point_id, prediction, prediction = te.class_name AS correct FROM pred JOIN te ON te.point_id = pred.qid
"""
