"""Model-fitting jobs over ``labeled_points``: trees, descent, kernels, clustering, evaluation."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorIndexer
from pyspark.ml.regression import DecisionTreeRegressor, IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.functions.hashing import unit_hash
from spindle.functions.vectors import vsum
from spindle.operators import evaluation
from spindle.operators import kernels as K
from spindle.operators import learners as L
from spindle.operators import matrix as M
from spindle.operators import prep
from spindle.operators.forest import ForestClassifier, fit_forest
from spindle.operators.logistic import logistic_fits
from spindle.operators.ordering import prefix_sums
from spindle.operators.prep import WIDTH
from spindle.plans.points import valid_points
from spindle.session import table_source, work_path
from spindle.sources.sinks import tuple_line, write_and_reload, write_lines


def _split(df: DataFrame, share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    u = unit_hash(seed, "point_id")
    return df.filter(u < share), df.filter(u >= share)


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.with_vector(valid_points(spark, data_dir)).cache()


def _error_row(scored: DataFrame, n_train: int, label: str = "y") -> DataFrame:
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col(label)).alias("n_correct"),
    ).select("n_train", "n_test", "n_correct", (1 - F.col("n_correct") / F.col("n_test")).alias("test_error"))


def _tree() -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="vec", labelCol="y", impurity="gini", maxDepth=5, maxBins=32, seed=42)


def _forest() -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="vec", labelCol="y", numTrees=3, maxDepth=4, impurity="gini",
                                  maxBins=32, featureSubsetStrategy="sqrt", seed=42)


def _boosted() -> GBTClassifier:
    return GBTClassifier(featuresCol="vec", labelCol="y", maxIter=3, maxDepth=5, seed=42)


def decision_tree_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 split, depth-5 Gini tree, test error scored by the saved and reloaded model."""
    train, test = _split(_vectors(spark, data_dir), 0.7, 42)
    model = _tree().fit(train)
    path = work_path(spark, "decision-tree")
    model.write().save(path)
    reloaded = DecisionTreeClassificationModel.load(path)
    return _error_row(reloaded.transform(test), train.count())


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted tree beside those of its copy loaded in a new session."""
    pts = _vectors(spark, data_dir)
    train, _ = _split(pts, 0.7, 42)
    model = _tree().fit(train)
    path = work_path(spark, "tree-reload")
    model.write().save(path)
    rows_path = work_path(spark, "tree-reload-rows")
    pts.select("point_id", "vec").write.parquet(rows_path)
    other = spark.newSession()
    reloaded = DecisionTreeClassificationModel.read().session(other).load(path)
    original = model.transform(pts).select("point_id", "prediction")
    copy = reloaded.transform(other.read.parquet(rows_path)).select("point_id", F.col("prediction").alias("reloaded_prediction"))
    # Same SparkContext, separate session state: re-read the copy's result in this session.
    copy_path = work_path(spark, "tree-reload-scored")
    copy.write.parquet(copy_path)
    return original.join(spark.read.parquet(copy_path), "point_id")


def random_forest_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-tree Gini forest, depth 4, sqrt feature subsets; test error on the 70/30 split."""
    train, test = _split(_vectors(spark, data_dir), 0.7, 42)
    model = _forest().fit(train)
    model.write().save(work_path(spark, "random-forest"))
    return _error_row(model.transform(test), train.count())


def gbt_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (3 rounds, depth 5): tree weights and ensemble test error."""
    train, test = _split(_vectors(spark, data_dir), 0.7, 42)
    model = _boosted().fit(train)
    model.write().save(work_path(spark, "gbt"))
    err = model.transform(test).agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col("prediction") != F.col("y")).cast("double")).alias("test_error")
    ).first()
    rows = [(i, float(w), int(err["n_test"]), float(err["test_error"])) for i, w in enumerate(model.treeWeights)]
    return spark.createDataFrame(rows, "tree int, tree_weight double, n_test bigint, test_error double")


def _weights_rows(spark, w, name, value):
    rows = [(j, float(w[j]), value) for j in range(len(w))]
    return spark.createDataFrame(rows, f"feature int, weight double, {name} double")


def _accuracy(test: DataFrame, w: np.ndarray) -> float:
    pred = (vsum([F.col("features")[j] * F.lit(float(w[j])) for j in range(len(w))]) > 0).cast("double")
    return float(test.agg(F.avg((pred == F.col("y")).cast("double"))).first()[0])


def svm_sgd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM by full-batch subgradient descent (100 steps, L2 0.01) on a 60/40 split."""
    train, test = _split(valid_points(spark, data_dir), 0.6, 11)
    w, _ = L.descent(train, "hinge", 100, 1.0, 0.01)
    return _weights_rows(spark, w, "test_accuracy", _accuracy(test, w))


def logistic_sgd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic regression by full-batch gradient descent (50 steps) on a 70/30 split."""
    train, test = _split(valid_points(spark, data_dir), 0.7, 42)
    w, _ = L.descent(train, "logistic", 50, 1.0, 0.0)
    return _weights_rows(spark, w, "test_accuracy", _accuracy(test, w))


def linear_sgd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-loss regression of target without intercept by gradient descent (100 steps)."""
    pts = valid_points(spark, data_dir)
    w, _ = L.descent(pts, "squared", 100, 1.0, 0.0, response="target")
    pred = vsum([F.col("features")[j] * F.lit(float(w[j])) for j in range(WIDTH)])
    mse = pts.agg(F.avg((pred - F.col("target")) * (pred - F.col("target")))).first()[0]
    return _weights_rows(spark, w, "train_mse", float(mse) if mse is not None else float("nan"))


def _isotonic_input(df: DataFrame) -> DataFrame:
    return df.select("point_id", F.col("features")[0].alias("x"), F.col("target").alias("label"), F.col("weight"))


def isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted increasing isotonic regression of target on feature 0; fitted value per distinct x."""
    data = _isotonic_input(valid_points(spark, data_dir)).cache()
    model = IsotonicRegression(featuresCol="x", labelCol="label", weightCol="weight", isotonic=True).fit(data)
    out = work_path(spark, "isotonic")
    model.write().save(f"{out}/model")
    pairs = [(float(b), float(p)) for b, p in zip(model.boundaries.toArray(), model.predictions.toArray())]
    spark.createDataFrame(pairs, "boundary double, prediction double").write.parquet(f"{out}/boundaries")
    xs = data.select("x").distinct()
    return model.transform(xs).select("x", F.col("prediction").alias("fitted"))


def isotonic_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic fit on 60% (seed 11) and test MSE from the reloaded model."""
    train, test = _split(_isotonic_input(valid_points(spark, data_dir)).cache(), 0.6, 11)
    model = IsotonicRegression(featuresCol="x", labelCol="label", weightCol="weight").fit(train)
    path = work_path(spark, "isotonic-split")
    model.write().save(path)
    scored = IsotonicRegressionModel.load(path).transform(test)
    return scored.agg(
        F.lit(train.count()).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") - F.col("label")) ** 2).alias("test_mse"),
    )


def regression_tree_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical indexing (at most 4 values) then a depth-5 regression tree; reloaded-model RMSE."""
    train, test = _split(_vectors(spark, data_dir), 0.7, 42)
    pipe = Pipeline(stages=[
        VectorIndexer(inputCol="vec", outputCol="indexed", maxCategories=4, handleInvalid="keep"),
        DecisionTreeRegressor(featuresCol="indexed", labelCol="target", maxDepth=5, seed=42),
    ])
    model = pipe.fit(train)
    path = work_path(spark, "two-stage-tree")
    model.write().save(path)
    scored = PipelineModel.load(path).transform(test)
    return scored.agg(
        F.lit(train.count()).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg((F.col("prediction") - F.col("target")) ** 2)).alias("test_rmse"),
    )


def knn_classify(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three-nearest-neighbour vote for every test point; predictions also written as text."""
    pts = valid_points(spark, data_dir).cache()
    train, test = _split(pts, 0.7, 42)
    neighbours = L.knn_candidates(train, test, k)
    pred = L.majority_vote(neighbours).withColumnRenamed("qid", "point_id")
    out = pred.join(test.select("point_id", "class_name"), "point_id").select(
        "point_id", "prediction", (F.col("prediction") == F.col("class_name")).alias("correct")
    )
    path = work_path(spark, "knn-predictions")
    out = write_and_reload(spark, out, f"{path}/table")
    write_lines(out, tuple_line("point_id", "prediction"), f"{path}/lines")
    return out


def _cluster_rows(centres: list[np.ndarray], summary: dict) -> list[tuple]:
    return [(i, [float(v) for v in c], *summary.get(i, (0, 0.0))) for i, c in enumerate(centres)]


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 2, max_iter: int = 20) -> DataFrame:
    """Two-cluster k-means from the first distinct vectors by point id; centres, sizes and cost."""
    pts = valid_points(spark, data_dir).select("point_id", "features").cache()
    centres, summary, _ = L.kmeans(pts, L.first_distinct_vectors(pts, k), max_iter)
    df = spark.createDataFrame(_cluster_rows(centres, summary), "cluster int, centre array<double>, size bigint, cost double")
    df.write.parquet(work_path(spark, "kmeans-model"))
    return df


def kmeans_parallel_init(spark: SparkSession, data_dir: str, k: int = 2, max_iter: int = 20) -> DataFrame:
    """The same clustering from k-means|| seeds, with its cost beside that of the fixed start."""
    pts = valid_points(spark, data_dir).select("point_id", "features").cache()
    schema = "cluster int, centre array<double>, size bigint, cost double, total_cost double, fixed_start_cost double"
    fixed_start = L.first_distinct_vectors(pts, k)
    if not fixed_start:
        return spark.createDataFrame([], schema)
    _, fixed, _ = L.kmeans(pts, fixed_start, max_iter)
    centres, summary, _ = L.kmeans(pts, L.parallel_seeds(pts, k), max_iter)
    costs = [float(sum(cost for _, cost in s.values())) for s in (summary, fixed)]
    df = spark.createDataFrame([(*row, *costs) for row in _cluster_rows(centres, summary)], schema)
    df.write.parquet(work_path(spark, "kmeans-parallel-model"))
    return df


def _class_centres(valid: DataFrame) -> list[tuple[str, list[float]]]:
    rows = valid.groupBy("class_name").agg(*[F.avg(F.col("features")[j]) for j in range(WIDTH)]).orderBy("class_name").collect()
    return [(r[0], [float(v) for v in list(r)[1:]]) for r in rows]


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest class-mean centre of every point (ties to the smaller class name)."""
    valid = valid_points(spark, data_dir).cache()
    centres = _class_centres(valid)
    cid, d2 = L.nearest_centre([np.array(c) for _, c in centres])
    names = F.array(*[F.lit(n) for n, _ in centres]).cast("array<string>")
    return valid.select("point_id", F.element_at(names, cid + 1).alias("cluster"), d2.alias("sq_dist"))


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of points and the sum of squared distances to their nearest centre."""
    return assign_clusters(spark, data_dir).agg(F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("cost"))


def nb_gaussian_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes: prior, mean and smoothed population variance per class and feature."""
    return L.gaussian_model(L.gaussian_state(valid_points(spark, data_dir)))


def nb_gaussian_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The same model trained batch by batch from a stream of the observations.

    With the ``state_dir`` of an earlier call the stream goes on where that one stopped.
    """
    from spindle.streaming.nb_stream import run_gaussian_stream

    return run_gaussian_stream(spark, table_source(data_dir, "labeled_points"), state_dir or work_path(spark, "nb-stream"))


def logistic_regularized(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression with C = 1 on standardised features, solved to its optimum."""
    pts = L.with_vector(prep.standardize(valid_points(spark, data_dir))).cache()
    n = pts.count()
    lr = LogisticRegression(featuresCol="vec", labelCol="y", regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)
    model = lr.fit(pts)
    rows = [("intercept", float(model.intercept))] + [(f"f{j}", float(v)) for j, v in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coef double")


def logistic_penalty_grid(spark: SparkSession, data_dir: str, strengths=(100.0, 1.0, 0.01)) -> DataFrame:
    """L1 and L2 logistic fits on standardised features: coefficients, share of zeros and training accuracy."""
    pts = prep.standardize(valid_points(spark, data_dir)).cache()
    n, n_classes = pts.agg(F.count(F.lit(1)), F.count_distinct("y")).first()
    settings = [(penalty, float(c)) for penalty in ("l1", "l2") for c in strengths] if n_classes == 2 else []
    rows = []
    if settings:
        fits = logistic_fits(pts, [(1.0 / (c * n), 0.0) if penalty == "l1" else (0.0, 1.0 / (c * n)) for penalty, c in settings])
        right = [(L.linear_prediction(w[-1], w[:-1]) > 0).cast("double") == F.col("y") for w in fits]
        shares = pts.agg(*[F.avg(r.cast("double")) for r in right]).first()
        for setting, w, accuracy in zip(settings, fits, shares, strict=True):
            coefs = [0.0 if abs(v) < 1e-6 else float(v) for v in w[:-1]]
            terms = [("intercept", float(w[-1]))] + [(f"f{j}", v) for j, v in enumerate(coefs)]
            rows += [(*setting, term, v, 100.0 * coefs.count(0.0) / len(coefs), accuracy) for term, v in terms]
    return spark.createDataFrame(rows, "penalty string, c double, term string, coef double, zero_pct double, accuracy double")


def logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression over the classes by L-BFGS; coefficients and training accuracy."""
    pts = L.with_vector(valid_points(spark, data_dir))
    indexer = StringIndexer(inputCol="class_name", outputCol="cls", stringOrderType="alphabetAsc").fit(pts)
    data = indexer.transform(pts).cache()
    model = LogisticRegression(featuresCol="vec", labelCol="cls", family="multinomial", maxIter=100, regParam=0.0).fit(data)
    acc = float(model.transform(data).agg(F.avg((F.col("prediction") == F.col("cls")).cast("double"))).first()[0])
    coef = model.coefficientMatrix.toArray()
    rows = []
    for k, name in enumerate(indexer.labels):
        rows.append((name, "intercept", float(model.interceptVector[k]), acc))
        rows += [(name, f"f{j}", float(coef[k, j]), acc) for j in range(coef.shape[1])]
    return spark.createDataFrame(rows, "class_name string, term string, coef double, train_accuracy double")


def regularization_path(spark: SparkSession, data_dir: str, steps: int = 50) -> DataFrame:
    """L1 logistic coefficients for 50 C values over three decades from the smallest useful C."""
    pts = prep.standardize(valid_points(spark, data_dir)).cache()
    n = pts.count()
    # Below this C the intercept alone is the optimum.
    rest = F.col("y") - float(pts.agg(F.avg("y")).first()[0])
    dots = pts.agg(*[F.sum(rest * F.col("features")[j]) for j in range(WIDTH)]).first()
    c_min = 1.0 / max(abs(float(v)) for v in dots)
    strengths = c_min * np.logspace(0, 3, steps)
    rows = []
    for step, (c, w) in enumerate(zip(strengths, logistic_fits(pts, [(1.0 / (c * n), 0.0) for c in strengths]), strict=True)):
        zero_pct = 100.0 * float(np.mean(np.abs(w[:-1]) < 1e-9))
        rows.append((step, float(c), "intercept", float(w[-1]), zero_pct))
        rows += [(step, float(c), f"f{j}", float(v), zero_pct) for j, v in enumerate(w[:-1])]
    return spark.createDataFrame(rows, "step int, c double, term string, coef double, zero_pct double")


def classifier_cross_validation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Held-out accuracy of six binary classifiers on the same folds, and each one's mean as fold -1."""
    pts = prep.folds(_vectors(spark, data_dir), k, 42).cache()
    held_out = tuple(range(k))
    right = {"bayes": L.gaussian_fold_log_odds(pts) > 0}
    for name, loss, steps, reg in (("svm", "hinge", 100, 0.01), ("logistic", "logistic", 50, 0.0)):
        weights, _ = L.fold_descent(pts, loss, steps, 1.0, reg, fold="fold", held_out=held_out)
        margin = F.lit(None).cast("double")
        for f in held_out:
            margin = F.when(F.col("fold") == f, L.linear_prediction(0.0, weights[f])).otherwise(margin)
        right[name] = margin > 0
    hits = pts.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg((p.cast("double") == F.col("y")).cast("double")).alias(m) for m, p in right.items()]
    ).collect()
    scores = {(name, r["fold"]): r[name] for r in hits for name in right}
    for name, learner in (("tree", _tree()), ("forest", _forest()), ("boosted", _boosted())):
        for f in [r["fold"] for r in hits]:
            scored = learner.fit(pts.filter(F.col("fold") != f)).transform(pts.filter(F.col("fold") == f))
            scores[name, f] = scored.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    sizes = {r["fold"]: r["n"] for r in hits}
    rows = []
    for name in ("tree", "forest", "boosted", "svm", "logistic", "bayes"):
        rows += [(name, f, sizes.get(f, 0), scores.get((name, f))) for f in held_out]
        known = [scores[name, f] for f in sizes]
        rows.append((name, -1, sum(sizes.values()), float(np.mean(known)) if known else None))
    return spark.createDataFrame(rows, "learner string, fold int, n_test bigint, accuracy double")


def _logistic_fit(c: float):
    """L2 logistic regression with inverse strength c, on features standardised by the rows it is fitted on."""
    def fit(train: DataFrame) -> PipelineModel:
        n = train.count()
        # The scaler divides by the sample deviation, the penalty is meant for the population's.
        penalty = max(n - 1, 1) / (c * n * n)
        scaler = StandardScaler(inputCol="vec", outputCol="scaled", withMean=True, withStd=True)
        logistic = LogisticRegression(featuresCol="scaled", labelCol="y", regParam=penalty, elasticNetParam=0.0,
                                      standardization=False, maxIter=1000, tol=1e-9)
        return Pipeline(stages=[scaler, logistic]).fit(train)

    return fit


def _deep_fit(trees: int, depth: int, some: int, bootstrap: bool):
    """Trees so deep that they grow with the table, with ``some`` features tried at each node."""
    def fit(train: DataFrame) -> ForestClassifier:
        return ForestClassifier(fit_forest(train, "y", trees, depth, some, bootstrap=bootstrap), "y")

    return fit


def classifier_settings() -> dict[tuple, Callable[[DataFrame], evaluation.Model]]:
    """Trees, forests and logistic regressions by (learner, trees, depth, c)."""
    found = {}
    for depth in (4, 5):
        found["tree", None, depth, None] = DecisionTreeClassifier(
            featuresCol="vec", labelCol="y", impurity="gini", maxDepth=depth, seed=42).fit
    found["tree", None, 20, None] = _deep_fit(1, 20, WIDTH, bootstrap=False)
    for trees in (1, 10, 20):
        found["forest", trees, 4, None] = RandomForestClassifier(
            featuresCol="vec", labelCol="y", impurity="gini", numTrees=trees, maxDepth=4, subsamplingRate=1.0,
            bootstrap=True, featureSubsetStrategy="sqrt", seed=42).fit
        found["forest", trees, 20, None] = _deep_fit(trees, 20, math.ceil(math.sqrt(WIDTH)), bootstrap=True)
    return found | {("logistic", None, None, c): _logistic_fit(c) for c in (100.0, 1.0, 0.01)}


def classifier_grid_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean held-out accuracy of every classifier setting; the best one is fitted on all points and saved."""
    pts = prep.folds(_vectors(spark, data_dir), k, 42).cache()
    found = evaluation.grid_search(pts, classifier_settings(), evaluation.accuracy("y"))
    if found.model is not None:
        found.model.save(work_path(spark, "best-classifier"))
    rows = [(*setting, mean, setting == found.best) for setting, mean in found.means.items()]
    return spark.createDataFrame(rows, "learner string, n_trees int, max_depth int, c double, mean_accuracy double, best boolean")


def _vote(shares: str, trees: int):
    """Hard majority vote of the first trees by the shares of label 1 in their leaves; a tie goes to 0."""
    ones = F.size(F.filter(F.slice(shares, 1, trees), lambda share: share > 0.5))
    return F.when(ones * 2 > trees, F.lit(1.0)).otherwise(F.lit(0.0))


def bagged_trees(spark: SparkSession, data_dir: str, sizes=(1, 10, 20), max_depth: int = 20, k: int = 5) -> DataFrame:
    """Bootstrap-per-tree forests with random feature subsets and a hard vote, by cross-validated accuracy.

    Trees are drawn independently, so a smaller forest is the first trees of the largest one.  Fold -1 is the mean.
    """
    pts = prep.folds(valid_points(spark, data_dir), k, 42).cache()
    scores = {size: [] for size in sizes}
    for f in range(k):
        forest = fit_forest(pts.filter(F.col("fold") != f), "y", max(sizes), max_depth, math.ceil(math.sqrt(WIDTH)), seed=42 + f)
        scored = forest.shares(pts.filter(F.col("fold") == f), "y")
        hits = [F.avg((_vote("shares", size) == F.col("y")).cast("double")) for size in sizes]
        n, *accuracy = scored.agg(F.count(F.lit(1)), *hits).first()
        for size, acc in zip(sizes, accuracy):
            scores[size].append((size, f, n, acc))
    rows = []
    for size, folds in scores.items():
        known = [acc for *_, acc in folds if acc is not None]
        rows += [*folds, (size, -1, sum(n for _, _, n, _ in folds), float(np.mean(known)) if known else None)]
    return spark.createDataFrame(rows, "trees int, fold int, n_test bigint, accuracy double")


def tree_regressor(spark: SparkSession, data_dir: str, min_leaf: int = 6, min_leaf_share: float = 0.001) -> DataFrame:
    """Regression trees of target: one five levels deep, and one limited by its smallest leaf instead.

    That leaf keeps a share of the training rows, so the tree on Spark's driver doesn't grow with the table.
    """
    train, test = _split(_vectors(spark, data_dir), 0.7, 42)
    rows = []
    for depth, leaf in ((5, 1), (30, max(min_leaf, math.ceil(min_leaf_share * train.count())))):
        model = DecisionTreeRegressor(featuresCol="vec", labelCol="target", maxDepth=depth, minInstancesPerNode=leaf, seed=42).fit(train)
        rmse = [
            float(model.transform(d).agg(F.sqrt(F.avg((F.col("prediction") - F.col("target")) ** 2))).first()[0])
            for d in (train, test)
        ]
        rows.append((depth, leaf, model.numNodes, rmse[0], rmse[1]))
    return spark.createDataFrame(rows, "max_depth int, min_leaf int, num_nodes int, train_rmse double, test_rmse double")


def adaboost_regressor(spark: SparkSession, data_dir: str, rounds: int = 300, max_depth: int = 4) -> DataFrame:
    """AdaBoost.R2 (linear loss) of weighted regression trees, with the weighted-median ensemble's RMSE.

    It stops by itself at a tree whose weighted error reaches one half.
    """
    data = _vectors(spark, data_dir).select("vec", "target")
    betas, errors, rmse = L.boost_trees(data, "target", rounds, max_depth)
    out = [(r, e, b, math.log(1.0 / b), rmse) for r, (e, b) in enumerate(zip(errors, betas))]
    return spark.createDataFrame(out, "round int, weighted_error double, beta double, model_weight double, train_rmse double")


def _kernel_setup(spark, data_dir, landmarks: int, gamma: float):
    pts = prep.standardize(valid_points(spark, data_dir)).cache()
    train, test = _split(pts, 0.7, 42)
    picks = train.orderBy(unit_hash(7, "point_id")).limit(landmarks).select("features").collect()
    lm = np.array([r[0] for r in picks], dtype=float)
    return train, test, lm, L.nystrom_map(lm, gamma)


def kernel_ridge(spark: SparkSession, data_dir: str, alpha: float = 0.1, gamma: float = 0.1, landmarks: int = 64) -> DataFrame:
    """RBF kernel ridge regression of target through Nystrom landmark features; held-out MSE."""
    train, test, lm, proj = _kernel_setup(spark, data_dir, landmarks, gamma)
    b, w = L.ridge_solve(L.kernel_stats(train, lm, proj, gamma, "target"), alpha)
    res = []
    for name, d in (("train", train), ("test", test)):
        p = L.kernel_predict(d, lm, proj, gamma, b, w, "point_id", extra=["target"])
        mse = p.agg(F.count(F.lit(1)), F.avg((F.col("prediction") - F.col("target")) ** 2)).first()
        res.append((name, int(mse[0]), float(mse[1])))
    return spark.createDataFrame([(r[0], r[1], r[2], len(lm), proj.shape[1]) for r in res],
                                 "part string, n bigint, mse double, landmarks int, rank int")


def kernel_svr(spark: SparkSession, data_dir: str, c: float = 10.0, gamma: float = 0.1, epsilon: float = 0.1,
               landmarks: int = 64, iterations: int = 50) -> DataFrame:
    """Epsilon-insensitive RBF regression by subgradient descent on Nystrom features; support-vector ratio."""
    train, test, lm, proj = _kernel_setup(spark, data_dir, landmarks, gamma)
    train = train.cache()
    # Warm start from the ridge solution on the same features, then descend on the tube loss.
    b, w = L.ridge_solve(L.kernel_stats(train, lm, proj, gamma, "target"), 1.0 / c)
    b, w, outside, n, _ = L.kernel_tube_descent(train, lm, proj, gamma, b, w, epsilon, "target", c, iterations)
    p = L.kernel_predict(test, lm, proj, gamma, b, w, "point_id", extra=["target"])
    mse = float(p.agg(F.avg((F.col("prediction") - F.col("target")) ** 2)).first()[0])
    return spark.createDataFrame([(int(n), float(outside / n), mse)], "n_train bigint, support_ratio double, test_mse double")


def kernel_grid_search(
    spark: SparkSession, data_dir: str, gammas=(0.01, 0.1, 1.0, 10.0, 100.0), alphas=(1.0, 0.1, 0.01, 0.001),
    cs=(1.0, 10.0, 100.0, 1000.0), k: int = 5, landmarks: int = 64,
) -> DataFrame:
    """Mean held-out R2 of kernel ridge and support-vector regression per penalty and kernel width.

    The best setting of each model is fitted again on all points and saved with its landmarks.
    """
    schema = "model string, penalty double, gamma double, mean_r2 double, best boolean"
    pts = prep.folds(valid_points(spark, data_dir), k, 42).select("point_id", "features", "target", "fold").cache()
    picks = pts.orderBy(unit_hash(7, "point_id")).limit(landmarks).select("features").collect()
    if not picks:
        empty = [(m, p, g, None, (p, g) == (ps[0], gammas[0])) for m, ps in (("ridge", alphas), ("svr", cs)) for p in ps for g in gammas]
        return spark.createDataFrame(empty, schema)
    features = K.KernelFeatures(np.unique(np.array([r[0] for r in picks], dtype=float), axis=0), list(gammas))
    moments = K.fold_moments(pts, features, k, "target")
    tubes = K.tube_weights(pts, features, moments, list(cs), list(range(k)), "target")
    rows, saved = [], []
    for model, penalties in (("ridge", alphas), ("svr", cs)):
        scores = {}
        for p, penalty in enumerate(penalties):
            for g, gamma in enumerate(gammas):
                sums = moments[g]
                fits = tubes[g][p] if model == "svr" else [K.ridge_weights(sums.sum(axis=0) - held, penalty) for held in sums]
                known = [r2 for held, w in zip(sums, fits) if (r2 := K.r_squared(held, w)) is not None]
                scores[penalty, gamma] = float(np.mean(known)) if known else None
        best = max(scores, key=lambda s: -math.inf if scores[s] is None else scores[s])
        rows += [(model, *setting, r2, setting == best) for setting, r2 in scores.items()]
        at = gammas.index(best[1])
        if model == "ridge":
            final = K.ridge_weights(moments[at].sum(axis=0), best[0])
        else:
            alone = K.KernelFeatures(features.landmarks, [best[1]])
            final = K.tube_weights(pts, alone, [moments[at]], [best[0]], [-1], "target")[0][0, 0]
        saved.append((model, *best, features.landmarks.tolist(), features.maps[at].tolist(), final.tolist()))
    spark.createDataFrame(
        saved, "model string, penalty double, gamma double, landmarks array<array<double>>, map array<array<double>>, weights array<double>"
    ).write.parquet(work_path(spark, "kernel-models"))
    pts.unpersist()
    return spark.createDataFrame(rows, schema)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of feature 0 as a score for y = 1, ties counting one half."""
    pts = valid_points(spark, data_dir).select(F.col("features")[0].alias("s"), "y")
    per = pts.groupBy("s").agg(F.count_if(F.col("y") == 1.0).cast("double").alias("pos"),
                               F.count_if(F.col("y") == 0.0).cast("double").alias("neg"))
    pre = prefix_sums(per, ["s"], ["neg"])
    agg = pre.agg(F.sum("pos").alias("p"), F.sum("neg").alias("q"),
                  F.sum(F.col("pos") * (F.col("before_neg") + 0.5 * F.col("neg"))).alias("w")).first()
    p, q, w = (agg["p"] or 0.0), (agg["q"] or 0.0), (agg["w"] or 0.0)
    auc = w / (p * q) if p > 0 and q > 0 else None
    return spark.createDataFrame([(int(p), int(q), auc)], "n_pos bigint, n_neg bigint, auc double")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stand-in rule 'feature 0 > 0', with accuracy and error rate."""
    pts = valid_points(spark, data_dir).withColumn("prediction", (F.col("features")[0] > 0).cast("double"))
    cells = pts.groupBy("y", "prediction").agg(F.count(F.lit(1)).alias("n"))
    # The confusion table has at most four rows, so unkeyed windows over it are tiny.
    every = Window.partitionBy()
    k = F.sum(F.when(F.col("y") == F.col("prediction"), F.col("n")).otherwise(0)).over(every)
    total = F.sum("n").over(every)
    return cells.select("y", "prediction", "n", k.cast("long").alias("n_correct"),
                        (k / total).alias("accuracy"), (1 - k / total).alias("error_rate"))


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of target with intercept (minimum-norm when collinear) and its training errors."""
    pts = valid_points(spark, data_dir).cache()
    s = L.ols_stats(pts)[None]
    b, w = L.ols_solve(s)
    pred = L.linear_prediction(b, w)
    err = pts.agg(F.avg((pred - F.col("target")) ** 2), F.avg(F.abs(pred - F.col("target"))), F.var_pop("target")).first()
    mse, mae, var = float(err[0]), float(err[1]), float(err[2])
    r2 = 1 - mse / var if var > 0 else None
    zero = 100.0 * float(np.mean(np.abs(w) < 1e-9))
    rows = [("intercept", b)] + [(f"f{j}", float(v)) for j, v in enumerate(w)]
    return spark.createDataFrame([(t, c, mse, math.sqrt(mse), mae, r2, zero) for t, c in rows],
                                 "term string, coef double, mse double, rmse double, mae double, r2 double, zero_pct double")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold cross-validated MSE of least squares from per-fold sufficient statistics."""
    stats = L.ols_stats(prep.folds(valid_points(spark, data_dir), k, 42), "fold")
    rows = []
    for f in range(k):
        held = stats.get(f)
        if held is None:
            continue
        fit = L.ols_solve(L.add_stats([s for g, s in stats.items() if g != f]))
        mse = L.sse_from_stats(held, *fit) / held["n"] if fit else None
        rows.append((f, int(held["n"]), mse))
    mses = [r[2] for r in rows if r[2] is not None]
    rows.append((-1, sum(r[1] for r in rows), float(np.mean(mses)) if mses else None))
    return spark.createDataFrame(rows, "fold int, n_test bigint, mse double")


def learning_curve(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Held-out MSE of least squares trained on growing random shares of folds 1..9 (fold 0 is the test set)."""
    fractions = [step / 10.0 for step in range(1, 11)]
    pts = prep.folds(valid_points(spark, data_dir), k, 42)
    # A second hash draws the shares; a row's part is the number of fractions that leave it out.
    share = unit_hash(43, "point_id")
    part = vsum([(share >= f).cast("int") for f in fractions])
    stats = L.ols_stats(pts.withColumn("part", F.when(F.col("fold") == 0, -1).otherwise(part)), "part")
    test = stats.get(-1)
    rows = []
    for step, fraction in enumerate(fractions):
        parts = [stats[g] for g in stats if 0 <= g <= step]
        s = L.add_stats(parts) if parts else None
        mse = L.sse_from_stats(test, *L.ols_solve(s)) / test["n"] if s and test else None
        rows.append((fraction, int(s["n"]) if s else 0, mse))
    return spark.createDataFrame(rows, "fraction double, n_train bigint, test_mse double")


def tree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of a fitted tree, forest and boosted ensemble read back from their saved Parquet data."""
    train, _ = _split(_vectors(spark, data_dir), 0.7, 42)
    fitted = {
        "decision_tree": _tree().fit(train),
        "random_forest": RandomForestClassifier(featuresCol="vec", labelCol="y", numTrees=3, maxDepth=4, seed=42).fit(train),
        "gbt": GBTClassifier(featuresCol="vec", labelCol="y", maxIter=3, maxDepth=5, seed=42).fit(train),
    }
    out = None
    for name, model in fitted.items():
        path = work_path(spark, f"tree-table-{name}")
        model.write().save(path)
        data = spark.read.parquet(f"{path}/data")
        if "treeID" in data.columns:
            nodes = data.select("treeID", "nodeData.*")
            weights = [(i, float(w)) for i, w in enumerate(model.treeWeights)]
            wdf = spark.createDataFrame(weights, "treeID int, tree_weight double")
            nodes = nodes.join(wdf, "treeID")
        else:
            nodes = data.select(F.lit(0).alias("treeID"), "*").withColumn("tree_weight", F.lit(1.0))
        rows = nodes.select(
            F.lit(name).alias("model"), F.col("treeID").cast("int").alias("tree"), "tree_weight",
            F.col("id").cast("int").alias("node"),
            (F.col("leftChild") < 0).alias("is_leaf"),
            F.when(F.col("leftChild") >= 0, F.col("split.featureIndex")).alias("feature"),
            F.when(F.col("leftChild") >= 0, F.element_at("split.leftCategoriesOrThreshold", 1)).alias("threshold"),
            F.col("leftChild").cast("int").alias("left"), F.col("rightChild").cast("int").alias("right"),
            F.col("prediction"), F.col("impurity"), F.col("gain"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def _components(spark, vals, vecs, k):
    rows = [(c + 1, j, float(vecs[j, c]), float(vals[c])) for c in range(k) for j in range(vecs.shape[0])]
    return spark.createDataFrame(rows, "component int, feature int, loading double, variance double")


def pca_fit(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top three principal components (covariance eigenvectors) and their variances; saved as a table."""
    vals, vecs, _ = M.pca(valid_points(spark, data_dir))
    df = _components(spark, vals, vecs, k)
    df.write.parquet(work_path(spark, "pca-model"))
    return df


def pca_project(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Uncentred projections onto the first three components, keeping the class."""
    pts = valid_points(spark, data_dir).cache()
    _, vecs, _ = M.pca(pts)
    return pts.select("point_id", "class_name", *M.project("features", vecs[:, :k], WIDTH, [f"pc{i + 1}" for i in range(k)]))


def pca_reconstruct(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``((x - m) V) V^T + m`` with three centred components."""
    pts = valid_points(spark, data_dir).cache()
    _, vecs, mean = M.pca(pts)
    v = vecs[:, :k]
    recon = v @ v.T
    offset = mean - mean @ recon
    feats = F.array(*[vsum([F.col("features")[i] * F.lit(float(recon[i, j])) for i in range(WIDTH)]) + F.lit(float(offset[j])) for j in range(WIDTH)])
    return pts.select("point_id", feats.alias("features"))


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage and cumulative percentage of variance per component."""
    vals, _, _ = M.pca(valid_points(spark, data_dir))
    total = float(vals.sum())
    pct = 100.0 * vals / total
    cum = np.cumsum(pct)
    rows = [(i + 1, float(vals[i]), float(pct[i]), float(cum[i])) for i in range(len(vals))]
    return spark.createDataFrame(rows, "component int, variance double, pct double, cumulative_pct double")


def svd_top(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top three singular values and right vectors; the left factor U = A V / s is written per point."""
    pts = valid_points(spark, data_dir).cache()
    s, v = M.svd(pts, k)
    u_cols = M.project("features", v / s, WIDTH, [f"u{i + 1}" for i in range(len(s))])
    pts.select("point_id", *u_cols).write.parquet(work_path(spark, "svd-left-factor"))
    rows = [(c + 1, j, float(s[c]), float(v[j, c])) for c in range(len(s)) for j in range(WIDTH)]
    return spark.createDataFrame(rows, "component int, feature int, singular_value double, v double")


def svd_reconstruct(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Rank-3 approximation ``x V V^T``."""
    pts = valid_points(spark, data_dir).cache()
    _, v = M.svd(pts, k)
    p = v @ v.T
    feats = F.array(*[vsum([F.col("features")[i] * F.lit(float(p[i, j])) for i in range(WIDTH)]) for j in range(WIDTH)])
    return pts.select("point_id", feats.alias("features"))
