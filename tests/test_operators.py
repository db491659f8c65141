"""Known answers on tiny inline tables, brute-force comparisons and laws."""

import itertools
import random

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from spindle.functions.hashing import bucket_of, unit_hash
from spindle.operators import learners as L
from spindle.operators import matrix as M
from spindle.operators import recommend as R
from spindle.operators import stats as S
from spindle.operators import text as X


def itemset_dict(df):
    return {" ".join(sorted(r["items"])): r["freq"] for r in df.collect()}


LETTERS = ["r z h k p", "z y x w v u t s", "s x o n r", "x z y m t s q e", "z", "x z y r q t p"]


def test_word_count_splits_on_single_spaces(spark):
    # Made-up lines for the test.
    corpus = spark.createDataFrame([("hello world  hello\r\nworld\tx",), ("",), ("a a a\nb",)], "text string")
    got = {r["word"]: r["n"] for r in X.word_count(corpus).collect()}
    assert got == {"hello": 2, "world": 1, "world\tx": 1, "a": 3, "b": 1}


def test_murmur_buckets_match_hashing_tf():
    tf = HashingTF(numFeatures=10000)
    tokens = ["", "a", "ab", "abc", "abcd", "abcde", "façade", "日本語", "😀", "x" * 301] + [str(i) for i in range(200)]
    assert bucket_of(tokens, 10000).tolist() == [tf.indexOf(t) for t in tokens]


def test_unit_hash_known_value(spark):
    v = spark.range(1).select(unit_hash(42, F.lit(7)).alias("u")).first()["u"]
    assert v == pytest.approx(1409445407 / 2**32)


def test_knn_fixture_and_brute_force(spark):
    train = spark.createDataFrame(
        [(1, [1.0, 1.1], "A"), (2, [1.0, 1.0], "A"), (3, [0.0, 0.0], "B"), (4, [0.0, 0.1], "B")],
        "point_id long, features array<double>, class_name string",
    )
    queries = spark.createDataFrame([(10, [0.0, 0.0]), (11, [1.0, 1.0])], "point_id long, features array<double>")
    pred = {r["qid"]: r["prediction"] for r in L.majority_vote(L.knn_candidates(train, queries, 3)).collect()}
    assert pred == {10: "B", 11: "A"}
    rng = np.random.default_rng(0)
    tx = np.round(rng.normal(size=(300, 4)), 1)
    qx = np.round(rng.normal(size=(50, 4)), 1)
    t = spark.createDataFrame([(i, tx[i].tolist(), "c") for i in range(300)], "point_id long, features array<double>, class_name string")
    q = spark.createDataFrame([(1000 + i, qx[i].tolist()) for i in range(50)], "point_id long, features array<double>")
    got = {}
    for r in L.knn_candidates(t, q, 3, block_rows=64).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["tid"]))
    for i in range(50):
        d2 = ((tx - qx[i]) ** 2).sum(axis=1)
        want = sorted(range(300), key=lambda j: (d2[j], j))[:3]
        assert [tid for _, tid in sorted(got[1000 + i])] == want


def test_kmeans_two_clusters(spark):
    vals = [0.0, 0.1, 0.2, 9.0, 9.1, 9.2]
    df = spark.createDataFrame([(i, [v] * 3) for i, v in enumerate(vals)], "point_id long, features array<double>")
    centres, summary, _ = L.kmeans(df, [np.array([0.0] * 3), np.array([9.0] * 3)], 20, width=3)
    assert sorted(round(c[0], 6) for c in centres) == [0.1, 9.1]
    assert sum(c for _, c in summary.values()) == pytest.approx(0.12)


def test_rank2_matrix_statistics(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0]), (2, [2.0, 3.0, 4.0, 5.0]), (3, [3.0, 4.0, 5.0, 6.0])], "point_id long, features array<double>")
    cov = S.covariance_matrix(df, width=4).collect()
    assert all(r["value"] == pytest.approx(1.0) for r in cov)
    cos = {(r["i"], r["j"]): r["cosine"] for r in S.column_cosine(df, width=4).collect()}
    assert cos[(0, 1)] == pytest.approx(0.992583, abs=1e-6)
    summ = {r["feature"]: r["mean"] for r in S.column_summary(df, width=4).collect()}
    assert [summ[j] for j in range(4)] == [2, 3, 4, 5]
    ones = np.ones((4, 1))
    proj = [r["p"] for r in df.select(*M.project("features", ones, 4, ["p"])).orderBy("p").collect()]
    assert proj == [10, 14, 18]


def test_pair_similarity_preferences(spark):
    c0 = [1, 2, 1, 5, 1, 0, 0]
    c4 = [0, 0, 0, 0, 2, 3, 1]
    rows = [(f"u{u}", m, float(v)) for u in range(7) for m, col in ((0, c0), (4, c4)) for v in [col[u]] if v]
    cur = spark.createDataFrame(rows, "user_name string, movie_id int, rating double")
    r = R.pair_similarity(cur, rows_per_task=2).first()
    assert r["euclidean_sim"] == pytest.approx(0.133677, abs=1e-6)
    assert r["cosine_sim"] == pytest.approx(0.547246, abs=1e-6)
    assert r["pearson_sim"] == pytest.approx(0.237686, abs=1e-6)


def test_entropy_and_gini(spark):
    df = spark.createDataFrame([("yes",), ("yes",), ("no",), ("no",), ("no",)], "label string")
    assert S.label_entropy(df, "label").first()["entropy"] == pytest.approx(0.970951, abs=1e-6)


def test_best_split_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [float(rng.randint(0, 6)), float(rng.randint(0, 3))], rng.choice("ABC")) for i in range(80)]
    df = spark.createDataFrame(rows, "point_id long, features array<double>, class_name string").repartition(3)
    got = S.best_split(df, width=2).first()

    def gini(lab):
        return 0.0 if not lab else 1 - sum((lab.count(c) / len(lab)) ** 2 for c in set(lab))

    best = None
    for j in range(2):
        for t in sorted({r[1][j] for r in rows}):
            left = [r[2] for r in rows if r[1][j] < t]
            right = [r[2] for r in rows if r[1][j] >= t]
            score = (gini(left) * len(left) + gini(right) * len(right)) / len(rows)
            key = (round(score, 12), j, t)
            if best is None or key < best:
                best = key
    assert (got["feature"], got["threshold"]) == (best[1], best[2])
    assert got["gini"] == pytest.approx(best[0])


def test_descent_two_steps_linear_fixture(spark):
    df = spark.createDataFrame(
        [(5.0, [1.0, 1.0]), (8.0, [1.0, 2.0]), (7.0, [2.0, 1.0]), (13.0, [2.0, 3.0]), (18.0, [3.0, 4.0])],
        "y double, features array<double>",
    )
    w, _ = L.descent(df, "squared", 2, step=0.1, width=2, tol=0.0)
    assert w == pytest.approx([2.173941, 2.830912], abs=1e-6)
    stats = L.ols_stats(df, response="y", width=2)[None]
    b, coef = L.ols_solve(stats)
    assert b == pytest.approx(0.0, abs=1e-9) and coef == pytest.approx([2.0, 3.0])


def test_gaussian_state_merge_equals_batch(spark, mid_dir):
    from spindle.plans.points import valid_points

    pts = valid_points(spark, mid_dir).cache()
    whole = {(r["class_name"], r["feature"]): r for r in L.gaussian_model(L.gaussian_state(pts)).collect()}
    parts = [pts.filter(F.pmod(F.col("point_id"), F.lit(3)) == k) for k in range(3)]
    state = L.gaussian_state(parts[0])
    for p in parts[1:]:
        state = L.merge_gaussian_state(state, L.gaussian_state(p))
    merged = {(r["class_name"], r["feature"]): r for r in L.gaussian_model(state).collect()}
    assert merged.keys() == whole.keys()
    for k in whole:
        for c in ("prior", "mean", "variance"):
            assert merged[k][c] == pytest.approx(whole[k][c], rel=1e-9, abs=1e-12)


def test_pca_and_svd_against_numpy(spark):
    data = [[1.0, 2.0, 3.0, 4.0], [5.0, 6.0, 7.0, 8.0], [9.0, 0.0, 8.0, 7.0], [6.0, 4.0, 2.0, 1.0]]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(data)], "point_id long, features array<double>")
    vals, vecs, mean = M.pca(df, width=4)
    a = np.array(data)
    np_vals = np.sort(np.linalg.eigvalsh(np.cov(a.T)))[::-1]
    assert vals == pytest.approx(np_vals)
    v = vecs[:, :3]
    recon = (a - mean) @ v @ v.T + mean
    assert recon == pytest.approx(a)
    s, right = M.svd(df, 2, width=4)
    assert s == pytest.approx(np.linalg.svd(a, compute_uv=False)[:2])
    assert np.abs(right[:, 0]).argmax() == np.abs(np.linalg.svd(a)[2][0]).argmax()


def test_isotonic_matches_pool_adjacent_violators(spark, mid_dir):
    from spindle.plans import models

    got = {r["x"]: r["fitted"] for r in models.isotonic_fit(spark, mid_dir).collect()}
    from spindle.plans.points import valid_points

    rows = valid_points(spark, mid_dir).select(F.col("features")[0].alias("x"), "target", "weight").collect()
    pooled = {}
    for r in rows:
        s = pooled.setdefault(r["x"], [0.0, 0.0])
        s[0] += r["weight"] * r["target"]
        s[1] += r["weight"]
    xs = sorted(pooled)
    blocks = []
    for x in xs:
        blocks.append([pooled[x][0], pooled[x][1], [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            b = blocks.pop()
            blocks[-1][0] += b[0]
            blocks[-1][1] += b[1]
            blocks[-1][2] += b[2]
    want = {x: b[0] / b[1] for b in blocks for x in b[2]}
    assert got.keys() == want.keys()
    assert all(got[x] == pytest.approx(want[x], rel=1e-9) for x in want)
    ordered = [got[x] for x in xs]
    assert all(a <= b + 1e-12 for a, b in zip(ordered, ordered[1:]))


def test_sampled_cosine_accuracy(spark, mid_dir):
    from spindle.plans.points import valid_points

    pts = valid_points(spark, mid_dir).cache()
    exact = {(r["i"], r["j"]): r["cosine"] for r in S.column_cosine(pts).collect()}
    est = {(r["i"], r["j"]): r["cosine"] for r in S.column_cosine_sampled(pts, 0.5).collect()}
    strong = [k for k, v in exact.items() if v is not None and v >= 0.5]
    assert all(k in est for k in strong)
    if strong:
        close = sum(abs(est[k] - exact[k]) <= 0.1 for k in strong)
        assert close >= 0.95 * len(strong)


def test_ratings_quarantine_law(spark, odd_dir):
    from spindle.sources.tables import read_table

    raw = read_table(spark, odd_dir, "movie_ratings")
    clean, quarantine = R.clean_ratings(raw)
    assert clean.count() + quarantine.count() == raw.count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_upsert_independent_of_batches_and_replay(spark, tmp_path):
    from spindle.streaming.ratings_upsert import run_upsert

    rng = random.Random(9)
    base = 1_700_000_000
    # Invented deliveries: re-ratings, repeats and late rows across several files.
    rows = []
    for i in range(400):
        u = f" user{rng.randint(0, 20)} " if rng.random() < 0.2 else f"user{rng.randint(0, 20)}"
        rows.append((u, rng.randint(1, 15), rng.choice([1, 2, 3, 4, 5, -1, 0, None]), base + rng.randint(0, 50), base + i))
    schema = "user_name string, movie_id int, rating int, rated_at_s long, loaded_at_s long"
    df = spark.createDataFrame(rows, schema).select(
        "user_name", "movie_id", "rating",
        F.timestamp_seconds("rated_at_s").alias("rated_at"), F.timestamp_seconds("loaded_at_s").alias("loaded_at"))
    src = str(tmp_path / "src")
    df.repartition(4).write.parquet(src)
    clean, _ = R.clean_ratings(df)
    want = sorted(tuple(r) for r in R.current_ratings(clean).collect())
    state = str(tmp_path / "state")
    got = sorted(tuple(r) for r in run_upsert(spark, src, state, files_per_batch=1).collect())
    assert got == want
    again = sorted(tuple(r) for r in run_upsert(spark, src, state, files_per_batch=1).collect())
    assert again == want


def test_bootstrap_exact_draw_count(spark, small_dir):
    from spindle.plans import points

    valid = points.valid_points(spark, small_dir)
    draws = points.bootstrap_sample(spark, small_dir)
    assert draws.count() == valid.count()
    assert draws.select("draw").distinct().count() == valid.count()


def test_naive_bayes_tables_match_spark_ml(spark, small_dir):
    from spindle.plans import mail

    corpus = mail._corpus(spark, small_dir).cache()
    tables = X.naive_bayes_tables(corpus.select("message_id", "label"), X.hashed_counts(corpus)).toPandas()
    model = X.nb_pipeline(1.0).fit(corpus).stages[-1]
    t = tables.sort_values(["label", "bucket"])
    assert np.abs(t.log_likelihood.to_numpy().reshape(2, 10000) - model.theta.toArray()).max() < 1e-9
    assert np.abs(t.groupby("label").log_prior.first().to_numpy() - model.pi.toArray()).max() < 1e-12


def test_saved_tree_predicts_like_original(spark, small_dir):
    from spindle.plans import models

    out = models.model_save_reload(spark, small_dir)
    assert out.filter(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    assert out.count() > 0


def test_folds_disjoint_and_cover(spark, small_dir):
    from spindle.plans import points

    f = points.assign_folds(spark, small_dir)
    assert f.count() == f.select("point_id").distinct().count() == points.valid_points(spark, small_dir).count()
    assert {r[0] for r in f.select("fold").distinct().collect()} <= set(range(5))


def test_gaussian_stream_equals_batch_over_many_batches(spark, small_dir, tmp_path):
    from spindle.plans.points import valid_points
    from spindle.sources.tables import read_table
    from spindle.streaming.nb_stream import run_gaussian_stream

    raw = read_table(spark, small_dir, "labeled_points")
    src = str(tmp_path / "points")
    raw.repartition(5).write.parquet(src)
    state = str(tmp_path / "state")
    streamed = {(r["class_name"], r["feature"]): r for r in run_gaussian_stream(spark, src, state, files_per_batch=1).collect()}
    again = {(r["class_name"], r["feature"]): r for r in run_gaussian_stream(spark, src, state, files_per_batch=1).collect()}
    batch = {(r["class_name"], r["feature"]): r for r in L.gaussian_model(L.gaussian_state(valid_points(spark, small_dir))).collect()}
    assert streamed.keys() == batch.keys() == again.keys()
    for k in batch:
        for c in ("prior", "mean", "variance"):
            assert streamed[k][c] == pytest.approx(batch[k][c], rel=1e-9, abs=1e-12)
            assert again[k][c] == streamed[k][c]
