"""Mail corpus preparation, word counts, hashed term counts and naive Bayes on them.

Hashed term counts are kept as a sparse table ``message_id, bucket, count`` so a
10,000-bucket feature space is never densified; naive Bayes models are then
plain aggregates of that table, grouped by class and bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.functions.hashing import bucket_of

LINE_BREAKS = r"\r\n|\r|\n"
WHITESPACE_RUNS = r"[ \t\r\n]+"
NUM_BUCKETS = 10000


def labeled_corpus(mail: DataFrame, positive: str = "spam", negative: str = "ham") -> DataFrame:
    """message_id, label (1.0 for the positive folder, 0.0 for the negative) and the body as text."""
    label = F.when(F.col("folder") == positive, F.lit(1.0)).when(F.col("folder") == negative, F.lit(0.0))
    return mail.select("message_id", label.alias("label"), F.col("body").alias("text")).filter(
        F.col("label").isNotNull()
    )


def space_tokens(text_col: str = "text") -> "F.Column":
    """Tokens from cutting text into lines and lines at single spaces; empty tokens dropped."""
    return F.filter(F.split(F.col(text_col), r"\r\n|\r|\n| "), lambda s: s != "")


def whitespace_tokens(text_col: str = "text") -> "F.Column":
    """Tokens from splitting on runs of spaces, tabs and line breaks; case kept."""
    return F.filter(F.split(F.col(text_col), WHITESPACE_RUNS), lambda s: s != "")


def word_count(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every space-separated token (partial counts combine map-side)."""
    return (
        corpus.select(F.explode(space_tokens(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_words(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """How much a word speaks for the positive class: messages with it per class, and the ratio of their smoothed shares.

    ``corpus`` has ``label`` 1.0 or 0.0.  A word counts once in a message; messages without words count in the shares.
    """
    spam, ham = corpus.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    found = corpus.select("label", F.explode(F.array_distinct(space_tokens(text_col))).alias("word")).groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("n_spam"), F.count_if(F.col("label") == 0).alias("n_ham")
    )
    ratio = ((F.col("n_spam") + 1) / F.lit(spam + 2)) / ((F.col("n_ham") + 1) / F.lit(ham + 2))
    return found.withColumn("spam_ratio", ratio)


def hashed_counts(corpus: DataFrame, num_buckets: int = NUM_BUCKETS, text_col: str = "text") -> DataFrame:
    """Sparse hashed term counts ``message_id, bucket, count``; a message is one row, so nothing is shuffled."""

    def count(batches):
        for batch in batches:
            tokens = batch.column(1)
            owner = pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False)
            words = tokens.flatten().dictionary_encode()
            # Each distinct token of the batch is hashed once.
            buckets = bucket_of(words.dictionary.to_pylist(), num_buckets)[words.indices.to_numpy(zero_copy_only=False)]
            cells, n = np.unique(owner.astype(np.int64) * num_buckets + buckets, return_counts=True)
            ids = batch.column(0).take(pa.array(cells // num_buckets))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array((cells % num_buckets).astype(np.int32)), pa.array(n.astype(np.int64))], ["message_id", "bucket", "count"]
            )

    key = corpus.schema["message_id"].dataType.simpleString()
    return corpus.select("message_id", whitespace_tokens(text_col).alias("tokens")).mapInArrow(
        count, f"message_id {key}, bucket int, count bigint"
    )


def _class_grid(class_counts: DataFrame, num_buckets: int) -> DataFrame:
    return class_counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias("bucket"))


def naive_bayes_tables(
    labels: DataFrame,
    counts: DataFrame,
    model_type: str = "multinomial",
    smoothing: float = 1.0,
    num_buckets: int = NUM_BUCKETS,
    num_classes: int = 2,
) -> DataFrame:
    """Log priors and log likelihoods per class and bucket, following Spark's smoothing.

    ``labels`` is ``message_id, label``; ``counts`` the sparse hashed counts.
    Multinomial: ``ln((s_cj + a) / (S_c + d a))``; Bernoulli: ``ln((m_cj + a) / (n_c + 2a))``.
    """
    lam = float(smoothing)
    class_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    # The class table has one row per class, so an unkeyed window over it is tiny.
    class_counts = class_counts.withColumn("n", F.sum("n_c").over(Window.partitionBy()))
    joined = counts.join(labels, "message_id")
    if model_type == "multinomial":
        per = joined.groupBy("label", "bucket").agg(F.sum("count").cast("double").alias("s_cj"))
        totals = joined.groupBy("label").agg(F.sum("count").cast("double").alias("s_c"))
        grid = _class_grid(class_counts.join(totals, "label", "left"), num_buckets)
        out = grid.join(per, ["label", "bucket"], "left")
        lik = F.log((F.coalesce("s_cj", F.lit(0.0)) + lam) / (F.coalesce("s_c", F.lit(0.0)) + num_buckets * lam))
    else:
        per = joined.filter(F.col("count") > 0).groupBy("label", "bucket").agg(
            F.count(F.lit(1)).cast("double").alias("m")
        )
        grid = _class_grid(class_counts, num_buckets)
        out = grid.join(per, ["label", "bucket"], "left")
        lik = F.log((F.coalesce("m", F.lit(0.0)) + lam) / (F.col("n_c") + 2 * lam))
    prior = F.log((F.col("n_c") + lam) / (F.col("n") + num_classes * lam))
    return out.select(
        F.col("label").cast("double").alias("label"),
        F.col("bucket").cast("int").alias("bucket"),
        prior.alias("log_prior"),
        lik.alias("log_likelihood"),
    )


def text_pipeline(classifier, num_buckets: int = NUM_BUCKETS, text_col: str = "text") -> Pipeline:
    """Tokenise on whitespace runs, hash counts into buckets (MurmurHash3, seed 42), classify."""
    tokenizer = RegexTokenizer(
        inputCol=text_col, outputCol="tokens", pattern=WHITESPACE_RUNS, gaps=True, toLowercase=False, minTokenLength=1
    )
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_buckets)
    return Pipeline(stages=[tokenizer, tf, classifier])


def nb_pipeline(smoothing: float = 1.0) -> Pipeline:
    return text_pipeline(NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="label"))


def tree_pipeline(max_depth: int = 5, max_bins: int = 32) -> Pipeline:
    return text_pipeline(
        DecisionTreeClassifier(labelCol="label", maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=42)
    )


def nb_cross_validated_accuracy(
    labels: DataFrame, counts: DataFrame, smoothings: list[float], num_buckets: int = NUM_BUCKETS,
    classes: tuple[float, ...] = (0.0, 1.0),
) -> DataFrame:
    """Mean held-out accuracy of multinomial naive Bayes per smoothing over the folds.

    ``labels`` is ``message_id, label, fold``.  Each fold's training statistics are
    the corpus totals minus the fold's own, so one pass of aggregates serves every
    fold and smoothing; held-out messages are then scored by joins on bucket.
    """
    lam = F.col("smoothing")
    cls = F.array(*[F.lit(c) for c in classes])
    cnt = counts.join(labels, "message_id")
    tot = cnt.groupBy(F.col("label").alias("c"), "bucket").agg(F.sum("count").cast("double").alias("s_all"))
    part = cnt.groupBy("fold", F.col("label").alias("c"), "bucket").agg(F.sum("count").cast("double").alias("s_part"))
    big_s = cnt.groupBy(F.col("label").alias("c")).agg(F.sum("count").cast("double").alias("S_all"))
    big_s_part = cnt.groupBy("fold", F.col("label").alias("c")).agg(F.sum("count").cast("double").alias("S_part"))
    n_all = labels.groupBy(F.col("label").alias("c")).agg(F.count(F.lit(1)).cast("double").alias("n_all"))
    n_part = labels.groupBy("fold", F.col("label").alias("c")).agg(F.count(F.lit(1)).cast("double").alias("n_part"))
    folds = labels.select("fold").distinct()
    sm = F.explode(F.array(*[F.lit(float(a)) for a in smoothings])).alias("smoothing")
    # Per fold, class and smoothing: the training class size, token total and prior.
    fold_class = (
        folds.select("fold", F.explode(cls).alias("c"))
        .join(n_all, "c", "left").join(n_part, ["fold", "c"], "left")
        .join(big_s, "c", "left").join(big_s_part, ["fold", "c"], "left")
        .select(
            "fold", "c",
            (F.coalesce("n_all", F.lit(0.0)) - F.coalesce("n_part", F.lit(0.0))).alias("n_c"),
            (F.coalesce("S_all", F.lit(0.0)) - F.coalesce("S_part", F.lit(0.0))).alias("S_c"),
        )
    )
    fold_n = fold_class.groupBy("fold").agg(F.sum("n_c").alias("n"))
    fold_class = fold_class.join(fold_n, "fold").select("*", sm)
    len_k = float(len(classes))
    fold_class = fold_class.withColumn(
        "prior", F.log((F.col("n_c") + lam) / (F.col("n") + len_k * lam))
    ).withColumn("denominator", F.col("S_c") + num_buckets * lam)
    terms = (
        cnt.select("message_id", "fold", "bucket", "count", F.explode(cls).alias("c"))
        .join(tot, ["c", "bucket"], "left")
        .join(part, ["fold", "c", "bucket"], "left")
        .withColumn("s_train", F.coalesce("s_all", F.lit(0.0)) - F.coalesce("s_part", F.lit(0.0)))
        .join(fold_class.select("fold", "c", "smoothing", "denominator"), ["fold", "c"])
        .groupBy("message_id", "c", "smoothing")
        .agg(F.sum(F.col("count") * F.log((F.col("s_train") + lam) / F.col("denominator"))).alias("lik"))
    )
    scored = (
        labels.select("message_id", "label", "fold", F.explode(cls).alias("c"))
        .join(fold_class.select("fold", "c", "smoothing", "prior"), ["fold", "c"])
        .join(terms, ["message_id", "c", "smoothing"], "left")
        .withColumn("score", F.col("prior") + F.coalesce("lik", F.lit(0.0)))
    )
    # Highest score wins; ties go to the smallest class value.
    best = scored.groupBy("message_id", "label", "fold", "smoothing").agg(
        F.min_by("c", F.struct(-F.col("score"), F.col("c"))).alias("prediction")
    )
    per_fold = best.groupBy("smoothing", "fold").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")
    )
    return per_fold.groupBy("smoothing").agg(F.avg("acc").alias("mean_accuracy"))
