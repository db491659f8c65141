"""Mail classification jobs over ``mail_messages`` (folders ham and spam)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.functions.hashing import unit_hash
from spindle.operators import text as X
from spindle.session import path_exists, table_source, work_path
from spindle.sources.sinks import tuple_line, write_and_reload, write_lines
from spindle.sources.tables import read_table
from spindle.streaming.mail_filter import run_mail_filter

MAIL_CORPUS_SQL = """
SELECT message_id, CASE folder WHEN 'spam' THEN 1.0 ELSE 0.0 END AS label, body AS text
FROM mail_messages WHERE folder IN ('spam', 'ham')
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(body, '\\r\\n|\\r|\\n| ')) AS word FROM mail_messages)
WHERE word <> '' GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 20
"""

SPAM_WORDS_SQL = f"""
WITH m AS ({MAIL_CORPUS_SQL}),
t AS (SELECT count(*) FILTER (label = 1) AS spam, count(*) FILTER (label = 0) AS ham FROM m),
w AS (SELECT label, unnest(list_distinct(regexp_split_to_array(text, '\\r\\n|\\r|\\n| '))) AS word FROM m),
c AS (SELECT word, count(*) FILTER (label = 1) AS n_spam, count(*) FILTER (label = 0) AS n_ham FROM w WHERE word <> '' GROUP BY word)
SELECT word, n_spam, n_ham, ((n_spam + 1) / (spam + 2)) / ((n_ham + 1) / (ham + 2)) AS spam_ratio FROM c, t
"""

LABEL_ENTROPY_SQL = """
WITH c AS (SELECT folder, count(*) AS n FROM mail_messages GROUP BY folder),
s AS (SELECT folder, n, n / sum(n) OVER () AS share FROM c)
SELECT folder, n, share, -sum(share * log2(share)) OVER () AS entropy FROM s
"""


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.labeled_corpus(read_table(spark, data_dir, "mail_messages"))


def mail_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row per message (spam 1.0, ham 0.0), written as a table."""
    return write_and_reload(spark, _corpus(spark, data_dir), work_path(spark, "mail-corpus"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of space-separated words; also written as '(word,n)' lines sorted by word."""
    mail = read_table(spark, data_dir, "mail_messages").select(F.col("body").alias("text"))
    counts = X.word_count(mail)
    out = work_path(spark, "word-count")
    counts = write_and_reload(spark, counts, f"{out}/table")
    write_lines(counts, tuple_line("word", "n"), f"{out}/lines", ["word"])
    return counts


def top_words(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most frequent words; ties by the smaller word."""
    mail = read_table(spark, data_dir, "mail_messages").select(F.col("body").alias("text"))
    best = X.word_count(mail).orderBy(F.desc("n"), F.asc("word")).limit(top)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return best.select(F.row_number().over(w).cast("int").alias("position"), "word", "n")


def spam_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam and ham messages with each word; above a ratio of 1 the word speaks for spam."""
    return X.class_words(_corpus(spark, data_dir))


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per folder, their shares and the Shannon entropy of the folder label."""
    counts = read_table(spark, data_dir, "mail_messages").groupBy("folder").agg(F.count(F.lit(1)).alias("n"))
    # One row per folder value: unkeyed windows over this table are tiny.
    total = F.sum("n").over(Window.partitionBy())
    shares = counts.withColumn("share", F.col("n") / total)
    return shares.withColumn(
        "entropy", -F.sum(F.col("share") * F.log2("share")).over(Window.partitionBy())
    )


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse hashed term counts per message in 10,000 buckets."""
    return X.hashed_counts(_corpus(spark, data_dir))


def nb_multinomial_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes log priors and log likelihoods per class and bucket."""
    corpus = _corpus(spark, data_dir).cache()
    return X.naive_bayes_tables(corpus.select("message_id", "label"), X.hashed_counts(corpus), "multinomial")


def nb_bernoulli_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli naive Bayes on bucket presence, every bucket included."""
    corpus = _corpus(spark, data_dir).cache()
    return X.naive_bayes_tables(corpus.select("message_id", "label"), X.hashed_counts(corpus), "bernoulli")


def _split_eval(spark, train, test, pipeline, name):
    model = pipeline.fit(train)
    path = work_path(spark, name)
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    scored = reloaded.transform(test)
    return scored


def nb_mail_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """60/40 split (seed 11), multinomial naive Bayes on hashed counts, scored by the reloaded model."""
    corpus = _corpus(spark, data_dir).withColumn("u", unit_hash(11, "message_id")).cache()
    train, test = corpus.filter("u < 0.6"), corpus.filter("u >= 0.6")
    scored = _split_eval(spark, train, test, X.nb_pipeline(1.0), "nb-mail-model")
    n_train = train.count()
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).select(
        "n_train", "n_test", "n_correct",
        (F.col("n_correct") / F.col("n_test")).alias("accuracy"),
        (1 - F.col("n_correct") / F.col("n_test")).alias("error_rate"),
    )


def mail_stream_filter(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Spam or ham for each test message read as a stream, by the saved model of the training messages.

    With the ``state_dir`` of an earlier call the stream goes on where that one stopped, with the same model.
    """
    state_dir = state_dir or work_path(spark, "mail-filter")
    model_path = f"{state_dir}/model"
    if not path_exists(spark, f"{model_path}/stages"):
        train = _corpus(spark, data_dir).filter(unit_hash(11, "message_id") < 0.6)
        X.nb_pipeline(1.0).fit(train).write().save(model_path)
    return run_mail_filter(spark, table_source(data_dir, "mail_messages"), model_path, state_dir)


def grid_search_nb(spark: SparkSession, data_dir: str, smoothings=(0.1, 1.0, 10.0), k: int = 5) -> DataFrame:
    """Naive Bayes smoothing chosen by 5-fold cross-validated accuracy."""
    corpus = _corpus(spark, data_dir)
    labels = corpus.select(
        "message_id", "label", F.floor(unit_hash(42, "message_id") * k).cast("int").alias("fold")
    ).cache()
    counts = X.hashed_counts(corpus).cache()
    acc = X.nb_cross_validated_accuracy(labels, counts, list(smoothings))
    # One row per smoothing value: the unkeyed window is over a handful of rows.
    w = Window.orderBy(F.desc("mean_accuracy"), F.asc("smoothing"))
    return acc.withColumn("best", F.row_number().over(w) == 1).select("smoothing", "mean_accuracy", "best")


def _tree_report(scored: DataFrame, n_train: int) -> DataFrame:
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).select("n_train", "n_test", "n_correct", (1 - F.col("n_correct") / F.col("n_test")).alias("test_error"))


def spam_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 split (seed 42), hashed counts and a depth-5 Gini tree; test error of the saved model."""
    corpus = _corpus(spark, data_dir).withColumn("u", unit_hash(42, "message_id")).cache()
    train, test = corpus.filter("u < 0.7"), corpus.filter("u >= 0.7")
    scored = _split_eval(spark, train, test, X.tree_pipeline(5), "spam-tree-model")
    return _tree_report(scored, train.count())


def line_spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same tree with every non-empty text line as its own example, split by message and line."""
    corpus = _corpus(spark, data_dir)
    lines = corpus.select(
        "message_id", "label", F.posexplode(F.split("text", X.LINE_BREAKS)).alias("line_no", "text")
    ).filter(F.trim("text") != "")
    key = F.concat_ws("/", F.col("message_id").cast("string"), F.col("line_no").cast("string"))
    lines = lines.withColumn("u", unit_hash(42, key)).cache()
    train, test = lines.filter("u < 0.7"), lines.filter("u >= 0.7")
    scored = _split_eval(spark, train, test, X.tree_pipeline(5), "line-tree-model")
    return _tree_report(scored, train.count())
