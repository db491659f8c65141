"""Quality rules for texts: plain counts, and how much a text resembles trusted ones.

The resemblance is a log-likelihood ratio.  Pairs of neighbouring tokens are hashed to buckets, and
two multinomials over the buckets are counted: one from trusted texts, one from the whole corpus.
A text's score is the mean logarithm of their ratio over its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, let, small, stored, words
from spindle.session import table_path

BUCKETS = 1 << 16
#: A text stays from this mean logarithm on.  Texts like the trusted ones lie about 0.
LEAST_RATIO = -0.5
#: Added to every bucket's count, so that no ratio is infinite.
PRIOR = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Letters and digits run together; every other visible character is a token of its own.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"
_SYMBOLS = "#*$%&|<>"


def repeated_words(word_list: Column) -> Column:
    """Number of words in runs of three that occur twice or more in the text.

    Each run becomes one number, the top of its hash with its place in the lowest bits.  Sorted, equal
    runs are neighbours, so the cost grows with n log n.  Runs that have such a neighbour are compared
    once more by their whole hashes.
    """
    runs = let(word_list, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2))
    ))

    def with_twin(items: Column, same: Callable[[Column, Column], Column]) -> Column:
        """Items of a sorted array that equal the one before or after them."""
        return F.filter(items, lambda x, i: F.coalesce(same(x, F.get(items, i + 1)), F.lit(False)) | F.coalesce(same(x, F.get(items, i - 1)), F.lit(False)))

    def count(hashes: Column) -> Column:
        place = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(hashes).cast("long")))) - 1
        packed = F.struct(
            F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long")))).alias("keys"), place.alias("place")
        )
        likely = let(packed, lambda p: F.transform(
            with_twin(p["keys"], lambda x, y: x.bitwiseXOR(y).bitwiseAND(F.bitwise_not(p["place"])) == 0), lambda k: k.bitwiseAND(p["place"]).cast("int")
        ))
        whole = F.sort_array(F.transform(likely, lambda at: F.struct(F.get(hashes, at).alias("hash"), at.alias("at"))))
        places = F.sort_array(F.transform(let(whole, lambda w: with_twin(w, lambda x, y: x["hash"] == y["hash"])), lambda x: x["at"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(3)), F.lit(3))), F.lit(0).cast("long"), lambda a, b: a + b
        ))

    return let(runs, count)


def base_counts(text: Column) -> Column:
    """A struct of the plain counts; all are 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
    ))


def pair_buckets(text: Column) -> Column:
    """The bucket of each pair of neighbouring tokens; a lone token counts by itself."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    return let(tokens, lambda t: F.transform(
        F.slice(t, 1, F.greatest(F.size(t) - 1, F.least(F.size(t), F.lit(1)))),
        lambda a, i: F.pmod(F.xxhash64(a, F.get(t, i + 1)), F.lit(BUCKETS)).cast("int"),
    ))


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket`` and ``ratio``, the logarithm of its share in trusted texts over that in all texts.

    ``trusted`` has the ids of trusted documents.  Without any, every ratio is 0.
    """
    named = docs.join(small(trusted.select("doc_id", F.lit(1).alias("is_trusted")).dropDuplicates(["doc_id"])), "doc_id", "left")
    pairs = named.select("is_trusted", F.explode(pair_buckets(F.col("text"))).alias("bucket"))
    counts = stored(pairs.groupBy("bucket").agg(F.count("*").alias("n"), F.count("is_trusted").alias("m")), "buckets")
    n, m = counts.agg(F.sum("n"), F.sum("m")).first()
    if not m:
        return counts.select("bucket", F.lit(0.0).alias("ratio"))
    trusted_share, share = ((F.col(c) + PRIOR) / (total + PRIOR * BUCKETS) for c, total in (("m", m), ("n", n)))
    return counts.select("bucket", F.log(trusted_share / share).alias("ratio"))


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The plain counts of every document, its mean ``ratio``, and whether it is ``kept``.

    ``docs`` has ``doc_id`` and ``text``.  Texts without a token have ratio 0; they fail the plain rules.
    Rows that agree in id and text are judged alike.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    ratios = bucket_ratios(docs, trusted)
    pairs = docs.select("row_key", F.explode(pair_buckets(F.col("text"))).alias("bucket"))
    scores = pairs.join(F.broadcast(ratios), "bucket").groupBy("row_key").agg(F.avg("ratio").alias("ratio"))
    base = docs.select("doc_id", "row_key", base_counts(F.col("text")).alias("base")).select("doc_id", "row_key", "base.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = base.join(scores, "row_key", "left").withColumn("base_failed", failed).withColumn("ratio", F.coalesce("ratio", F.lit(0.0)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO)).drop("row_key")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents that are labelled good."""
    return labels.filter("quality = 1").select("doc_id")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document, with labelled good documents as the trusted ones."""
    found = judge(documents(spark, data_dir), trusted_ids(spark.read.parquet(table_path(data_dir, "labels"))))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )
