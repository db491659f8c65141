"""Benchmark items that leaked into documents.

A window of an item's length is laid over each place where a document shares a run of five words
with the benchmark; no other window can be similar to an item.  Each window and each item gets a SimHash
of its words.  Blocks of the fingerprints lead a window to every item of its length within a Hamming
radius, and these pairs are verified by the exact weighted similarity of their word shingles.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, free_name, let, lower_ascii, small, stored, words
from spindle.session import table_path

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Windows are compared with items whose fingerprints differ in so many bits at most.  With a shingle similarity
#: of 0.8, about a tenth of the words differ; that puts fingerprints 9 bits apart, and hardly ever beyond 19.
RADIUS = 19
#: Of four blocks of 16 bits, one differs in 4 bits at most if the whole differs in up to 19.
BLOCKS = 4


def shingle_hashes(word_list: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of ``size`` words, in order; none for shorter texts."""
    hashed = F.transform(word_list, lambda w: F.xxhash64(w))
    return let(hashed, lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - size + 1, F.lit(0))), lambda w, i: F.xxhash64(w, *[F.get(h, i + k) for k in range(1, size)])
    ))


def simhash_of_words(word_list: Column) -> Column:
    """64-bit SimHash of a list of words, each counted as often as it occurs."""

    def vote(hashes: Column) -> Column:
        def with_bit(b: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.call_function("shiftrightunsigned", h, b).bitwiseAND(1).cast("int"))
            return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, b: bits.bitwiseOR(with_bit(b)))

    return let(F.transform(word_list, lambda w: F.xxhash64(w)), vote)


def fingerprint_blocks(fingerprint: Column, turned: int = 0) -> Column:
    """``block`` and ``value`` of each block of a fingerprint, also with up to ``turned`` of its bits turned over."""
    width = 64 // BLOCKS
    numbers = (str(sum(1 << b for b in bits)) for n in range(turned + 1) for bits in combinations(range(width), n))
    # One text is a much smaller plan than thousands of numbers.
    masks = F.split(F.lit(" ".join(numbers)), " ").cast("array<int>")

    def values(b: int) -> Column:
        own = F.shiftrightunsigned(fingerprint, width * b).bitwiseAND((1 << width) - 1).cast("int")
        return F.transform(masks, lambda m: F.struct(F.lit(b).alias("block"), own.bitwiseXOR(m).alias("value")))

    return F.flatten(F.array(*map(values, range(BLOCKS))))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that occurs in it, with the best window.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Returns ``row_key`` (a
    hash of id and text), ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_words`` and ``similarity``:
    the shingles in common over all, counting repeats.  A-Z count as a-z.  Null texts, and items or
    documents of fewer than five words, have no shingle and match nothing.  Equal rows give one result.
    """
    keys = ["row_key"]
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    item_words = stored(items.select("item_id", words(lower_ascii(F.col("text"))).alias("words")), "items")
    item_shingles = item_words.select("item_id", F.size("words").alias("n_words"), F.posexplode(shingle_hashes(F.col("words"))).alias("at", "shingle"))
    anchors = stored(item_shingles.select("shingle", "at", "n_words").distinct(), "anchors")
    own_words = words(lower_ascii(F.col("text")))

    shingles = docs.select(*keys, F.posexplode(shingle_hashes(own_words)).alias("place", "shingle"))
    starts = shingles.join(small(anchors), "shingle").select(*keys, F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("first_word"), "n_words")
    starts = starts.distinct().groupBy(*keys).agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans"))
    starts = stored(starts, "spans")
    # Only documents with such a place are read again for their words.
    windows = (
        docs.join(small(starts), keys)
        .select(*keys, "doc_id", let(own_words, lambda w: F.transform("spans", lambda s: F.struct(
            s["first_word"].alias("first_word"), s["n_words"].alias("n_words"), F.slice(w, s["first_word"] + 1, s["n_words"]).alias("words")
        ))).alias("spans"))
        .select(*keys, "doc_id", F.explode("spans").alias("span"))
        .select(*keys, "doc_id", "span.*")
    )
    # Equal windows are looked up once, however many documents hold them.
    windows = stored(windows.withColumn("window", F.xxhash64("n_words", "words")), "windows")
    distinct = windows.groupBy("window", "n_words").agg(F.first("words").alias("words"))
    distinct = stored(distinct.withColumn("print", simhash_of_words(F.col("words"))), "distinct")

    # Items are few beside the windows of a corpus, so the turned bits are all on their side.
    prints = item_words.select("item_id", F.size("words").alias("n_words"), simhash_of_words(F.col("words")).alias("item_print"))
    index = stored(prints, "prints").withColumn("at", F.explode(fingerprint_blocks(F.col("item_print"), RADIUS // BLOCKS)))
    probes = distinct.withColumn("at", F.explode(fingerprint_blocks(F.col("print"))))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    # Thousands of blocks come from each item, far more than the stored table lets Spark expect, so both sides are shuffled.
    blocks = index.select("n_words", "at.*", "item_id", "item_print").hint("merge")
    pairs = probes.select("n_words", "at.*", "window", "print").join(blocks, ["n_words", "block", "value"])
    candidates = stored(pairs.filter(near).select("window", "item_id").distinct(), "candidates")

    def counted(rows: DataFrame, key: str, count: str) -> DataFrame:
        return rows.select(key, F.explode(shingle_hashes(F.col("words"))).alias("shingle")).groupBy(key, "shingle").agg(F.count("*").alias(count))

    suspects = stored(distinct.join(candidates.select("window").distinct(), "window", "left_semi"), "suspects")
    in_window, in_item = counted(suspects, "window", "in_window"), stored(counted(item_words, "item_id", "in_item"), "item_shingles")
    total = suspects.select("window", (F.size("words") - SHINGLE_WORDS + 1).alias("window_total"))
    item_total = in_item.groupBy("item_id").agg(F.sum("in_item").alias("item_total"))
    common = (
        candidates.join(in_window, "window").join(in_item, ["item_id", "shingle"])
        .groupBy("window", "item_id").agg(F.sum(F.least("in_window", "in_item")).alias("common")).join(total, "window")
    )
    similarity = F.col("common") / (F.col("window_total") + F.col("item_total") - F.col("common"))
    matches = common.join(item_total, "item_id").select("window", "item_id", similarity.alias("similarity"))
    found = windows.drop("words").join(matches.filter(F.col("similarity") >= LEAST_SIMILARITY), "window")
    best = F.max_by(F.struct("similarity", "first_word", "n_words"), F.struct("similarity", -F.col("first_word"), "n_words"))
    return found.groupBy(*keys, "doc_id", "item_id").agg(best.alias("best")).select(*keys, "doc_id", "item_id", "best.*")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item; all columns stay as they are."""
    key = free_name(docs, "row_key")
    bad = stored(find_leaks(docs, items).select(F.col("row_key").alias(key)).distinct(), "leaks")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(small(bad), key, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark"))).drop("row_key")
