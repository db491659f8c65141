"""Near-duplicate documents by SimHash, found by comparing all fingerprints exactly.

Documents with one fingerprint count as one, whatever their number.  The distinct fingerprints are
cut into tiles of equal population count.  Two fingerprints that differ in r bits have population
counts at most r apart, so only tiles that close meet; each such pair of tiles is one array job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, free_name, numbered, small, stored
from spindle.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Mean number of fingerprints in a tile.
TILE_ROWS = 16_384

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' XXH64 values (seed 42).

    A-Z count as a-z, and words are split at ASCII white space.  A text with fewer words than a
    shingle counts as one shingle; null and a text without words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for part in range(0, n, 65_536):  # bounded memory for very long texts
        counts += np.unpackbits(hashes[part : part + 65_536, None].view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def add_fingerprint(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], np.uint64).view(np.int64))

    return docs.withColumn(name, of("text"))


def link_tiles(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles that connect what all pairs within ``max_bits`` connect.

    A group of many near copies gives one link for each member instead of one for each pair.
    """
    offset = 0 if right is left else len(left)
    both = np.concatenate([left, right]) if offset else left
    label = np.arange(len(both))
    step = max(1, 262_144 // max(1, len(right)))
    for i in range(0, len(left), step):
        near = np.bitwise_count(left[i : i + step, None] ^ right) <= max_bits
        a, b = np.nonzero(near)
        a, b = a + i, b + offset
        while len(a):
            one, other = label[a], label[b]
            apart = one != other
            a, b, one, other = a[apart], b[apart], one[apart], other[apart]
            np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
            while (label != label[label]).any():
                label = label[label]
    hung = np.flatnonzero((label != np.arange(len(both))) & (both != both[label]))
    return both[hung], both[label[hung]]


def fingerprint_links(distinct: DataFrame, name: str, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all fingerprint pairs within ``max_bits``."""
    ones = F.bit_count(F.col(name)).cast("int")
    counts = dict(distinct.groupBy(ones).count().collect())  # 65 rows at most
    tiles, first = [], [0]
    for i in range(65):
        tiles.append(-(-counts.get(i, 0) // tile_rows))
        first.append(first[-1] + tiles[-1])

    def at(values: list[int], i: Column) -> Column:
        return F.element_at(F.lit(values), i + 1)

    tile = at(first[:-1], ones) + F.pmod(F.xxhash64(name), at(tiles, ones)).cast("int")
    tiled = distinct.withColumn("tile", tile).groupBy("tile", ones.alias("ones")).agg(F.collect_list(name).alias("prints"))
    low, high = at(first, F.greatest(F.col("ones") - max_bits, F.lit(0))), at(first, F.least(F.col("ones") + max_bits + 1, F.lit(65)))
    met = tiled.withColumn("other", F.explode(F.sequence(low, high - 1))).select(
        F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"), "prints"
    )
    pairs = met.groupBy("x", "y").agg(F.collect_list("prints").alias("prints"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for prints in batch["prints"]:
                sides = [np.asarray(p, np.int64).view(np.uint64) for p in prints]
                a, b = link_tiles(sides[0], sides[-1], max_bits)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return pairs.select("prints").mapInPandas(compare, "a bigint, b bigint")


def near_duplicates(prints: DataFrame, name: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable over links of at most ``max_bits`` bits.

    ``prints`` is a stored table with ``doc_id`` and the fingerprint column.  Null ids don't count
    as smallest; a component whose ids are all null has a null id.
    """
    classes = stored(prints.groupBy(name).agg(F.min("doc_id").alias("least_id")), "classes")
    roots = connected_components(fingerprint_links(classes.select(name), name, max_bits))
    linked = classes.join(small(roots.withColumnRenamed("node", name)), name, "left").withColumn("root", F.coalesce("root", name))
    least = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    member = stored(linked.join(least, "root").select(name, "component_id", "root"), "components")
    return prints.join(small(member), name)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Ids may repeat or be null; of rows that tie, exactly one stays.  Texts without words form a
    group of their own.  All columns stay as they are.
    """
    key, nth = free_name(docs, "row_key"), free_name(docs, "row_nth")
    columns = ["doc_id", "text"]
    rows = numbered(add_fingerprint(docs.select(*columns), "print"), columns).drop("text")
    grouped = near_duplicates(stored(rows, "prints"), "print")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "row_nth")
    kept = grouped.groupBy("root").agg(F.min(order).alias("kept")).select(F.col("kept.row_key").alias(key), F.col("kept.row_nth").alias("_nth"))
    return numbered(docs, columns, key, nth).join(kept, key).filter(F.col(nth) == F.col("_nth")).select(*docs.columns)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prints = stored(add_fingerprint(documents(spark, data_dir).select("doc_id", "text"), "print").drop("text"), "prints")
    return near_duplicates(prints, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
