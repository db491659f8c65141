"""Fixity audit of web archives: find where two replicas differ without comparing all of them.

An archive is a table of WARC records with their file and byte offset.  Each record is hashed, the
hashes of each range of offsets are hashed together, and so on up to one root per file.  Replicas
with equal roots are equal; elsewhere only the ranges that differ are followed down to their records.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.llm.common import small, stored

#: A lowest range covers so many bytes of a file, and each higher one so many ranges.
RANGE_BYTES = 1 << 20
FANOUT = 16
#: No archive file grows much beyond this size.
FILE_BYTES = 1 << 30
#: A smaller archive of n times these bytes has the square root of n files, so that tasks can share it.
SPREAD_BYTES = 1 << 16


def warc_record(url: Column, payload: Column) -> Column:
    """A WARC 1.1 ``resource`` record as bytes; a null url or payload counts as empty."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Block-Digest: sha1:"), F.sha1(body),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def archive_pages(pages: DataFrame, files: int | None = None) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as archive records: ``file``, ``offset``, ``record`` and ``page_id``.

    Pages are dealt to files by a hash of the page, and in a file they lie in order of id.  The number of
    files follows from the bytes alone, so every cluster lays out the same pages alike.
    """
    records = pages.select("page_id", warc_record(F.col("url"), F.col("html")).alias("record"), F.xxhash64("page_id", "url", "html").alias("deal"))
    if files is None:
        total = pages.agg(F.sum(F.octet_length("html") + 300)).first()[0] or 0
        files = max(1, -(-total // FILE_BYTES), math.isqrt(total // SPREAD_BYTES))
    place = Window.partitionBy("file").orderBy("page_id", "deal").rowsBetween(Window.unboundedPreceding, -1)
    dealt = records.withColumn("file", F.pmod("deal", F.lit(files)).cast("int"))
    offset = F.coalesce(F.sum(F.octet_length("record")).over(place), F.lit(0)).cast("long")
    return dealt.withColumn("offset", offset).select("file", "offset", "record", "page_id")


def record_hashes(archive: DataFrame) -> DataFrame:
    """``file``, ``offset``, ``length`` and ``digest`` of every record: the leaves of the trees."""
    return archive.select("file", "offset", F.octet_length("record").alias("length"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))


def tree_levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The ranges' hashes, from the lowest level to the roots: ``file``, ``node`` and ``digest``."""
    whole = F.concat_ws(":", F.col("offset").cast("string"), F.col("length").cast("string"), "digest")
    level = leaves.select("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node"), F.col("offset").alias("place"), whole.alias("digest"))
    levels = []
    for _ in range(height):
        joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]), "\n")
        levels.append(stored(level.groupBy("file", "node").agg(F.sha2(joined, 256).alias("digest")), "tree"))
        level = levels[-1].select("file", F.floor(F.col("node") / FANOUT).alias("node"), F.col("node").alias("place"), "digest")
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two copies of an archive.

    Returns ``file``, ``offset``, ``state`` (``altered``, ``missing`` from the replica, or ``extra`` in it)
    and both digests and lengths.  Both tables have ``file``, ``offset`` and ``record``.  Records that occur
    twice at one place are compared in order of their digests.  Equal or empty copies give no row.
    """
    sides = [stored(record_hashes(x), "leaves") for x in (original, replica)]
    last = max((x.agg(F.max("offset")).first()[0] or 0) for x in sides) // RANGE_BYTES
    height = 1
    while last:
        last //= FANOUT
        height += 1
    trees = [tree_levels(x, height) for x in sides]

    suspect = None
    for ours, theirs in zip(*map(reversed, trees), strict=True):
        if suspect is not None:
            ours, theirs = (x.withColumn("up", F.floor(F.col("node") / FANOUT)).join(small(suspect), ["file", "up"], "left_semi").drop("up") for x in (ours, theirs))
        both = ours.withColumnRenamed("digest", "ours").join(theirs.withColumnRenamed("digest", "theirs"), ["file", "node"], "full")
        suspect = stored(both.filter(~F.col("ours").eqNullSafe(F.col("theirs"))).select("file", F.col("node").alias("up")), "suspect")

    def records(leaves: DataFrame, side: str) -> DataFrame:
        within = leaves.withColumn("up", F.floor(F.col("offset") / RANGE_BYTES)).join(small(suspect), ["file", "up"], "left_semi")
        nth = F.row_number().over(Window.partitionBy("file", "offset").orderBy("digest"))
        return within.select("file", "offset", nth.alias("nth"), F.col("length").alias(f"{side}_length"), F.col("digest").alias(f"{side}_digest"))

    found = records(sides[0], "original").join(records(sides[1], "replica"), ["file", "offset", "nth"], "full").drop("nth")
    state = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("original_digest").isNull(), "extra").otherwise("altered")
    return found.filter(~F.col("original_digest").eqNullSafe(F.col("replica_digest"))).withColumn("state", state)
