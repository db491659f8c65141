"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` (``a``, ``b``) but the roots.

    Each turn hangs all neighbours of a node under its smallest one, first the larger neighbours,
    then the smaller ones (Kiveris et al., 2014), until every component is a star.  The turns grow
    with the logarithm of the longest chain.  Only counts reach the driver.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        after = stored(small.filter("a > b").distinct(), "links")
        nodes, rows = after.agg(F.count_distinct("a"), F.count("*")).first()
        inner = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        if nodes == rows and inner.isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = after
