"""Unlabelled vectors and weighted pairs from text files, validated into one table.

=====  ===========  =============================================================
space  ``x1 x2``    one vector a line, for clustering and component analysis
tab    ``x1<TAB>x2``  the same with tabs
pair   ``y,x``      a response and the value it is measured at, for isotonic fits
=====  ===========  =============================================================

A vector is valid with the expected number of values, each a finite number or ``NaN`` for a missing one.
A pair needs two finite numbers; it gets weight 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators.prep import WIDTH
from spindle.session import work_path
from spindle.sources.sinks import write_and_reload
from spindle.sources.text import read_lines
from spindle.sources.text_points import finite_number

SEPARATORS = {"space": " ", "tab": "\t", "pair": ","}


def _value_or_missing(text: Column) -> Column:
    return F.when(text == "NaN", F.lit(float("nan"))).otherwise(finite_number(text))


def read_text_vectors(spark: SparkSession, path: str, layout: str, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """Valid rows ``layout, label, weight, features`` of one folder, and its other lines with a reason."""
    pair = layout == "pair"
    numbers = F.transform(F.split("value", SEPARATORS[layout]), finite_number if pair else _value_or_missing)
    rows = read_lines(spark, path).select("value", numbers.alias("numbers")).withColumn(
        "reason",
        F.when(F.col("value") == "", "empty line")
        .when(F.exists("numbers", lambda x: x.isNull()), "malformed value")
        .when(F.size("numbers") != (2 if pair else width), "wrong width"),
    )
    clean = rows.filter("reason IS NULL").select(
        F.lit(layout).alias("layout"),
        (F.col("numbers")[0] if pair else F.lit(None)).cast("double").alias("label"),
        F.lit(1.0 if pair else None).cast("double").alias("weight"),
        (F.slice("numbers", 2, 1) if pair else F.col("numbers")).alias("features"),
    )
    return clean, rows.filter("reason IS NOT NULL").select(F.lit(layout).alias("layout"), F.col("value").alias("line"), "reason")


def ingest_text_vectors(spark: SparkSession, paths: dict[str, str], width: int = WIDTH) -> DataFrame:
    """Read a folder per layout into one clean table; malformed lines go to a quarantine table beside it."""
    parts = [read_text_vectors(spark, path, layout, width) for layout, path in paths.items()]
    clean, quarantine = (reduce(DataFrame.unionByName, tables) for tables in zip(*parts, strict=True))
    out = work_path(spark, "text-vectors")
    quarantine.write.parquet(f"{out}/quarantine")
    return write_and_reload(spark, clean, f"{out}/clean")
