"""Labelled observations from text files in four line layouts, validated into one table.

========  ===================  =======================================
comma     ``y,x1 x2``          label, comma, values between spaces
pipe      ``y|x1,x2``          label, bar, values between commas
tab       ``x1<TAB>x2<TAB>y``  values, then the label
libsvm    ``y 1:x1 2:x2``      1-based indices; an absent one means 0.0
========  ===================  =======================================

A line is valid when its label and values are finite numbers and it has the expected number of features.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators.prep import WIDTH
from spindle.session import work_path
from spindle.sources.sinks import write_and_reload

NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def finite_number(text: Column) -> Column:
    """The text as a finite double, or NULL."""
    value = F.when(text.rlike(NUMBER), text.cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def _sparse_values(terms: Column, width: int) -> Column:
    """``index:value`` terms as a dense array; NULL when a term is malformed, repeated or out of range."""
    parsed = F.transform(terms, lambda t: F.struct(
        F.when(t.rlike(r"^\d{1,9}:"), F.substring_index(t, ":", 1).cast("int")).alias("i"),
        finite_number(F.regexp_replace(t, r"^\d+:", "")).alias("v"),
    ))

    def dense(terms: Column) -> Column:
        sound = F.forall(terms, lambda t: F.coalesce(t["i"].between(1, width) & t["v"].isNotNull(), F.lit(False)))
        once = F.size(F.array_distinct(F.transform(terms, lambda t: t["i"]))) == F.size(terms)
        values = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: F.coalesce(
            F.get(F.filter(terms, lambda t: t["i"] == i), F.lit(0))["v"], F.lit(0.0)
        ))
        return F.when(sound & once, values)

    # As the element of an array, the terms are parsed once and not for each value.
    return F.transform(F.array(parsed), dense)[0]


def _fields(layout: str, width: int) -> tuple[Column, Column]:
    """Label text and feature values of a line; a value that is no number is NULL."""
    line = F.col("value")
    if layout in ("comma", "pipe"):
        outer, inner = {"comma": (",", " "), "pipe": (r"\|", ",")}[layout]
        halves = F.split(line, outer, 2)
        return halves[0], F.transform(F.split(F.get(halves, F.lit(1)), inner), finite_number)
    if layout == "tab":
        parts = F.split(line, "\t")
        return F.element_at(parts, -1), F.transform(F.slice(parts, 1, F.size(parts) - 1), finite_number)
    if layout == "libsvm":
        parts = F.split(line, " ")
        return parts[0], _sparse_values(F.slice(parts, 2, F.size(parts)), width)
    raise ValueError(f"unknown layout: {layout}")


def read_text_points(spark: SparkSession, path: str, layout: str, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """Valid observations ``layout, label, features`` of one folder, and its other lines with a reason."""
    label, features = _fields(layout, width)

    def judged(row: Column) -> Column:
        reason = (
            F.when(row["label"].isNull(), "bad label")
            .when(row["features"].isNull() | F.exists(row["features"], lambda x: x.isNull()), "malformed value")
            .when(F.size(row["features"]) != width, "wrong width")
        )
        return F.struct(row["label"].alias("label"), row["features"].alias("features"), row["value"].alias("value"), reason.alias("reason"))

    parsed = F.struct(finite_number(label).alias("label"), features.alias("features"), F.col("value").alias("value"))
    # Filters stay behind a generator, so a line isn't parsed again for each use of its fields.
    rows = spark.read.text(path).select(F.inline(F.transform(F.array(parsed), judged))).withColumn("layout", F.lit(layout))
    return (rows.filter("reason IS NULL").select("layout", "label", "features"),
            rows.filter("reason IS NOT NULL").select("layout", F.col("value").alias("line"), "reason"))


def ingest_text_points(spark: SparkSession, paths: dict[str, str], width: int = WIDTH) -> DataFrame:
    """Read a folder per layout into one clean table; malformed lines go to a quarantine table beside it."""
    parts = [read_text_points(spark, path, layout, width) for layout, path in paths.items()]
    clean, quarantine = (reduce(DataFrame.unionByName, tables) for tables in zip(*parts))
    out = work_path(spark, "text-points")
    quarantine.write.parquet(f"{out}/quarantine")
    return write_and_reload(spark, clean, f"{out}/clean")
