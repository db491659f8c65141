"""Line-oriented text sources: plain lines, delimited vectors, labelled records, LibSVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """One row per line (or per file with ``whole_file``) of a file or folder, with its path."""
    df = spark.read.text(path, wholetext=whole_file)
    return df.select(F.input_file_name().alias("path"), F.col("value"))


def _numbers(col, sep: str):
    parts = F.split(F.trim(col), sep)
    parts = F.filter(parts, lambda s: s != "")
    return F.transform(parts, lambda s: s.cast("double"))


def read_vectors(spark: SparkSession, path: str, sep: str = r"[ \t]+") -> DataFrame:
    """Whitespace-delimited numbers per line into ``id long, features array<double>``."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    return lines.select(
        F.monotonically_increasing_id().alias("id"), _numbers(F.col("value"), sep).alias("features")
    )


def read_label_first(
    spark: SparkSession, path: str, label_sep: str = ",", feature_sep: str = " "
) -> DataFrame:
    """Records like ``y,x1 x2`` or ``y|x1,x2`` into ``label double, features array<double>``."""
    import re

    lines = spark.read.text(path).filter(F.trim("value") != "")
    head = F.split(F.col("value"), re.escape(label_sep), 2)
    return lines.select(
        head[0].cast("double").alias("label"),
        _numbers(head[1], re.escape(feature_sep)).alias("features"),
    )


def read_label_last(
    spark: SparkSession, path: str, sep: str = r"[ \t,]+", label_type: str = "string"
) -> DataFrame:
    """Records with features followed by a label into ``features, label``."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parts = F.filter(F.split(F.trim("value"), sep), lambda s: s != "")
    return lines.select(
        F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda s: s.cast("double")).alias(
            "features"
        ),
        F.element_at(parts, -1).cast(label_type).alias("label"),
    )


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LibSVM ``label index:value ...`` lines into ``label double, features vector``."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)
