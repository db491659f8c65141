"""Explicit schemas for the delivered tables and a schema-checked Parquet reader.

Reading with a declared schema keeps a job from silently accepting a renamed or
retyped column, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spindle.session import table_path

# movie_ratings: one delivered rating per row, in arrival order.
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# movie_catalog: movie list; score is published text and unused.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("score", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

# baskets: one transaction per line of whitespace-separated item codes.
BASKETS_SCHEMA = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("items_line", T.StringType()),
    ]
)

# mail_messages: mail files filed in a ham and a spam folder.
MAIL_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# labeled_points: numeric observations with a binary label, a class and a target.
POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "movie_ratings": RATINGS_SCHEMA,
    "movie_catalog": CATALOG_SCHEMA,
    "baskets": BASKETS_SCHEMA,
    "mail_messages": MAIL_SCHEMA,
    "labeled_points": POINTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
