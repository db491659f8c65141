"""Writers: Parquet tables, ordered text lines and LibSVM text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing only a folder this job created."""
    df.write.mode("errorifexists").parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back; the reread cuts the lineage for later stages."""
    write_table(df, path)
    return spark.read.parquet(path)


def write_lines(df: DataFrame, line: Column, path: str, order_by: list | None = None) -> None:
    """Write one text line per row; with ``order_by`` the part files follow that order."""
    out = df.select(line.alias("value"), *(order_by or []))
    if order_by:
        out = out.orderBy(*order_by)
    out.select("value").write.mode("errorifexists").text(path)


def tuple_line(*cols) -> Column:
    """``(a,b)`` style text, as pair RDDs print."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))
