"""Shared pieces of the corpus operators: tables, word rules, stored stages, global order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.session import table_path, work_path
from spindle.sources.sinks import write_and_reload

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A side of a join is broadcast only after a count shows that it has at most so many rows.
BROADCAST_ROWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then read files that outlive any executor instead of computing the plan again.
    """
    return write_and_reload(df.sparkSession, df, work_path(df.sparkSession, name))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def words(text: Column, pattern: str = WORD) -> Column:
    """All words of a text in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet, whatever the letters' case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows are few; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def fold(doc_id: Column) -> Column:
    """CRC-32 of the id's decimal text modulo 5; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def with_position(df: DataFrame, order: list[Column], name: str) -> tuple[DataFrame, int]:
    """Store the table in a total order and add each row's position from 0; also return the row count.

    Rows are sorted by range partitioning, so no task holds more than its range.  Only one count
    per partition reaches the driver.
    """
    part, local = free_name(df, "part"), free_name(df, "local")
    ordered = stored(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(part, F.spark_partition_id())
        .withColumn(local, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)),
        "ordered",
    )
    before, total = [], 0
    counts = dict(ordered.groupBy(part).count().collect())
    for i in range(max(counts, default=-1) + 1):
        before.append(total)
        total += counts.get(i, 0)
    start = F.element_at(F.lit(before or [0]).cast("array<bigint>"), F.col(part) + 1)
    return ordered.withColumn(name, start + F.col(local)).drop(part, local), total


def numbered(df: DataFrame, columns: list[str], key: str = "row_key", nth: str = "row_nth") -> DataFrame:
    """Identify each row by a hash of the given columns and its number among the rows with that hash.

    Two tables made from the same documents can then be joined row by row, although ids repeat or
    are null.  Rows that agree in all these columns are interchangeable.
    """
    hashed = df.withColumn(key, F.xxhash64(*columns))
    return hashed.withColumn(nth, F.row_number().over(Window.partitionBy(key).orderBy(F.col("doc_id"))))
