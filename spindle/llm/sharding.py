"""Shards cut from a Hilbert curve over several metadata columns.

Rows that are close in all chosen columns come to lie in the same files, so a reader that filters
on any of these columns can skip most files by their minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import documents, free_name, let, stored, with_position

#: Columns that readers filter on, and bits of each one's grid.
DIMENSIONS = ("source", "lang", "n_chars")
GRID_BITS = 4


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a grid cell with ``bits`` bits in each dimension.

    This is Skilling's transform: undo the rotations from the highest bit down, Gray-code the
    axes, then interleave their bits.
    """
    n = len(cells)
    steps = F.array(*[
        F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(n)
    ]) if bits > 1 else F.lit([]).cast("array<struct<bit:int,axis:int>>")

    def unrotate(axes: Column, step: Column) -> Column:
        bit, axis = step["bit"], step["axis"]
        own = F.element_at(axes, axis + 1)
        is_set = own.bitwiseAND(bit) != 0
        swap = F.when(is_set, bit - 1).otherwise(axes[0].bitwiseXOR(own).bitwiseAND(bit - 1))
        return F.transform(
            axes,
            lambda v, j: F.when((j == 0) | ((j == axis) & ~is_set), v.bitwiseXOR(swap)).otherwise(v),
        )

    def interleave(axes: Column) -> Column:
        gray = [axes[0]]
        for i in range(1, n):
            gray.append(gray[-1].bitwiseXOR(axes[i]))
        flip = F.lit(0)
        for b in range(1, bits):
            flip = flip.bitwiseXOR(F.when(gray[-1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0))
        turned = F.array(*[g.bitwiseXOR(flip) for g in gray])
        return let(turned, lambda t: sum(
            (F.shiftleft(F.shiftright(t[i], b).bitwiseAND(1).cast("long"), b * n + n - 1 - i) for b in range(bits) for i in range(n)),
            F.lit(0).cast("long"),
        ))

    return let(F.aggregate(steps, F.array(*[c.cast("int") for c in cells]), unrotate), interleave)


def string_quantiles(df: DataFrame, name: str, shares: list[float]) -> list[str]:
    """For each share, the first value at which so many of the rows with a value lie at or before it.

    Rows are counted by value first, so a hot value is one row.  The running count goes range by range,
    and only one total per range reaches the driver.
    """
    counts = df.select(F.col(name).alias("value")).filter("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    ranges = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "values")
    before, total = {}, 0
    for part, n in sorted(ranges.groupBy("part").agg(F.sum("n")).collect()):
        before[part], total = total, total + n
    if not total:
        return []
    start = F.element_at(F.lit([before.get(i, 0) for i in range(max(before) + 1)]).cast("array<bigint>"), F.col("part") + 1)
    running = ranges.select("value", (start + F.sum("n").over(Window.partitionBy("part").orderBy("value"))).alias("upto"))
    return list(running.agg(*[F.min(F.when(F.col("upto") >= share * total, F.col("value"))) for share in shares]).first())


def grid_cells(df: DataFrame, dimensions: tuple[str, ...], bits: int) -> list[Column]:
    """Quantise each column at its quantiles, those of numbers being approximate; nulls share the lowest cell."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    kinds = dict(df.dtypes)
    numbers = [d for d in dimensions if kinds[d] != "string"]
    found = df.agg(*[F.percentile_approx(F.col(d).cast("double"), shares, 1000) for d in numbers]).first() if numbers else []
    cuts = dict(zip(numbers, found, strict=True)) | {d: string_quantiles(df, d, shares) for d in dimensions if d not in numbers}
    return [
        sum((F.coalesce(F.col(d) > F.lit(cut), F.lit(False)).cast("int") for cut in sorted(set(cuts.get(d) or []))), F.lit(0)) for d in dimensions
    ]


def hilbert_shards(
    df: DataFrame, shards: int, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = GRID_BITS, ties: tuple[Column | str, ...] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``: runs of the Hilbert order whose row counts differ by one at most.

    ``slot`` counts from 0 without gaps in each shard.  Rows of one cell are ordered by ``ties``,
    so a cell with most of the rows still spreads over tasks and shards.  Equal rows are
    interchangeable; an empty table stays empty.  Existing columns of these names are replaced.
    """
    df = df.drop("shard", "slot")
    curve, place = free_name(df, "curve"), free_name(df, "place")
    placed = df.withColumn(curve, hilbert_index(grid_cells(df, dimensions, bits), bits))
    ordered, total = with_position(placed, [F.col(curve), *[F.col(c) if isinstance(c, str) else c for c in ties]], place)
    shard = f"(`{place}` * {shards}) div {max(total, 1)}"
    first = f"(({shard}) * {total} + {shards - 1}) div {shards}"
    return ordered.select(
        "*", F.expr(shard).cast("int").alias("shard"), F.expr(f"`{place}` - {first}").alias("slot")
    ).drop(curve, place)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder, in curve order, so that file statistics stay narrow."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and the checksum of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents(spark, data_dir).select(
        "doc_id", *DIMENSIONS, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return hilbert_shards(rows, shards, ties=("text_crc32", "doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
