"""A training mix with a target share for each source, drawn by the cube method.

Every document gets an inclusion probability from its source's target.  The cube method moves these
probabilities along directions that leave the source's document and word totals unchanged, until
they are 0 or 1.  At most two documents in a block stay undecided; they meet in the next, smaller
table, and only the last few of a source are rounded.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import WORD, documents, free_name, numbered, small, stored

#: Weights of the sources in code-point order, repeating; and all targets together as a share of all words.
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
#: A document is taken twice at most.
MOST_COPIES = 2
#: Mean number of documents whose probabilities move together.
BLOCK_ROWS = 4096


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """One row per source: ``source``, ``n_docs``, ``source_size`` and its ``target`` in words.

    Sources share the total by weight.  A target stops at ``most`` times the source's size and the
    others share the excess.  ``sizes`` has ``source`` and ``size``; null is a source of its own and
    comes last.
    """
    by_source = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    name = F.col("source").asc_nulls_last()
    place = F.row_number().over(Window.orderBy(name)) - 1
    weighed = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))
    # With the sources in order of size per weight, those that stop at their cap come first.  The level
    # of words per weight rises with each that stops and falls after the last, so its maximum holds.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), name)
    cap = most * F.col("source_size")
    rest = total_share * F.sum("source_size").over(Window.partitionBy()) - F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, 0)) + cap
    levels = weighed.withColumn("level", rest / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "n_docs", "source_size", F.least(cap.cast("double"), level * F.col("weight")).alias("target"))


def _uniform(seed: np.ndarray, turn: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on the seeds and the turn alone (the SplitMix64 mixer)."""
    x = seed.astype(np.uint64) + np.uint64((turn * 0x9E3779B97F4A7C15) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def flight(chance: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their size-weighted sum.

    The undecided documents go in threes.  Two totals leave each three one free direction, the cross
    product of the totals' rows; a step along it, up or down at random, keeps every document's
    expectation and decides at least one.  One or two documents stay undecided at most.
    """
    chance, turn = chance.copy(), 0
    while len(open_ := np.flatnonzero((chance > 0) & (chance < 1))) >= 3:
        turn += 1
        open_ = open_[np.lexsort((seed[open_], -size[open_]))] if turn % 2 else open_[np.argsort(_uniform(seed[open_], turn), kind="stable")]
        three = open_[: len(open_) // 3 * 3].reshape(-1, 3)
        s, p = size[three].astype(float), chance[three]
        way = np.stack([s[:, 2] - s[:, 1], s[:, 0] - s[:, 2], s[:, 1] - s[:, 0]], axis=1)
        way[~way.any(axis=1)] = (1, -1, 0)
        way /= np.abs(way).max(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            up = np.where(way > 0, (1 - p) / way, np.where(way < 0, -p / way, np.inf)).min(axis=1)
            down = np.where(way > 0, p / way, np.where(way < 0, (p - 1) / way, np.inf)).min(axis=1)
        step = np.where(_uniform(seed[three[:, 0]], turn) * (up + down) < down, up, -down)
        moved = p + step[:, None] * way
        moved[moved < 1e-9] = 0
        moved[moved > 1 - 1e-9] = 1
        chance[three] = moved
    return chance


def landing(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last documents so that the words come nearest to what is expected.

    First the undecided ones are rounded.  Where long documents leave a gap, up to three decided ones
    are exchanged if that closes it further; only a small source needs this.
    """
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    choices = np.array(list(product((0, 1), repeat=len(open_))))
    gaps = chance[open_] @ size[open_] - choices @ size[open_].astype(float)
    best = np.abs(gaps).argmin()
    chance = chance.copy()
    chance[open_], gap = choices[best], gaps[best]
    for _ in range(3):
        change = np.where(chance == 1, -size, size)
        i = np.abs(gap - change).argmin()
        if abs(gap - change[i]) >= abs(gap):
            break
        chance[i], gap = 1 - chance[i], gap - change[i]
    return chance


def _mover(chance: str, size: str, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The flight of one block; in the last round also the landing."""

    def move(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([size, "_seed"], ignore_index=True)
        new = flight(rows[chance].to_numpy(float), rows[size].to_numpy(), rows["_seed"].to_numpy())
        rows[chance] = landing(new, rows[size].to_numpy()) if last else new
        return rows

    return move


def cube_sample(df: DataFrame, chance: str, size: str, group: str, seed: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``chosen`` (0 or 1) with the given inclusion probabilities, balanced in each group.

    Per group, the chosen rows' number and total size differ from the expected ones by the landing
    of its last rows only.  Groups are cut into blocks by the seed, so a group of any size spreads
    over tasks; the same rows give the same sample.  ``df`` has ``n_docs``, its group's row count.
    """
    schema = df.schema.add("_seed", "long").add("_block", "long").simpleString()[7:-1]
    open_ = df.withColumn("_seed", seed)
    decided: list[DataFrame] = []
    blocks = F.ceil(F.col("n_docs") / block_rows)
    while True:
        keyed = open_.withColumn("_block", F.pmod(F.col("_seed"), blocks))
        last = keyed.agg(F.max(blocks)).first()[0] in (None, 1)
        moved = stored(keyed.groupBy(group, "_block").applyInPandas(_mover(chance, size, last), schema), "mixing")
        is_open = (F.col(chance) > 0) & (F.col(chance) < 1)
        decided.append(moved.filter(~is_open))
        if last:
            break
        # Two undecided rows a block at most: the next table is smaller by a factor of thousands.
        open_ = moved.filter(is_open).drop("_block")
        blocks = F.ceil(blocks * 2 / block_rows)
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out.withColumn("chosen", F.col(chance).cast("int")).drop("_seed", "_block", chance)


def mix(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document: ``copies``, with ``size``, ``source_size`` and ``target``.

    A document of a source whose target is r times its size is taken floor(r) times, and once more if
    the cube method chooses it.  Null texts and texts without words have size 0 and still take part.
    The rows carry the ``row_key`` and ``row_nth`` of :func:`numbered`.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = numbered(docs.select("doc_id", "source", "text", size.alias("size")), ["doc_id", "source", "text"])
    sized = stored(sized.drop("text"), "sizes")
    targets = stored(source_targets(sized), "targets").withColumnRenamed("source", "target_source")
    joined = sized.join(small(targets), F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = cube_sample(
        joined.withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.floor(ratio)),
        "chance", "size", "source", F.xxhash64("row_key", "row_nth"),
    )
    return drawn.withColumn("copies", (F.col("whole") + F.col("chosen")).cast("int")).drop("whole", "chosen", "n_docs")


def mixed(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: one row per copy, in the columns of ``docs``.

    Rows that agree in id, source and text share their copies as evenly as possible.
    """
    key, nth = free_name(docs, "row_key"), free_name(docs, "row_nth")
    taken = mix(docs).groupBy(F.col("row_key").alias(key)).agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
    rows = numbered(docs, ["doc_id", "source", "text"], key, nth).join(taken.filter("_copies > 0"), key)
    share = F.expr(f"(_copies * {nth}) div _rows - (_copies * ({nth} - 1)) div _rows")
    return rows.withColumn("_copies", F.explode(F.array_repeat(F.lit(0), share.cast("int")))).select(*docs.columns)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", taken)
