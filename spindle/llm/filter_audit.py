"""What each of several filters removes, in whatever order they run.

Every document is reduced to the set of filters that it fails.  Per part of the corpus these sets are
counted in a tensor with one axis of two (pass, fail) per filter.  Any question about an order of the
filters is then a contraction of that small tensor: each axis is read as pass, as fail or as a whole.

Null texts count as empty.  A null source is the part ``''``, and so is an empty one.  A null id counts
as larger than all others.  Documents without labels are neither good nor toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import documents, let, words
from spindle.session import table_path

#: One letter per filter, in the order of the tensor's axes; the last one, exact copies, looks at the whole table.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = r"[#$%&*|]"

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
_LAST_ID = (1 << 63) - 1
_COUNTS = ("n", "good", "toxic")
#: Tensors are contracted for so many parts at once.
_PARTS = 256

SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """A number with one bit per filter that the text fails by itself: A is 1, B 2, C 4 and D 8."""
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    checks = let(words(text), lambda w: F.array(
        F.size(w) < MIN_WORDS,
        100 * F.size(F.array_distinct(w)) < MIN_DISTINCT_PERCENT * F.size(w),
        100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    ))
    return let(checks, lambda c: sum((c[i].cast("int") * (1 << i) for i in range(1, 4)), c[0].cast("int")))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``fails`` and the counts ``n``, ``good`` and ``toxic`` of its documents that fail just these filters.

    Copies are counted per text and part before any are compared, so a text that a third of all
    documents share is a few rows by then.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.md5(text.cast("binary")).alias("digest"),
        text_failures(text).alias("fails"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    by_id = own.join(marks, "id", "left").groupBy("id", "digest", "part", "fails").agg(
        F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS[1:])
    )
    by_part = by_id.groupBy("digest", "part", "fails").agg(
        F.min("id").alias("id"), F.min_by(F.struct(*_COUNTS), "id").alias("first"), *(F.sum(c).alias(c) for c in _COUNTS)
    )
    original = F.col("id") == F.min("id").over(Window.partitionBy("digest"))
    kept = [F.when(original, F.col("first")[c]).otherwise(0).alias(c) for c in _COUNTS]
    cells = by_part.select("part", "fails", F.struct(*kept).alias("kept"), F.struct(*_COUNTS).alias("whole")).select("part", F.explode(F.array(
        F.struct("fails", *(F.col("kept")[c].alias(c) for c in _COUNTS)),
        F.struct((F.col("fails") + 16).alias("fails"), *((F.col("whole")[c] - F.col("kept")[c]).alias(c) for c in _COUNTS)),
    )).alias("cell")).select("part", "cell.*")
    return cells.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in _COUNTS))


def contract(tensors: np.ndarray, readings: list[list[tuple[int, int]]]) -> np.ndarray:
    """Sums of each tensor under each reading, which has PASS, FAIL or ALL for every filter's axis."""
    a, b, c, d, e = np.array(readings, np.int64).transpose(1, 0, 2)
    return np.einsum("pmabcde,sa,sb,sc,sd,se->pms", tensors, a, b, c, d, e, optimize=True)


def audit_tensors(tensors: np.ndarray) -> dict[str, np.ndarray]:
    """All counts of every order and step, each as an array of part, order and step.

    ``tensors`` has the axes part, count (all, good, toxic) and one per filter.
    """
    orders = list(permutations(range(len(FILTERS))))
    steps = [(order[:i], order[i]) for order in orders for i in range(len(FILTERS))]

    def read(rule) -> np.ndarray:
        found = contract(tensors, [[rule(axis, before, now) for axis in range(len(FILTERS))] for before, now in steps])
        return found.reshape(*found.shape[:2], len(orders), len(FILTERS))

    kept = read(lambda axis, before, now: PASS if axis in before or axis == now else ALL)
    removed = read(lambda axis, before, now: FAIL if axis == now else PASS if axis in before else ALL)
    failing = read(lambda axis, before, now: FAIL if axis == now else ALL)
    alone = read(lambda axis, before, now: FAIL if axis == now else PASS)
    which = np.array(orders)
    totals = np.stack([(removed[:, 0] * (which == axis)).sum(axis=(1, 2)) for axis in range(len(FILTERS))], axis=1)
    return {
        "kept": kept[:, 0], "removed": removed[:, 0], "redundant": failing[:, 0] - removed[:, 0], "unique_fails": alone[:, 0],
        "good_lost": removed[:, 1], "toxic_lost": removed[:, 2], "shapley": totals[:, which],
    }


def _audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["".join(order) for order in permutations(FILTERS)]
    for batch in batches:
        for at in range(0, len(batch), _PARTS):
            rows = batch.iloc[at : at + _PARTS]
            flat = np.zeros((len(rows), len(_COUNTS), 1 << len(FILTERS)), np.int64)
            for i, cells in enumerate(rows["cells"]):
                for cell in cells:
                    flat[i, :, cell["fails"]] = [cell[c] for c in _COUNTS]
            # The lowest bit is the last axis of the reshaped tensor, so the axes are turned round.
            tensors = flat.reshape(len(rows), len(_COUNTS), *(2,) * len(FILTERS)).transpose(0, 1, 6, 5, 4, 3, 2)
            found = audit_tensors(tensors)
            per_part = len(names) * len(FILTERS)
            yield pd.DataFrame({
                "part": np.repeat(rows["part"].to_numpy(), per_part),
                "filter_order": np.tile(np.repeat(names, len(FILTERS)), len(rows)),
                "step": np.tile(np.arange(1, len(FILTERS) + 1), len(rows) * len(names)),
                **{name: values.reshape(-1) for name, values in found.items()},
            })


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter keeps, removes and removes needlessly, per part, order of the filters and step.

    ``shapley`` is what the filter removes, summed over all orders.  An empty table has no parts.
    """
    counts = failure_counts(docs, labels)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", *_COUNTS)).alias("cells"))
    return parts.mapInPandas(_audited, SCHEMA)


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over the ``documents`` table, with sources as parts."""
    return audit_filters(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
