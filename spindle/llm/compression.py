"""Text quality by compression: which dictionary makes a text smaller, the good one or the bad one?

Two zstandard dictionaries are built from labelled good and bad texts.  A text is compressed with
both, piece by piece, and the difference of the sizes relative to the text's length becomes a
probability by a logistic curve fitted on labelled texts kept out of the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, small
from spindle.llm.language import is_held_out, training_rows
from spindle.session import table_path

#: The fit takes about so many labelled texts of each class, chosen by a hash.
TEXTS_PER_CLASS = 1500
DICTIONARY_BYTES = 64 * 1024
#: Texts are compressed in pieces of so many bytes, so that a long text meets the dictionary throughout.
PIECE_BYTES = 2048
LEVEL = 3
#: A text counts as good from this probability on.
THRESHOLD = 0.3


@dataclass
class CompressionModel:
    """Dictionaries of both classes, and the logistic curve's slope and intercept."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        return [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=_prepared(data), **options) for data in (self.good, self.bad)
        ]

    def score(self, difference: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * difference + self.intercept, -30, 30))))


def _prepared(data: bytes) -> zstandard.ZstdCompressionDict:
    found = zstandard.ZstdCompressionDict(data)
    found.precompute_compress(level=LEVEL)
    return found


def size_difference(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Size with the bad dictionary less size with the good one, per byte of the text; 0 for no text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return 0.0
    good, bad = compressors
    pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces) / len(data)


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary trained on the texts' pieces; where they are too few to train on, the texts themselves."""
    pieces = [d[i : i + PIECE_BYTES] for t in texts for d in [t.encode("utf-8", "surrogatepass")] for i in range(0, len(d), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression, by Newton steps with a slight ridge."""
    scale = max(float(x.std()), 1e-9)
    design = np.column_stack([x / scale, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = design.T @ (design * (weight * (p * (1 - p) + 1e-9))[:, None]) + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(curve, design.T @ (weight * (y - p)) - 1e-3 * beta)
    return float(beta[0] / scale), float(beta[1])


def fit_compression_model(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> CompressionModel | None:
    """Fit to the ``text`` of labelled documents of either ``quality`` (0 or 1); None without both classes.

    The ids are sampled before any text is read.  Four fifths of the sample make the dictionaries and
    the rest the curve, weighted to the classes' true shares.
    """
    labels = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sizes = dict(labels.groupBy("quality").count().collect())
    if len(sizes) < 2:
        return None
    share = F.when(F.col("quality") == 1, texts_per_class / sizes[1]).otherwise(texts_per_class / sizes[0])
    pick = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = labels.withColumn("pick", pick).filter(F.col("pick") < share)
    rows = docs.filter(F.length("text") > 0).select("doc_id", "text").join(small(sample), "doc_id").toPandas()
    rows = rows.sort_values(["pick", "text"], ignore_index=True)
    parts = {k: rows["text"][rows["quality"] == k].tolist() for k in (0, 1)}
    if not parts[0] or not parts[1]:
        return None
    kept_out = {k: t[::5] if len(t) >= 5 else t for k, t in parts.items()}
    learned = {k: [x for i, x in enumerate(t) if i % 5] if len(t) >= 5 else t for k, t in parts.items()}
    model = CompressionModel(build_dictionary(learned[1]), build_dictionary(learned[0]))
    compressors = model.compressors()
    x = np.array([size_difference(t, compressors) for k in (0, 1) for t in kept_out[k]])
    y = np.repeat([0.0, 1.0], [len(kept_out[0]), len(kept_out[1])])
    weight = np.where(y == 1, sizes[1] / len(kept_out[1]), sizes[0] / len(kept_out[0]))
    model.slope, model.intercept = fit_logistic(x, y, weight * len(y) / weight.sum())
    return model


def add_quality(docs: DataFrame, model: CompressionModel | None, name: str = "score") -> DataFrame:
    """Add the probability that a text is good.

    A null or empty text gets the curve's value for no difference; without a model all get 0.5.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = held.value
        compressors = own.compressors() if own else []
        for batch in texts:
            yield pd.Series([own.score(size_difference(t, compressors)) if own else 0.5 for t in batch], dtype="float64")

    return docs.withColumn(name, score("text"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that aren't held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = training_rows(spark.read.parquet(table_path(data_dir, "labels"))).select("doc_id", "quality")
    model = fit_compression_model(docs, labels)
    scored = add_quality(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
