"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed 1- to 3-character sequences.  The weights are learned with
follow-the-regularised-leader and an elastic net, so most n-grams end at exactly zero, and the
probabilities are calibrated with one temperature on texts kept out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, fold, free_name

#: N-grams are hashed to so many buckets.
BUCKETS = 1 << 14
#: The fit takes about so many labelled texts of each language, chosen by a hash; IDF counts all of them.
TEXTS_PER_LANGUAGE = 1000
#: Learning rate and elastic net of the fit.
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 0.02, 0.001, 4
#: The pipeline keeps texts whose most likely language has at least this probability.
LEAST_SCORE = 0.3
UNDETERMINED = "und"

_PART = 1 << 20


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's 1- to 3-character sequences by bucket; None if it has no letter.

    Case doesn't count, and each run of characters that aren't letters counts as one space.
    """
    if not text or not any(map(str.isalpha, text)):
        return None
    counts = np.zeros(BUCKETS, np.int64)
    text = text.lower()
    for at in range(0, len(text), _PART):  # bounded memory; two characters more join the parts
        codes = np.frombuffer(text[max(0, at - 2) : at + _PART].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        letter = (codes >= 0xC0) | ((codes >= 97) & (codes <= 122))
        codes = np.where(letter, codes, 32)
        codes = codes[letter | np.concatenate([[True], letter[:-1]])]
        hashed = codes
        for n in range(3):
            if n:
                hashed = hashed[:-1] * np.uint64(0x100000001B3) + codes[n:]
            mixed = hashed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 14)
            counts += np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Weights by bucket and language, with the bias in the last row."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[buckets]
        return values / max(np.sqrt(values @ values), 1e-12)

    def probabilities(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax((self.features(buckets, counts) @ self.weights[buckets] + self.weights[-1]) / self.temperature)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max())
    return e / e.sum()


def fit_ftrl(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """Fit the weights to (buckets, values, language) rows, one row a step, in place."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            buckets, values, language = rows[i]
            buckets, values = np.append(buckets, BUCKETS), np.append(values, 1.0)
            own_z, own_n = z[buckets], n[buckets]
            shrunk = np.sign(own_z) * np.maximum(np.abs(own_z) - L1, 0)
            weights = -shrunk / ((BETA + np.sqrt(own_n)) / ALPHA + L2)
            model.weights[buckets] = weights
            error = _softmax(values @ weights)
            error[language] -= 1
            gradient = values[:, None] * error
            grown = own_n + gradient**2
            z[buckets] = own_z + gradient - (np.sqrt(grown) - np.sqrt(own_n)) / ALPHA * weights
            n[buckets] = grown
    model.weights[:] = -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)


def fit_temperature(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """Choose the temperature with the least log loss on rows that the fit hasn't seen."""
    scores = [(values @ model.weights[buckets] + model.weights[-1], language) for buckets, values, language in rows]
    losses = {t: -sum(np.log(_softmax(z / t)[k] + 1e-12) for z, k in scores) for t in np.geomspace(0.05, 5, 41)} if scores else {1.0: 0}
    model.temperature = float(min(losses, key=losses.get))


def _document_frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of texts that have each bucket, once for the whole partition; bucket -1 counts the texts."""
    found, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            counts = ngram_counts(text)
            if counts is not None:
                found += counts > 0
                texts += 1
    if texts:
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "texts": np.append(texts, found)})


def _sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = [ngram_counts(t) for t in batch["text"]]
        has = [c is not None for c in counts]
        held = [np.flatnonzero(c).astype(np.int32) for c in counts if c is not None]
        sizes = [c[b].astype(np.int32) for c, b in zip((c for c in counts if c is not None), held, strict=True)]
        if held:
            yield pd.DataFrame({"lang": batch["lang"][has].to_numpy(), "pick": batch["pick"][has].to_numpy(), "buckets": held, "counts": sizes})


def fit_language_model(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit to the ``text`` and ``lang`` of labelled rows, sampled by ``doc_id`` and text; None if no row has both.

    Document frequencies come from all rows.  The regression takes a sample of bounded size.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return None
    found = labelled.select("text").mapInPandas(_document_frequency, "bucket int, texts bigint").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    table = dict(found.collect())  # one row per bucket
    idf = np.array([np.log((1 + table.get(-1, 0)) / (1 + table.get(b, 0))) + 1 for b in range(BUCKETS)])
    share = F.element_at(F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, min(1.0, texts_per_language / v))]), F.col("lang"))
    pick = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.withColumn("pick", pick).filter(F.col("pick") < share).mapInPandas(_sparse, "lang string, pick double, buckets array<int>, counts array<int>")
    rows = sample.toPandas().sort_values(["pick", "lang"], ignore_index=True)
    if rows.empty:
        return None
    languages = sorted(set(rows["lang"]))
    model = LanguageModel(languages, idf, np.zeros((BUCKETS + 1, len(languages))))
    data = [(b, model.features(b, c), languages.index(k)) for k, b, c in zip(rows["lang"], rows["buckets"], rows["counts"], strict=True)]
    fit_ftrl(model, [r for i, r in enumerate(data) if i % 5])
    fit_temperature(model, data[::5])
    return model


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language.

    A null text, a text without letters and any text without a model give ``und`` and 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = held.value
        for batch in texts:
            out = []
            for text in batch:
                counts = ngram_counts(text) if own else None
                if counts is None:
                    out.append((UNDETERMINED, 0.0))
                    continue
                buckets = np.flatnonzero(counts)
                chances = own.probabilities(buckets, counts[buckets])
                out.append((own.languages[int(chances.argmax())], float(chances.max())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    found = free_name(docs, "found")
    return docs.drop("lang_pred", "score").withColumn(found, predict("text")).select("*", f"{found}.*").drop(found)


def is_held_out(doc_id: Column) -> Column:
    """Whether an id falls into the fifth that models never learn from; false for a null id."""
    return F.coalesce(fold(doc_id) == 0, F.lit(False))


def training_rows(docs: DataFrame) -> DataFrame:
    """The rows that models learn from; the fifth with fold 0 is held out, and rows without an id aren't used."""
    return docs.filter(fold(F.col("doc_id")) != 0)


def keep_identified(docs: DataFrame) -> DataFrame:
    """Drop the documents whose language can't be told: no letters, or no language likely enough."""
    found = identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), fit_language_model(training_rows(docs)))
    return found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select("row.*")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), fit_language_model(training_rows(docs)))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
