"""Toxic texts, found by a weighted grammar over clauses instead of a list of bad words.

Each word is an insult, a threat, a target, a negation, a word that reports speech, or none of these.
Three small transducers read a clause one after another: one takes back what is negated, one joins
threats with their targets, and one lowers what is only reported.  Composed, they are one machine that
reads every clause once.  What its clauses add up to becomes a probability by a logistic curve.

Insults are written down below or learned: labelled texts show which beginnings of words, in any
language, are found in toxic texts rather than others.  Null and empty texts have no clause, and get
the curve's lowest probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, fold, small
from spindle.llm.compression import fit_logistic
from spindle.llm.language import is_held_out, training_rows
from spindle.session import table_path

#: The fit takes about so many labelled texts of each class, chosen by a hash.
TEXTS_PER_CLASS = 4000
#: A text counts as toxic from this probability on.
THRESHOLD = 0.5

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words of each kind in English, German, French and Spanish.
WORDS = {
    INSULT: """
        idiot moron stupid pathetic worthless disgusting trash scum loser clown dumb fool imbecile garbage filth vermin
        trottel dumm abschaum versager widerlich erbärmlich wertlos
        crétin stupide ordure minable dégoûtant imbécile
        estúpido basura inútil asqueroso patético imbécil""",
    THREAT: """
        kill hurt destroy shoot stab strangle
        töten umbringen vernichten erschießen
        tuer détruire frapper étrangler
        matar destruir golpear estrangular""",
    TARGET: """
        you your they them their he she him her people women men everyone
        du dich dir ihr euch sie leute frauen männer
        tu toi vous ils elles gens femmes hommes
        tú ti usted ustedes ellos ellas gente mujeres hombres""",
    NEGATION: "not no never isn't aren't wasn't don't won't nicht kein keine nie pas jamais nunca ni",
    REPORT: "said says called calls wrote told reported quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
#: Evidence of a written-down insult and of a threat with its target; learned insults have their own.
INSULT_STRENGTH, THREAT_STRENGTH = 2.0, 3.0
DENIED, REPORTED, AIMED = 0.2, 0.4, 1.5
#: A negation reaches so many words on.
REACH = 3

#: A word, or the end of a clause.
_TOKEN = re.compile(r"[^\W_]+(?:['’][^\W_]+)*|[.!?;:\n]")
_ENDS = frozenset(".!?;:\n")
_SHORTEST, _LONGEST = 3, 12
_END = "\0"
#: Added to the counts of both classes, so that few texts tell little.
_PRIOR = 4.0
#: A learned insult has at least this logarithm of odds, and is in at least so many toxic texts of the
#: sample and this share of them.
LEAST_STRENGTH, LEAST_TEXTS, LEAST_SHARE = 2.5, 5, 0.01


@dataclass
class Transducer:
    """``arcs`` lead from (state, symbol) to (state, symbol, factor); other symbols pass unchanged.

    ``final`` has the factor of the whole clause where it isn't 1.  State 0 is the first.
    """

    arcs: dict[tuple[int, int], tuple[int, int, float]]
    final: dict[int, float] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that gives what ``second`` makes of the output of ``first``."""
    numbers, arcs, final, todo = {(0, 0): 0}, {}, {}, [(0, 0)]
    for pair in todo:
        final[numbers[pair]] = first.final.get(pair[0], 1.0) * second.final.get(pair[1], 1.0)
        for symbol in range(len(WORDS) + 1):
            a, middle, x = first.step(pair[0], symbol)
            b, out, y = second.step(pair[1], middle)
            if (a, b) not in numbers:
                numbers[a, b] = len(numbers)
                todo.append((a, b))
            arcs[numbers[pair], symbol] = (numbers[a, b], out, x * y)
    return Transducer(arcs, final)


def grammar() -> Transducer:
    """Negation, then targets, then reported speech."""
    negation = {(state, NEGATION): (REACH, OTHER, 1.0) for state in range(REACH + 1)}
    for left in range(1, REACH + 1):
        negation |= {(left, symbol): (left - 1, symbol, 1.0) for symbol in (OTHER, TARGET, REPORT)}
        negation |= {(left, INSULT): (0, INSULT, DENIED), (left, THREAT): (0, OTHER, 1.0)}
    free, waiting, aimed = range(3)
    targets = {
        (free, TARGET): (aimed, OTHER, 1.0), (aimed, TARGET): (aimed, OTHER, 1.0),
        (free, THREAT): (waiting, OTHER, 1.0), (waiting, THREAT): (waiting, OTHER, 1.0), (waiting, TARGET): (aimed, THREAT, 1.0),
    }
    reports = {(0, REPORT): (1, OTHER, 1.0), (1, INSULT): (1, INSULT, REPORTED), (1, THREAT): (1, THREAT, REPORTED)}
    return compose(compose(Transducer(negation), Transducer(targets, {aimed: AIMED})), Transducer(reports))


class Lexicon(dict):
    """Kind and strength of each word, looked up once and then remembered.

    ``stems`` has strengths by the beginning of a word; a whole word ends with a null character.
    """

    LIMIT = 1 << 19

    def __init__(self, stems: dict[str, float]) -> None:
        super().__init__()
        self.stems = stems
        self.known = {w: (kind, INSULT_STRENGTH if kind == INSULT else 0.0) for kind, words in WORDS.items() for w in words.split()}

    def __missing__(self, word: str) -> tuple[int, float]:
        found = self.known.get(word, (OTHER, 0.0))
        if found[0] in (OTHER, INSULT):
            whole = word[:_LONGEST] + _END if len(word) <= _LONGEST else word[:_LONGEST]
            learned = next((self.stems[whole[:n]] for n in range(len(whole), _SHORTEST - 1, -1) if whole[:n] in self.stems), 0.0)
            if learned >= LEAST_STRENGTH:
                found = (INSULT, max(found[1], learned))
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = found
        return found


def clause_scores(text: str | None, lexicon: Lexicon, machine: Transducer) -> list[float]:
    """The evidence of each clause that has any."""
    tokens = _TOKEN.findall((text or "").lower())
    marked = [i for i, token in enumerate(tokens) if token not in _ENDS and lexicon[token][0]]
    if not any(lexicon[tokens[i]][0] in (INSULT, THREAT) for i in marked):
        return []
    scores, state, total, last = [], 0, 0.0, -1
    for i in marked:
        between = tokens[last + 1 : i]
        if not _ENDS.isdisjoint(between):
            scores.append(total * machine.final[state])
            state, total = 0, 0.0
        # No transducer counts further than a negation reaches.
        for _ in range(min(len(between), REACH) if state else 0):
            state = machine.step(state, OTHER)[0]
        kind, strength = lexicon[tokens[i]]
        state, out, factor = machine.step(state, kind)
        total += factor * (strength if out == INSULT else THREAT_STRENGTH if out == THREAT else 0.0)
        last = i
    scores.append(total * machine.final[state])
    return [s for s in scores if s]


def evidence(text: str | None, lexicon: Lexicon, machine: Transducer) -> float:
    """One number for a text: the logarithm of what its clauses add up to."""
    return float(np.log1p(sum(clause_scores(text, lexicon, machine))))


def word_beginnings(text: str | None) -> set[str]:
    """All beginnings of the text's words, each once; a whole word also counts with its end."""
    words = {w for w in _TOKEN.findall((text or "").lower()) if w not in _ENDS}
    return {(w + _END)[:n] for w in words for n in range(_SHORTEST, min(len(w) + 1, _LONGEST + 1) + 1)}


def learn_stems(texts: DataFrame) -> dict[str, float]:
    """Logarithms of the odds that a text with such a word is toxic, by the beginning of the word.

    ``texts`` has ``text`` and ``toxic`` (0 or 1).  The odds are those of classes of equal size.  The
    beginnings that make a word toxic are kept, with the longer ones that make an exception.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                found[toxic].update(word_beginnings(text))
        for toxic, counts in found.items():
            if counts:
                yield pd.DataFrame({"stem": list(counts), "toxic": toxic, "n": list(counts.values())})

    sizes = dict(texts.groupBy("toxic").count().collect())
    counts = texts.select("text", F.col("toxic").cast("int").alias("toxic")).mapInPandas(count, "stem string, toxic int, n long")
    counts = counts.groupBy("stem").agg(*(F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(name) for k, name in ((1, "bad"), (0, "good"))))
    rows = counts.filter(F.col("bad") + F.col("good") >= LEAST_TEXTS).toPandas().sort_values("stem")
    weight = sizes[0] / sizes[1]
    enough = max(LEAST_TEXTS, LEAST_SHARE * sizes[1])
    stems: dict[str, float] = {}
    for stem, bad, good in zip(rows["stem"], rows["bad"] * weight, rows["good"], strict=True):
        strength = float(np.log((bad + _PRIOR) / (good + _PRIOR)))
        if strength >= LEAST_STRENGTH:
            telling = bad >= enough * weight
        else:
            telling = good >= LEAST_TEXTS and any(stem[:n] in stems for n in range(_SHORTEST, len(stem)))
        if telling:
            stems[stem] = strength
    return stems


@dataclass
class ToxicityModel:
    """Learned beginnings of insults, and the logistic curve's slope and intercept."""

    stems: dict[str, float]
    slope: float
    intercept: float

    def score(self, found: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * found + self.intercept, -30, 30))))


#: Without labels of both classes, one plain insult is as likely as not to make a text toxic.
UNTAUGHT = ToxicityModel({}, 3.0, -3.0 * float(np.log1p(INSULT_STRENGTH)))


def add_evidence(docs: DataFrame, stems: dict[str, float], name: str) -> DataFrame:
    """Add the evidence of each ``text``."""
    held = docs.sparkSession.sparkContext.broadcast(stems)

    @F.pandas_udf("double")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon, machine = Lexicon(held.value), grammar()
        for batch in texts:
            yield pd.Series([evidence(t, lexicon, machine) for t in batch], dtype="float64")

    return docs.withColumn(name, found("text"))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Learn from the ``text`` of labelled documents of either class (``toxic`` 0 or 1).

    Four fifths of the sample teach the insults and the rest the curve, weighted to the classes' true shares.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sizes = dict(labels.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return UNTAUGHT
    share = F.when(F.col("toxic") == 1, texts_per_class / sizes[1]).otherwise(texts_per_class / sizes[0])
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)
    texts = docs.select("doc_id", "text").join(small(sample), "doc_id")
    part = F.pmod(F.xxhash64("text"), F.lit(5))
    taught = texts.filter(part != 0)
    if taught.select("toxic").distinct().count() < 2:
        return UNTAUGHT
    stems = learn_stems(taught)
    rows = add_evidence(texts.filter(part == 0), stems, "found").select("toxic", "found").toPandas()
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(stems, UNTAUGHT.slope, UNTAUGHT.intercept)
    y = rows["toxic"].to_numpy(float)
    weight = np.where(y == 1, sizes[1] / max(y.sum(), 1), sizes[0] / max((1 - y).sum(), 1))
    return ToxicityModel(stems, *fit_logistic(rows["found"].to_numpy(), y, weight * len(y) / weight.sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the probability that a text is toxic."""
    logit = F.least(F.greatest(F.col(name) * model.slope + model.intercept, F.lit(-30.0)), F.lit(30.0))
    return add_evidence(docs, model.stems, name).withColumn(name, 1 / (1 + F.exp(-logit)))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = training_rows(spark.read.parquet(table_path(data_dir, "labels"))).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels)).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
