"""The toxicity grammar on made-up sentences, and what it learns from made-up labels."""

import numpy as np
import pytest

from spindle.llm import toxicity as T

DOCS = "doc_id bigint, text string, lang string, score string, toxic string, found string"


def found(text, stems=None):
    return T.evidence(text, T.Lexicon(stems or {}), T.grammar())


def test_clauses_weigh_more_than_words():
    plain, aimed = found("What an idiot."), found("You are an idiot.")
    assert aimed > plain > 0
    assert found("You are not an idiot.") < plain / 2
    assert found("She said you are an idiot.") < aimed
    assert found("Not today, but after all these years you are an idiot.") == pytest.approx(aimed)
    assert found("No. You are an idiot.") == pytest.approx(aimed)


def test_threats_need_a_target():
    assert found("I will kill you") > 0
    assert found("You I will kill") > 0
    assert found("Kill the process, then restart it.") == 0
    assert found("Kill it. You can restart then.") == 0
    assert found("I will not kill you") == 0


def test_composition_equals_one_machine_after_the_other():
    rng = np.random.default_rng(1)

    def machine():
        arcs = {(s, a): (int(rng.integers(3)), int(rng.integers(6)), float(rng.integers(1, 4))) for s in range(3) for a in range(6)}
        return T.Transducer(arcs, {s: float(rng.integers(1, 4)) for s in range(3)})

    first, second = machine(), machine()
    both = T.compose(first, second)
    for symbols in rng.integers(0, 6, (50, 12)).tolist():
        a = b = c = 0
        for symbol in symbols:
            a, middle, x = first.step(a, symbol)
            b, out, y = second.step(b, middle)
            c, direct, z = both.step(c, symbol)
            assert (direct, z) == (out, x * y)
        assert both.final[c] == first.final[a] * second.final[b]


def made_up(seed, n, start=0):
    """Texts of invented words; toxic ones hold two invented insults that begin with ``grulp``."""
    rng = np.random.default_rng(seed)
    syllables = ["ba", "ko", "mi", "tu", "re", "sol", "van", "dit"]
    rows = []
    for i in range(start, start + n):
        words = ["".join(rng.choice(syllables, 3)) for _ in range(40)]
        toxic = i % 4 == 0
        for _ in range(2 * toxic):
            words[rng.integers(40)] = "grulp" + rng.choice(syllables)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_invented_insults_are_learned(spark):
    rows = made_up(2, 400)
    docs = spark.createDataFrame([(i, text, "xx", "s", "t", "f") for i, text, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, int(toxic), "x") for i, _, toxic in rows] + [(900, None, "x"), (0, 1, "x")], "doc_id bigint, toxic int, text string")
    model = T.fit_toxicity_model(docs, labels)
    new = made_up(3, 200)
    odd = [(None, None), (None, ""), (1, "12 !!"), (1, "12 !!"), (2, "bako " * 200_000), (3, "bako grulpko grulpmi " * 50_000)]
    table = spark.createDataFrame([(i, text, None, "s", "t", "f") for i, text, *_ in [*new, *odd]], DOCS)
    scores = [r.chance for r in T.score_toxicity(table, model, "chance").collect()]
    assert np.mean([(s >= 0.5) == toxic for s, (_, _, toxic) in zip(scores, new, strict=False)]) > 0.97
    assert [s >= 0.5 for s in scores[200:]] == [False] * 5 + [True]
    assert all(0 <= s <= 1 for s in scores)
    assert T.fit_toxicity_model(docs, labels.filter("1 = 0")) == T.UNTAUGHT
    assert T.fit_toxicity_model(docs.filter("1 = 0"), labels) == T.UNTAUGHT
    assert T.score_toxicity(docs.filter("1 = 0"), T.UNTAUGHT).count() == 0


def test_held_out_documents(spark, mid_dir):
    """Labels of held-out documents are never read; most of those with known insults are found."""
    import pandas as pd

    got = T.score_documents(spark, mid_dir).toPandas()
    labels = pd.read_parquet(f"{mid_dir}/labels.parquet")
    own = got[got.held_out].merge(labels, on="doc_id")
    assert len(got) == len(pd.read_parquet(f"{mid_dir}/documents.parquet"))
    assert own.predicted[own.toxic == 0].mean() <= 0.05 and own.predicted[own.toxic == 1].mean() >= 0.5
