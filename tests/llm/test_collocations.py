"""Phrase mining against counts of every phrase in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from spindle.llm import collocations as C

DOCS = "doc_id bigint, text string, lang string, word string, n bigint, words string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up(seed, n):
    rng = np.random.default_rng(seed)
    vocabulary = np.array(["the", "THE", "new", "york", "City", "hall\x1c", "é#", " x", "a", "b"])
    joins = np.array([" ", " ", " ", " ", "\t", "  ", ". ", "\n", ", "])
    return [("".join(w + j for w, j in zip(rng.choice(vocabulary, 40), rng.choice(joins, 40), strict=True)), rng.choice(["en", "de"])) for _ in range(n)]


def test_phrases_agree_with_plain_counts(spark):
    docs = [*made_up(1, 150), (None, "en"), ("", None), (" the new york city hall " * 50, None), ("the new york " * 30, "und"), ("word", None), (None, None), ("a.b", "en")]
    df = spark.createDataFrame([(i, *d, "w", 1, "x") for i, d in enumerate(docs)], DOCS)
    for least, top in ((30, 2000), (5, 40)):
        assert sorted(map(tuple, C.collocations(df, least, top).collect())) == plain(docs, least, top)
    assert C.collocations(df.filter("1 = 0")).count() == 0


def test_languages_can_be_mined_apart(spark, monkeypatch):
    docs = made_up(2, 60)
    df = spark.createDataFrame([(i, *d, "w", 1, "x") for i, d in enumerate(docs)], DOCS)
    monkeypatch.setattr(C, "_BLOCK", 50)
    monkeypatch.setattr(C, "_FLUSH", 3)
    monkeypatch.setattr(C, "language_groups", lambda sizes: [[lang] for lang in sizes])
    assert sorted(map(tuple, C.collocations(df, 10).collect())) == plain(docs, 10, 2000)


def test_a_task_is_given_few_blocks_of_hashes_at_once(spark):
    docs = spark.createDataFrame([(lang, text.encode()) for text, lang in made_up(3, 60)], "lang string, text binary")
    hashed = C.hash_words(docs.repartition(24))
    sizes = hashed.coalesce(1).mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long")
    rows = [r.n for r in sizes.collect()]
    assert sum(rows) == hashed.count() > 10
    assert max(rows) <= 8


def test_words_and_phrases_stay_off_the_driver(spark, monkeypatch):
    docs = made_up(5, 60)
    df = spark.createDataFrame([(i, *d, "w", 1, "x") for i, d in enumerate(docs)], DOCS)

    def refuse(_):
        raise AssertionError("a table of words or phrases came whole to the driver")

    with monkeypatch.context() as patch:
        patch.setattr(type(df), "toPandas", refuse)
        found = C.collocations(df, 10)
    assert sorted(map(tuple, found.collect())) == plain(docs, 10, 2000)


def test_phrases_across_blocks_count_once(monkeypatch):
    docs = pd.DataFrame([(lang, text.encode()) for text, lang in made_up(6, 40)], columns=["lang", "text"])
    busy = [np.full(1024, 255, np.uint8)] * C.MOST_WORDS

    def counts():
        found = Counter()
        for block in C.word_blocks([docs]):
            for length, (at, _) in enumerate(C.places(block.hashes, busy, 13), 1):
                found.update((block.langs[i], *block.words[i : i + length]) for i in at[at + length > block.seen])
        return found

    whole = counts()
    monkeypatch.setattr(C, "_BLOCK", 50)
    assert len(list(C.word_blocks([docs]))) > 10
    assert counts() == whole


def test_language_groups_stay_below_the_limit():
    assert C.language_groups({"a": 5, "b": 6, "c": 30, "d": 1}, 10) == [["a"], ["b"], ["c"], ["d"]]
    assert C.language_groups({"a": 5, "b": 5, "c": 1}, 10) == [["a", "b"], ["c"]]


def test_trie_finds_just_the_added_phrases():
    rng = np.random.default_rng(3)
    trie = C.PhraseTrie(500)
    pairs = np.unique(np.concatenate([rng.integers(0, 500, (4000, 2)), [[7, w] for w in range(0, 500, 2)], [[8, w] for w in range(0, 500, 2)]]), axis=0)
    trie.add(pairs[:, 0], pairs[:, 1])
    text = rng.integers(0, 501, 50_000).astype(np.int32)
    at, state = trie.advance(text, 2)
    known = set(map(tuple, pairs.tolist()))
    assert at.tolist() == [i for i in range(len(text) - 1) if (text[i], text[i + 1]) in known]
    assert [trie.spell(s) for s in state[:500]] == [text[i : i + 2].tolist() for i in at[:500]]


def test_trie_keeps_all_phrases_when_many_words_have_many_followers():
    rng = np.random.default_rng(4)
    trie = C.PhraseTrie(200)
    pairs = np.array([(p, w) for p in range(150) for w in rng.choice(200, rng.integers(33, 190), replace=False)])
    trie.add(pairs[:, 0], pairs[:, 1])
    assert (trie.check[trie.base[pairs[:, 0]] + pairs[:, 1]] == pairs[:, 0]).all()
