"""The filter audit against a plain loop over documents, orders and steps."""

import re
from collections import Counter
from itertools import permutations

from spindle.llm.filter_audit import audit_filters

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, part string, fails string, id string, N string"
WIDE = " ".join(f"w{i}" for i in range(250))


def frames(spark, docs, labels):
    extra = ("p", "f", "i", "n")
    return (
        spark.createDataFrame([(i, text, "en", source, 1, *extra) for i, text, source in docs], DOCS),
        spark.createDataFrame([(*r, "x") for r in labels], "doc_id bigint, quality int, toxic int, source string"),
    )


def failures(docs):
    """The filters that each document fails, by their definitions."""
    last = 1 << 63
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and (last if j is None else j) < (last if i is None else i) for j, t, _ in docs),
        }
        yield i, source or "", {name for name, failed in fails.items() if failed}


def plain_audit(docs, labels):
    good, toxic = ({i for i, *marks in labels if marks[at] == 1} for at in (0, 1))
    rows = list(failures(docs))
    out = {}
    for part in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[2]]
                left = [r for r in left if name not in r[2]]
                total[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in r[2] for r in own) - len(removed), sum(r[2] == {name} for r in own),
                    sum(r[0] in good for r in removed), sum(r[0] in toxic for r in removed),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return out


def audited(docs, labels):
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit_filters(docs, labels).collect()}


def test_every_order_and_step_agrees_with_a_plain_loop(spark):
    docs = [
        (5, WIDE, "a"), (3, WIDE, "b"), (9, WIDE, "a"), (9, WIDE, "a"), (None, WIDE, "a"), (None, None, None), (1, "", "a"), (2, None, ""), (4, "Some Words # here", "b"),
        (6, WIDE + " 100%", "a"), (7, "same " * 300, "b"), (8, "SAME " * 300, "b"), (10, WIDE.replace("w", "W"), "a"), (11, "é" * 49 + "A", "c"), (12, "é" * 50 + "A", "c"),
        (13, "\x1cone word " + WIDE[:-5], "c"), (14, "same " * 300 + "&", None), (15, " ".join(f"w{i % 100}" for i in range(200)), "b"),
    ]
    labels = [(5, 1, 0), (3, 1, 1), (9, 0, 1), (1, 1, None), (8, None, 1), (99, 1, 1), (7, 1, 1)]
    got = audited(*frames(spark, docs, labels))
    assert got == plain_audit(docs, labels)
    assert len(got) == 4 * 120 * 5


def test_empty_tables(spark):
    docs, labels = frames(spark, [(1, "a", "s")], [(1, 1, 1)])
    assert audited(docs.filter("1 = 0"), labels) == {}
    assert audited(docs, labels.filter("1 = 0"))["s", "ABCDE", 1] == [0, 1, 0, 1, 0, 0, 120]
