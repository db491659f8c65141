"""Corpus operators on small made-up rows: against brute force, on held-out rows, and on odd input."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from spindle.llm import compression, decontaminate, fixity, language, licenses, mixing, quality_rules, sharding, simhash, surrogates

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_key string, score string, shard string, print string"
WORDS = {
    "en": "the of and house water green under seven walking street with morning letter quiet",
    "de": "der und nicht über straße wasser grün gehen sieben brief morgen schön zwischen haus",
}


def sentence(lang, n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang].split(), n))


def frame(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*r, "k", "s", "h", "p") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows and repeated ids."""
    long = sentence("en", 60_000, 5)
    rows = [
        (1, None, "en", "a", 0), (2, "", None, "a", 0), (None, "the house and the water", "en", None, None), (3, long, "en", "b", len(long)),
        (4, sentence("de", 80, 1), "de", "a", 9), (4, sentence("de", 80, 1), "de", "a", 9), (4, sentence("en", 80, 2), "en", "b", 7), (5, " \t\n ", "en", "b", 4),
        (6, "12 34 !!", None, None, 8), (None, None, None, None, None),
    ]
    return frame(spark, rows)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.filter("1 = 0")


def contents(df):
    return Counter(map(repr, df.collect()))


def test_hilbert_index_visits_neighbours(spark):
    cells = spark.range(512).selectExpr("cast(id % 8 as int) a", "cast(id div 8 % 8 as int) b", "cast(id div 64 as int) c")
    from pyspark.sql import functions as F

    rows = cells.select("a", "b", "c", sharding.hilbert_index([F.col("a"), F.col("b"), F.col("c")], 3).alias("i")).collect()
    path = sorted((r.i, r.a, r.b, r.c) for r in rows)
    assert [p[0] for p in path] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(p[1:], q[1:], strict=True)) == 1 for p, q in zip(path, path[1:], strict=False))


def test_shards_are_even_and_slots_gapless(odd, empty):
    out = sharding.hilbert_shards(odd, 4, ties=("doc_id",)).toPandas()
    sizes = out.groupby("shard").size()
    assert len(out) == 10 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in out.groupby("shard").slot)
    assert sharding.hilbert_shards(empty, 4).count() == 0


def test_sources_with_a_long_common_start_get_cells_of_their_own(spark):
    rows = frame(spark, [(i, None, None, f"common_crawl_{2020 + i % 4}" if i % 5 else None, i) for i in range(100)])
    cells = rows.select("source", sharding.grid_cells(rows, ("source", "n_chars"), 3)[0].alias("cell")).distinct().collect()
    assert len(cells) == 5 and [r.cell for r in sorted(cells, key=lambda r: r.source or "")] == [0, 0, 1, 2, 3]


def test_targets_stop_at_twice_the_source(spark):
    rows = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    # Reshared step by step: a stops at 20 and the unnamed source at 180; b and c share the rest 2 to 1.
    rest = 1.5 * 2100 - 20 - 180
    assert got == pytest.approx({"a": 20, None: 180, "b": min(2000, rest * 2 / 3), "c": rest - min(2000, rest * 2 / 3)})


def test_cube_flight_keeps_totals():
    rng = np.random.default_rng(3)
    size, seed, chance = rng.integers(0, 900, 2000), rng.integers(0, 2**60, 2000), np.full(2000, 0.3)
    flown = mixing.flight(chance, size, seed)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert flown.sum() == pytest.approx(600, abs=1e-3) and flown @ size == pytest.approx(0.3 * size.sum(), rel=1e-6)
    landed = mixing.landing(flown, size)
    assert set(landed) <= {0.0, 1.0} and abs(landed @ size - 0.3 * size.sum()) <= 20


def test_mix_is_repeatable_and_whole(odd, empty):
    first, again = (contents(mixing.mix(odd)) for _ in range(2))
    assert first == again and sum(first.values()) == 10
    mixed = mixing.mixed(odd)
    assert mixed.columns == odd.columns and mixed.count() == mixing.mix(odd).agg({"copies": "sum"}).first()[0]
    assert mixing.mixed(empty).count() == 0


def brute_print(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_brute_force():
    for text in [None, "", "One", "a b c", "A B\tc D É e", sentence("de", 500, 4)]:
        assert simhash.fingerprint(text) == brute_print(text)


def test_components_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    prints = rng.integers(0, 2**63, 60).tolist()
    for p in prints[:20]:  # chains of small steps
        for _ in range(6):
            for b in rng.choice(64, 3, replace=False):
                p ^= 1 << int(b)
            prints.append(p)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    table = spark.createDataFrame(list(enumerate(signed)), "doc_id bigint, print bigint")
    root = list(range(len(prints)))
    for _ in prints:
        for i, p in enumerate(prints):
            for j in range(i):
                if (p ^ prints[j]).bit_count() <= 4:
                    root[i] = root[j] = min(root[i], root[j])
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(table, "print").collect()} == dict(enumerate(root))


def test_one_document_of_each_group_stays(odd, empty):
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    # One for all texts without words, and one for each other text.
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 4, 6]
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_language_on_texts_not_seen(spark, odd, empty):
    docs = frame(spark, [(i, sentence(k, 30, i), k, "a", 1) for i, k in enumerate(["en", "de"] * 60)])
    model = language.fit_language_model(docs.filter("doc_id < 80"))
    found = language.identify(docs.filter("doc_id >= 80"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    assert (model.weights == 0).mean() > 0.5
    by_text = {r.text: r.lang_pred for r in language.identify(odd, model).collect()}
    assert by_text[None] == by_text[""] == by_text["12 34 !!"] == "und"
    assert {r.lang_pred for r in language.identify(odd, language.fit_language_model(empty)).collect()} == {"und"}
    assert language.keep_identified(odd).columns == odd.columns and language.keep_identified(empty).count() == 0


def test_leaks_are_found_and_clean_documents_stay(spark, odd, empty):
    item = " ".join(f"word{i}" for i in range(40))
    edited = item.replace("word39", "other")
    docs = frame(spark, [
        (1, f"{sentence('en', 30, 1)} {item.upper()} {sentence('en', 30, 2)}", "en", "a", 1), (2, edited, "en", "a", 1),
        (3, sentence("en", 200, 3), "en", "a", 1), (4, item[: len(item) // 2], "en", "a", 1), (1, "clean text under the id of a leak", "en", "a", 1),
    ])
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "too short")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, round(r.similarity, 3)) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(1, 7): (30, 1.0), (1, 8): (30, 1.0), (2, 7): (0, round(35 / 37, 3)), (2, 8): (0, round(35 / 37, 3))}
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()) == [1, 3, 4]
    assert contents(decontaminate.drop_leaks(odd, items)) == contents(odd) and decontaminate.drop_leaks(empty, items).count() == 0


def test_leaks_with_a_changed_ending_are_all_found(spark):
    # 59 words of which the last 6 are replaced: 49 of 61 shingles agree, just above the least similarity.
    items = [[f"w{i}x{k}" for k in range(59)] for i in range(100)]
    docs = frame(spark, [(i, " ".join([*w[:53], *(f"new{i}x{k}" for k in range(6))]), "en", "a", 1) for i, w in enumerate(items)])
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = decontaminate.find_leaks(docs, table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(100)]
    assert {round(r.similarity, 3) for r in found} == {round(49 / 61, 3)}


def brute_leaks(texts, items, size=5):
    """Pairs of a text and an item of which some window of the item's length has a similarity of 0.8 or more."""
    def shingles(words):
        return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))

    found = set()
    for i, text in texts.items():
        for k, item in items.items():
            words, own = text.split(), shingles(item.split())
            n = len(item.split())
            if not own & shingles(words):
                continue
            for start in range(max(1, len(words) - size + 1)):
                window = shingles(words[start : start + n])
                if (own | window).total() and (own & window).total() / (own | window).total() >= 0.8:
                    found.add((i, k))
    return found


def test_leaks_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    pool = [f"w{i}" for i in range(400)]
    items = {k: " ".join(rng.choice(pool, rng.integers(15, 60))) for k in range(60)}
    texts = {}
    for i in range(240):
        words = items[i % 60].split()
        words = [*words[: len(words) - i // 60], *["new"] * (i // 60)]  # up to three words changed at the end
        texts[i] = " ".join([*rng.choice(pool, rng.integers(0, 40)), *words, *rng.choice(pool, rng.integers(0, 40))])
    docs = frame(spark, [(i, t, None, None, None) for i, t in texts.items()])
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id bigint, text string")).collect()}
    expected = brute_leaks(texts, items)
    assert len(expected) > 100 and found <= expected and len(found) >= 0.99 * len(expected)


def test_quality_counts_equal_brute_force(spark, odd, empty):
    texts = [r.text for r in odd.collect()] + ["a b c a b c\n\nx | y\nx | y\r\n", "r s t r s t r s t", "one two"]
    docs = frame(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    trusted = spark.createDataFrame([(4,)], "doc_id bigint")
    for r in quality_rules.judge(docs, trusted).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality_rules.judge(empty, trusted).count() == 0


def test_likelihood_ratio_drops_texts_unlike_trusted_ones(spark):
    rows = [(i, sentence("en", 100, i), None, None, None) for i in range(40)]
    rows += [(100 + i, " ".join(f"{w}$$$" for w in sentence("en", 100, i).split()), None, None, None) for i in range(10)]
    found = quality_rules.judge(frame(spark, rows), spark.createDataFrame([(i,) for i in range(30)], "doc_id bigint")).collect()
    clean, junk = ([r.ratio for r in found if (r.doc_id < 100) == kind] for kind in (True, False))
    assert min(clean) > quality_rules.LEAST_RATIO > max(junk)


def test_license_rules_resolve_overlaps(spark, odd, empty):
    texts = {
        1: "Licensed under CC BY-NC 4.0.", 2: "GNU General Public License version 3 or later; all  RIGHTS reserved", 3: "cc by cc by",
        4: "Released under the MIT License. Not by admit licensees.", 5: "SPDX-License-Identifier: Apache-2.0", 6: "ccby general public houses",
    }
    found = {r.doc_id: r for r in licenses.scan(frame(spark, [(i, t, None, None, None) for i, t in texts.items()])).collect()}
    assert {i: r.labels for i, r in found.items()} == {
        1: "cc-by,cc-by-nc-4.0", 2: "gpl,gpl-3,reserved", 3: "cc-by", 4: "mit", 5: "apache-2.0", 6: ""
    }
    assert (found[3].n_base, found[3].first_word, found[3].last_word) == (2, 0, 2) and found[6].score == 0 and found[5].score == 1
    assert licenses.scan(odd).count() == 10 and licenses.scan(empty).count() == 0


def test_licenses_with_joined_versions_and_identifiers(spark):
    expected = {
        "Under GPLv2": "gpl-2", "LGPLv2.1 applies": "lgpl-2.1", "AGPLv3": "agpl-3", "GPLv3+": "gpl-3",
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2", "SPDX-License-Identifier: EPL-2.0": "epl-2.0", "SPDX-License-Identifier: BSL-1.0": "boost-1.0",
        "SPDX-License-Identifier: (Apache-2.0 OR MIT)": "apache-2.0,mit", "SPDX-License-Identifier: GPL-2.0-only OR BSD-2-Clause": "bsd-2-clause,gpl-2",
        "SPDX-License-Identifier: MIT\nimport this and isc": "mit", "Wir gehen mit dem Hund": "",
    }
    found = licenses.scan(frame(spark, [(i, t, None, None, None) for i, t in enumerate(expected)])).collect()
    assert {list(expected)[r.doc_id]: r.labels for r in found} == expected
    assert all(r.score == 1 for r in found if list(expected)[r.doc_id].startswith("SPDX"))


def test_surrogates_keep_kind_and_coreference(spark, odd, empty):
    # All values are made up for the test.
    text = "Mrs Anna Smith, anna@mail.test, +1 (614) 555-8001, 4111111111111111, 10.1.2.3, token = 'a1b2c3d4e5f6a7b8'. Mr Bob Ray."
    people = [(10 + i, f"Mr Xa{chr(97 + i % 26)}{chr(97 + i // 26)} Doe", None, None, None) for i in range(200)]
    out = {r.doc_id: r for r in surrogates.replace_private(frame(spark, [(1, text, None, None, None), (2, "To anna@mail.test", None, None, None), *people]), "key").collect()}
    new = out[1].text
    for value in ["Anna Smith", "anna@mail", "555-8001", "4111111111111111", "10.1.2.3", "a1b2c3d4e5f6a7b8", "Bob Ray"]:
        assert value not in new
    assert re.fullmatch(r"Mrs \w+ \w+, (\w+@example\.\w+), \+1 \(\d{3}\) \d{3}-\d{4}, \d{16}, [\d.]+, token = '[0-9a-f]{16}'\. Mr .*\.", new)
    assert new.split(" ")[1] in surrogates.NAMES["female", "latin"][0] and out[2].text[3:] in new
    assert len({out[i].text for i in range(10, 210)}) == 200
    assert surrogates.replace_private(odd, "key").filter("n_replaced > 0").count() == 0 and surrogates.replace_private(empty, "key").count() == 0


def test_phone_numbers_are_replaced_whole(spark):
    # All numbers are made up for the test.
    phones = [
        "+15551234567", "5551234567", "+49 30 1234567", "+49 (0)30 1234567", "+49 30 1234-0", "+44 20 7946 0958", "030 1234567", "(555) 123-4567",
        "01 23 45 67 89", "555-123-4567",
    ]
    after = ["192.168.10.20", "4111 1111 1111 1111", "555-123-4568", "is mine."]
    cases = [(p, a) for p in phones for a in after] + [("+1 (555) 123-4567", a) for a in after]
    out = surrogates.replace_private(frame(spark, [(i, f"Call {p} {a}", None, None, None) for i, (p, a) in enumerate(cases)]), "key").collect()
    assert {r.doc_id: r.n_replaced for r in out} == {i: 1 if a == "is mine." else 2 for i, (_, a) in enumerate(cases)}
    assert not [r.text for r in out if cases[r.doc_id][0] in r.text or cases[r.doc_id][1] in r.text.replace("is mine.", "")]
    plain = "In 1700000000 seconds, 12345 of 3.5551234567 or 2024."
    assert surrogates.replace_private(frame(spark, [(1, plain, None, None, None)]), "key").first().text == plain


def test_compression_scores_separate_texts_not_seen(spark, odd, empty):
    rows = [(i, sentence("en", 200, i) if i % 2 else " ".join(f"{w}###" for w in sentence("de", 200, i).split()), None, None, None) for i in range(200)]
    docs, labels = frame(spark, rows), spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id bigint, quality int")
    model = compression.fit_compression_model(docs, labels)
    assert all((r.new > 0.5) == (r.doc_id % 2 == 1) for r in compression.add_quality(docs.filter("doc_id >= 150"), model, "new").collect())
    assert all(0 <= r.new <= 1 for r in compression.add_quality(odd, model, "new").collect())
    assert compression.fit_compression_model(empty, labels) is None and compression.add_quality(empty, None, "new").count() == 0


def test_archive_files_follow_from_the_pages_alone(spark):
    rows = spark.range(400).selectExpr("id as page_id", "concat('http://host/', id) as url", "repeat('x', 5000) as html")
    assert fixity.archive_pages(rows).select("file").distinct().count() == 5


def test_fixity_audit_finds_each_damaged_record(spark):
    rows = [(i, f"http://host/{i}", "x" * (i % 500)) for i in range(3000)] + [(None, None, None), (7, "http://host/7", "x" * 7)]
    archive = fixity.stored(fixity.archive_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), files=2), "archive")
    copy = archive.filter("page_id is null or page_id != 40").selectExpr(
        "file", "`offset`", "if(page_id = 1234, cast('broken' as binary), record) as record", "page_id"
    )
    found = fixity.audit(archive, copy).join(archive.select("file", "offset", "page_id"), ["file", "offset"]).collect()
    assert sorted((r.page_id, r.state) for r in found) == [(40, "missing"), (1234, "altered")]
    assert [r.state for r in fixity.audit(copy, archive).collect() if r.original_digest is None] == ["extra"]
    assert fixity.audit(archive, archive).count() == 0 and fixity.audit(archive.filter("1 = 0"), archive.filter("1 = 0")).count() == 0
