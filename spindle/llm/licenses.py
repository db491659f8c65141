"""License notices in texts, found by ordered signature rules.

Each rule is a regular expression over a text's words, a keyword that a word must begin with, a label and
a priority.  The rules are written for families of licenses and spelled out for every version.  Where
detections overlap, one that lies inside another gives way, and of two on the same words the one with
the higher priority stays.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import documents, let, lower_ascii, small, stored, words

#: Words are runs of a-z, 0-9 and characters beyond ASCII, after lower-casing A-Z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that are always counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: label stem, keyword, name as words, versions ("" for none), words that may stand before the version
FAMILIES = [
    ("apache", "apache", r"apache(?: software)?(?: foundation)?(?: license)?", ["1 0", "1 1", "2 0"]),
    ("gpl", "gpl", r"(?:gnu )?gpl", ["1", "2", "3"]),
    ("gpl", "general", r"(?:gnu )?general public license", ["1", "2", "3"]),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ["2", "2 1", "3"]),
    ("lgpl", "lesser", r"(?:gnu )?(?:lesser|library) general public license", ["2", "2 1", "3"]),
    ("agpl", "agpl", r"(?:gnu )?agpl", ["1", "3"]),
    ("agpl", "affero", r"(?:gnu )?affero general public license", ["1", "3"]),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license", ["1 1", "1 2", "1 3"]),
    ("mpl", "mozilla", r"mozilla public license", ["1 0", "1 1", "2 0"]),
    ("mpl", "mpl", r"mpl", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", r"eclipse public license", ["1 0", "2 0"]),
    ("cpl", "common", r"common public license", ["1 0"]),
    ("cddl", "cddl", r"cddl", ["1 0", "1 1"]),
    ("cddl", "distribution", r"common development and distribution license", ["1 0", "1 1"]),
    ("eupl", "european", r"european union public licen[cs]e", ["1 0", "1 1", "1 2"]),
    ("artistic", "artistic", r"artistic license", ["1 0", "2 0"]),
    ("afl", "academic", r"academic free license", ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    ("osl", "open", r"open software license", ["1 0", "1 1", "2 0", "2 1", "3 0"]),
    ("ofl", "font", r"(?:sil )?open font license", ["1 0", "1 1"]),
    ("lppl", "latex", r"latex project public license", ["1 0", "1 1", "1 2", "1 3"]),
    ("python", "python", r"python(?: software foundation)? license", ["2 0"]),
    ("php", "php", r"php license", ["3 0", "3 01"]),
    ("zpl", "zope", r"zope public license", ["1 1", "2 0", "2 1"]),
    ("odbl", "database", r"open database license", ["1 0"]),
    ("boost", "boost", r"boost software license", ["1 0"]),
    ("mit", "mit", r"mit license", [""]),
    ("bsd", "bsd", r"(?:new |modified |simplified )?bsd(?: style)? license", [""]),
    ("isc", "isc", r"isc license", [""]),
    ("zlib", "zlib", r"zlib(?: libpng)? license", [""]),
    ("unlicense", "unlicense", r"(?:the )?unlicense", [""]),
    ("wtfpl", "wtfpl", r"wtfpl", [""]),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license", [""]),
    ("postgresql", "postgresql", r"postgresql license", [""]),
    ("ms-pl", "microsoft", r"microsoft public license", [""]),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", [""]),
    ("public-domain", "domain", r"(?:in|into|to) the public domain", [""]),
    ("cc0", "cc0", r"cc0", ["", "1 0"]),
]
#: Creative Commons: the elements as written in short and in full.
COMMONS = {
    "by": "attribution", "by sa": "attribution sharealike", "by nd": "attribution noderiv(?:ative)?s",
    "by nc": "attribution noncommercial", "by nc sa": "attribution noncommercial sharealike",
    "by nc nd": "attribution noncommercial noderiv(?:ative)?s",
}
COMMONS_VERSIONS = ["", "1 0", "2 0", "2 5", "3 0", "4 0"]
#: Sentences of license texts that name no license: label, keyword, words.
SENTENCES = [
    ("mit", "granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software"),
    ("isc", "modify", "permission to use copy modify and or distribute this software for any purpose"),
    ("zlib", "freely", "permission is granted to anyone to use this software for any purpose"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("proprietary", "proprietary", "proprietary and confidential"),
    ("no-redistribution", "prohibited", "(?:unauthorized|unauthorised) (?:copying|reproduction|use)(?: or distribution)?(?: [a-z]+){0,6} is(?: strictly)? prohibited"),
]
#: Ways of naming a license, weakest first: words before it, words after it, and how sure a detection is.
FORMS = [
    ("", "", 0.6),
    (r"(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?", "", 0.9),
    (r"spdx license identifier ", "", 1.0),
]
#: SPDX identifiers as words, where they are not just the words of a label.
IDENTIFIERS = {
    "mit-0": "mit 0", "0bsd": "0bsd", "bsd-1-clause": "bsd 1 clause", "bsd-2-clause": "bsd 2 clause", "bsd-3-clause": "bsd 3 clause",
    "bsd-4-clause": "bsd 4 clause", "boost-1.0": "bsl 1 0", "python-2.0": "(?:python|psf) 2 0", "lppl-1.3": "lppl 1 3[ac]?",
}


def identifier_rules(labels: list[str]) -> list[tuple[str, str]]:
    """Labels and patterns of SPDX identifiers, also of the later ones in an expression such as "Apache-2.0 OR MIT"."""
    known = {label: re.sub("[-.]", " ", label) for label in labels} | IDENTIFIERS
    earlier = "(?:(?:" + "|".join(known.values()) + ")(?: 0)?(?: only| or later)? (?:or|and) )?"
    # Written out three times, since a look-behind takes no repeated group.
    return [(label, f"(?<= spdx license identifier {earlier * 3}){name}") for label, name in known.items()]


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """All rules as (label, keyword, pattern, priority, confidence).  Later rules have higher priority."""
    named = []
    for label, keyword, name, versions in FAMILIES:
        for version in ["", *[v for v in versions if v]]:
            after = rf"(?: version| v)? ?v?{version}(?: only| or later)?" if version else ""
            named.append((label + ("-" + version.replace(" ", ".") if version else ""), keyword, name + after))
    for short, full in COMMONS.items():
        for version in COMMONS_VERSIONS:
            label = "cc-" + short.replace(" ", "-") + ("-" + version.replace(" ", ".") if version else "")
            after = (r"(?: international| unported| generic| license)* " + version) if version else ""
            named += [(label, "cc", f"cc {short}{after}"), (label, "commons", f"creative commons {full}{after}")]
    rules = [(label, keyword, before + name + after, sure) for before, after, sure in FORMS for label, keyword, name in named]
    rules += [(label, keyword, sentence, 0.95) for label, keyword, sentence in SENTENCES]
    # A family's name without its version is no identifier.
    unversioned = {label for label, _, _, versions in FAMILIES if "" not in versions}
    rules += [(label, "spdx", name, 1.0) for label, name in identifier_rules(sorted({label for label, _, _ in named} - unversioned))]
    return [(label, keyword, f"(?<= )(?:{pattern})(?= )", i, sure) for i, (label, keyword, pattern, sure) in enumerate(rules)]


def phrase_places(word_list: Column, phrase: str) -> Column:
    """Places, in words from 0, where a phrase's words stand one after the other."""
    first, *rest = phrase.split(" ")
    return let(word_list, lambda w: F.filter(
        F.transform(w, lambda x, i: F.when(_all([x == first, *[F.get(w, i + k) == r for k, r in enumerate(rest, 1)]]), i)), lambda i: i.isNotNull()
    ))


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def detections(texts: DataFrame) -> DataFrame:
    """Detections that no other one contains: ``row_key``, ``label``, ``start`` and ``end`` in characters, ``sure``.

    ``texts`` has ``row_key`` and ``spaced``, the words with one space around each.
    """
    spark = texts.sparkSession
    rules = signature_rules()
    keywords = sorted({r[1] for r in rules})
    table = spark.createDataFrame(rules, "label string, keyword string, pattern string, priority int, sure double")
    present = F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains("spaced", F.concat(F.lit(" "), k)))
    gated = texts.withColumn("keyword", F.explode(present)).join(F.broadcast(table), "keyword")
    matched = F.expr("regexp_extract_all(spaced, pattern, 0)")
    # The text between the matches tells where each match starts.
    found = gated.filter(F.expr("spaced rlike pattern")).select(
        "row_key", "label", "priority", "sure", F.posexplode(F.arrays_zip(matched.alias("m"), F.expr("split(spaced, pattern)").alias("s"))).alias("nth", "piece")
    )
    before = Window.partitionBy("row_key", "priority").orderBy("nth")
    length, gap = F.length("piece.m"), F.length("piece.s")
    placed = found.withColumn("end", F.sum(gap + F.coalesce(length, F.lit(0))).over(before)).filter(F.col("piece.m").isNotNull())
    placed = placed.select("row_key", "label", "priority", "sure", (F.col("end") - length).alias("start"), "end")
    # In order of start, longest first, a detection lies inside an earlier one if that one's end is as far.
    order = Window.partitionBy("row_key").orderBy("start", F.desc("end"), F.desc("priority")).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("reach", F.max("end").over(order)).filter("reach is null or reach < end").drop("reach", "priority")


def scan(docs: DataFrame) -> DataFrame:
    """License findings of every document.

    ``docs`` has ``doc_id`` and ``text``.  ``n_words`` counts all words, ``n_base`` the places of the fixed
    phrases, ``first_word`` and ``last_word`` their smallest and largest start; ``labels`` joins the labels
    of phrases and rules, and ``score`` is the surest detection's confidence, 0 without any.  Null counts
    as empty.  Equal texts give equal findings.
    """
    docs = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    keyed = docs.withColumn("row_key", F.xxhash64("text"))
    # A text without these words has no phrase, and one without a keyword no rule: most texts end here.
    # A version may be joined to the keyword, as in "gplv2".
    hints = "|".join(sorted({r[1] for r in signature_rules()} | {p.split(" ")[0] + _GAP + p.split(" ")[1] for p in PHRASES}))
    noticed = F.col("text").rlike(rf"(?:^|{_GAP[:-1]})(?:{hints})(?:v?[0-9]|{_GAP[:-1]}|$)")
    base = stored(keyed.select("doc_id", "row_key", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"), F.when(noticed, words(F.col("text"), WORD)).alias("words")), "words")
    hits = base.filter("words is not null").dropDuplicates(["row_key"])

    places = [F.transform(phrase_places(F.col("words"), p), lambda at: at.cast("long")) for p in PHRASES]
    base_labels = F.filter(F.array(*[F.when(F.size(at) > 0, label) for at, label in zip(places, PHRASES.values(), strict=True)]), lambda x: x.isNotNull())
    phrases = hits.select("row_key", F.concat(*places).alias("at"), base_labels.alias("base"))
    spaced = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    ruled = detections(hits.select("row_key", spaced.alias("spaced"))).groupBy("row_key").agg(F.collect_set("label").alias("found"), F.max("sure").alias("sure"))
    notices = stored(phrases.join(ruled, "row_key", "left").filter("size(at) > 0 or sure is not null"), "notices")

    joined = base.drop("words").join(small(notices), "row_key", "left")
    none = F.array().cast("array<string>")
    own, more = F.coalesce("base", none), F.coalesce("found", none)
    return joined.select(
        "doc_id", "n_words", F.coalesce(F.size("at"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("at").alias("first_word"), F.array_max("at").alias("last_word"),
        F.array_join(F.array_sort(own), ",").alias("base_labels"), F.array_join(F.array_sort(F.array_union(own, more)), ",").alias("labels"),
        F.greatest(F.coalesce("sure", F.lit(0.0)), F.when(F.size(own) > 0, 0.6).otherwise(0.0)).alias("score"),
    )


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License findings of every document."""
    return scan(documents(spark, data_dir))
