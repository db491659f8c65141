"""Phrases whose words stand together more often than apart, per language.

Phrases of up to four words are found level by level.  At each length all phrases are first counted by
a hash, in a table of bounded size; only those whose bucket comes up often enough can be frequent.  A
phrase can only be frequent if both phrases without its first or last word are, so longer phrases are
looked for just where two shorter ones overlap.  In the end the phrases left at all lengths are counted
by their text, so the hash decides only what is counted, never a count.

A null language is ``und``; null texts are empty.  Words are compared after lower-casing A-Z.
The driver holds one bit for each bucket and length, a task also a byte for each bucket: neither grows with
the number of words or phrases.  Languages are mined one group after another, so that few phrases share a bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import documents, stored
from spindle.session import work_path

LEAST = 30
MOST_WORDS = 4
TOP = 2000
#: A phrase goes if a longer one that holds it has at least this percentage of its occurrences.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
#: Languages are mined together as long as they have at most so many words of text.
GROUP_WORDS = 1 << 30

_BREAK = b"."
_SEPARATORS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")
#: A task looks at so many words at once.
_BLOCK = 1 << 17
#: It is given the hashes of so many blocks at once.
_BLOCKS_READ = 8
#: It passes on the counts of so many phrases at once.
_FLUSH = 1 << 16
#: There is one bucket for about four words of text but no more than this (one byte each in a task).  With more
#: text, more rare phrases share a bucket and are counted like frequent ones.
_MOST_BUCKET_BITS = 27
_LEAST_BUCKET_BITS = 13
#: Buckets are summed in so many blocks, and sent in so many at once.
_BUCKET_BLOCKS = 256
_BLOCKS_SENT = 8
_ROOT = -2
_FREE = -1
#: Parents with more children than this are placed one by one.
_CROWD = 32
#: So many places are tried for each of them before the arrays grow; more keep the arrays short.
_TRIES = 2048


def tokens(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a UTF-8 text in lists of bounded size, with ``.`` between its pieces."""
    text = text.lower().translate(_SEPARATORS)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _BLOCK)
        end = len(text) if end < 0 else end
        yield text[at:end].replace(_BREAK, b" . ").split()
        at = end


def count_words(docs: DataFrame) -> DataFrame:
    """``lang`` and the number ``n`` of all its words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found[lang] += sum(len(block) - block.count(_BREAK) for block in tokens(text))
        yield pd.DataFrame({"lang": list(found), "n": list(found.values())})

    return docs.mapInPandas(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


class PhraseTrie:
    """A double-array trie over word numbers 0 to ``n_words`` - 1.

    State ``s`` and word ``w`` lead to ``base[s] + w`` if that place's ``check`` is ``s``.  The first
    ``n_words`` places are the phrases of one word.  Phrases can be added, and never move.
    """

    def __init__(self, n_words: int) -> None:
        self.n_words = n_words
        self.check = np.full(2 * n_words + 1, _FREE, np.int32)
        self.check[:n_words] = _ROOT
        self.base = np.full(len(self.check), n_words, np.int32)

    def _grow(self, places: int) -> None:
        self.check = np.concatenate([self.check, np.full(places, _FREE, np.int32)])
        self.base = np.concatenate([self.base, np.full(places, self.n_words, np.int32)])

    def _place(self, parents: np.ndarray, words: np.ndarray, bases: np.ndarray) -> None:
        self.base[parents] = bases
        self.check[bases + words] = parents

    def add(self, parents: np.ndarray, words: np.ndarray) -> None:
        """Add the phrases that continue state ``parents[i]`` with ``words[i]``; no parent may have children yet."""
        order = np.lexsort((words, parents))
        parents, words = parents[order].astype(np.int64), words[order].astype(np.int64)
        rng = np.random.default_rng(len(parents))
        heads, starts, sizes = np.unique(parents, return_index=True, return_counts=True)
        for i in np.flatnonzero(sizes > _CROWD)[np.argsort(-sizes[sizes > _CROWD], kind="stable")]:
            own = words[starts[i] : starts[i] + sizes[i]]
            tries = rng.integers(self.n_words, len(self.check) - self.n_words, _TRIES)
            # Most places fail at one of the first words.
            for word in own:
                tries = tries[self.check[tries + word] == _FREE]
            if len(tries):
                base = tries[0]
            else:
                # Only new places are surely free.
                base = len(self.check)
                self._grow(self.n_words + 1)
            self._place(np.full(len(own), heads[i]), own, np.full(len(own), base))
        left = np.repeat(sizes <= _CROWD, sizes)
        parents, words = parents[left], words[left]
        self._grow(2 * len(parents))
        while len(parents):
            _, group = np.unique(parents, return_inverse=True)
            bases = rng.integers(self.n_words, len(self.check) - self.n_words, group.max() + 1)[group]
            places = bases + words
            claim = np.full(len(self.check), _FREE, np.int32)
            claim[places] = group
            lost = np.bincount(group, (self.check[places] != _FREE) | (claim[places] != group))[group] > 0
            self._place(parents[~lost], words[~lost], bases[~lost])
            parents, words = parents[lost], words[lost]
            self._grow(len(parents))

    def advance(self, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a phrase of ``length`` words begins, and the states it leads to.

        ``text`` has word numbers, and ``n_words`` for everything that is in no phrase.
        """
        at = np.flatnonzero(text < self.n_words)
        state = text[at]
        for i in range(1, length):
            inside = at + i < len(text)
            at, state = at[inside], state[inside]
            after = self.base[state] + text[at + i]
            found = self.check[after] == state
            at, state = at[found], after[found]
        return at, state

    def spell(self, state: int) -> list[int]:
        """The word numbers of the phrase that leads to a state."""
        word_numbers = []
        while (parent := self.check[state]) != _ROOT:
            word_numbers.append(int(state - self.base[parent]))
            state = parent
        return [int(state), *reversed(word_numbers)]


class WordBlock:
    """Consecutive words of many texts, with ``.`` after each piece and text.

    The first ``seen`` words ended the block before, and phrases that end there were counted with it.
    """

    def __init__(self, words: list[bytes], langs: list[str], seen: int) -> None:
        self.words, self.langs, self.seen = words, langs, seen
        self.word, vocabulary = pd.factorize(np.array(words, object))
        self.lang, names = pd.factorize(np.array(langs, object))
        inside = np.array([w != _BREAK for w in vocabulary])[self.word]
        mixed = pd.util.hash_array(vocabulary, categorize=False)[self.word] + pd.util.hash_array(names, categorize=False)[self.lang]
        #: 32 bits for each word and language; 0 for the end of a piece.
        self.hashes = np.where(inside, mixed >> np.uint64(32) | np.uint64(1), np.uint64(0)).astype(np.uint32)


def places(hashes: np.ndarray, busy: list[np.ndarray], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the places where a phrase begins that may be frequent, and its bucket.

    ``hashes`` are those of a ``WordBlock``; ``busy`` has the full buckets of the first lengths.  One more length
    follows, if there is one.
    """
    hashes = hashes.astype(np.uint64)
    phrase, possible = hashes, hashes > 0
    for length in range(1, min(len(busy) + 1, MOST_WORDS) + 1):
        at = np.flatnonzero(possible)
        mixed = phrase[at] * np.uint64(0xD6E8FEB86659FD93)
        bucket = ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - bits)).astype(np.int64)
        if length <= len(busy):
            full = busy[length - 1][bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1 > 0
            at, bucket = at[full], bucket[full]
        yield at, bucket
        possible = np.zeros(len(possible), bool)
        possible[at] = True
        possible = possible[:-1] & possible[1:]
        phrase = phrase[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[length:]


def word_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[WordBlock]:
    """The words of all texts in blocks of bounded size."""
    words: list[bytes] = []
    langs: list[str] = []
    seen = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            for part in chain(tokens(text), [[_BREAK]]):
                words += part
                langs += [lang] * len(part)
                if len(words) > _BLOCK:
                    yield WordBlock(words, langs, seen)
                    # A phrase can begin in one block and end in the next.
                    words, langs = words[1 - MOST_WORDS :], langs[1 - MOST_WORDS :]
                    seen = len(words)
    if len(words) > seen:
        yield WordBlock(words, langs, seen)


def hash_words(docs: DataFrame) -> DataFrame:
    """Store the hashes of all words in blocks, ``seen, hashes``, so that later passes need no text.

    A row is large, so the table is read in a session of its own that hands Python few rows at once.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in word_blocks(batches):
            yield pd.DataFrame({"seen": [block.seen], "hashes": [block.hashes.tobytes()]})

    path = work_path(docs.sparkSession, "hashed-words")
    docs.mapInPandas(encode, "seen long, hashes binary").write.parquet(path)
    reader = docs.sparkSession.newSession()
    reader.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", _BLOCKS_READ)
    return reader.read.parquet(path)


def busy_buckets(hashed: DataFrame, busy: list[np.ndarray], bits: int, least: int) -> np.ndarray:
    """One bit for each bucket: whether the phrases one word longer than those of ``busy`` fill it with ``least`` occurrences.

    A task counts in an array and sends its filled blocks, so no phrase is a row here.  Counts stop at ``least`` (255 at most).
    There is one task for each core, as each sends an array of the same size.
    """
    hashed = hashed.coalesce(hashed.sparkSession.sparkContext.defaultParallelism)
    held = hashed.sparkSession.sparkContext.broadcast(busy)
    enough, length = min(least, 255), len(busy) + 1
    schema = "block int, counts binary"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            for seen, data in zip(batch["seen"], batch["hashes"], strict=True):
                *_, (at, bucket) = places(np.frombuffer(data, np.uint32), held.value, bits)
                found, n = np.unique(bucket[at + length > seen], return_counts=True)
                counts[found] = np.minimum(counts[found] + n, enough)
        table = counts.reshape(_BUCKET_BLOCKS, -1)
        filled = np.flatnonzero(table.any(axis=1))
        for i in range(0, len(filled), _BLOCKS_SENT):
            blocks = filled[i : i + _BLOCKS_SENT]
            yield pd.DataFrame({"block": blocks, "counts": [table[b].tobytes() for b in blocks]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"], batch["counts"], strict=True):
                both = sums.get(block, 0) + np.frombuffer(data, np.uint8).astype(np.uint16)
                sums[block] = np.minimum(both, enough).astype(np.uint8)
        for block, counts in sums.items():
            yield pd.DataFrame({"block": [block], "counts": [np.packbits(counts >= enough).tobytes()]})

    full = np.zeros((_BUCKET_BLOCKS, (1 << bits) // _BUCKET_BLOCKS // 8), np.uint8)
    for row in hashed.mapInPandas(count, schema).repartition("block").mapInPandas(add, schema).collect():
        full[row.block] = np.frombuffer(row.counts, np.uint8)
    return full.reshape(-1)


def count_phrases(docs: DataFrame, busy: list[np.ndarray], bits: int) -> DataFrame:
    """``lang``, ``phrase`` and occurrences ``a`` of the phrases of all lengths in ``busy`` buckets."""
    held = docs.sparkSession.sparkContext.broadcast(busy)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in word_blocks(batches):
            # Phrases are numbered within the block by the number of all but the last word, and the last word.
            number = block.lang
            for length, (at, _) in enumerate(places(block.hashes, held.value, bits), 1):
                own, distinct = pd.factorize(number[at] << 32 | block.word[at + length - 1])
                n = np.bincount(own, at + length > block.seen, len(distinct)).astype(np.int64)
                start = np.zeros(len(distinct), np.int64)
                start[own] = at
                number = np.zeros(len(block.words), np.int64)
                number[at] = own
                start, n = start[n > 0], n[n > 0]
                for i in range(0, len(start), _FLUSH):
                    some = start[i : i + _FLUSH].tolist()
                    phrases = [b" ".join(block.words[j : j + length]) for j in some]
                    yield pd.DataFrame({"lang": [block.langs[j] for j in some], "phrase": phrases, "n": n[i : i + _FLUSH]})

    counts = docs.mapInPandas(count, "lang string, phrase binary, n long")
    return counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("a"))


def mine_group(docs: DataFrame, n_words: int, least: int) -> DataFrame:
    """``lang``, ``words`` and occurrences ``a`` of all phrases of one to four words with at least ``least`` in texts of about ``n_words``."""
    bits = min(max((n_words // 4).bit_length(), _LEAST_BUCKET_BITS), _MOST_BUCKET_BITS)
    hashed = hash_words(docs)
    busy: list[np.ndarray] = []
    for _ in range(MOST_WORDS):
        busy.append(busy_buckets(hashed, busy, bits, least))
    return count_phrases(docs, busy, bits).filter(F.col("a") >= least).select("lang", F.split("phrase", " ").alias("words"), "a")


def language_groups(sizes: dict[str, int], most: int = GROUP_WORDS) -> list[list[str]]:
    """Languages in groups of at most ``most`` words of text; a larger language is a group by itself."""
    groups: list[list[str]] = []
    room = 0
    for lang, size in sorted(sizes.items()):
        if not groups or size > room:
            groups.append([])
            room = most
        groups[-1].append(lang)
        room -= size
    return groups


def rank_phrases(phrases: DataFrame, totals: DataFrame, top: int = TOP) -> DataFrame:
    """Score phrases by their weakest cut, drop those that a longer one absorbs, and rank the rest per language.

    ``phrases`` has ``lang``, ``words`` and ``a``, single words included; ``totals`` has ``lang`` and ``n``.
    """
    known = phrases.select("lang", F.array_join("words", " ").alias("phrase"), "words", "a")
    long = known.filter(F.size("words") > 1)

    def part(start: Callable, size: Callable) -> F.Column:
        return F.array_join(F.slice("words", start, size), " ")

    cuts = long.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.size("words") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # Decimals, as the product can pass 64 bits.
    score = F.expr(f"cast({SCORE_SCALE} as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    weakest = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.array_join(F.slice("words", start, size), " "))))
    held = long.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    held = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    absorbed = F.expr(f"cast(100 as decimal(3, 0)) * cast(longer as decimal(19, 0)) >= cast({ABSORBED_PERCENT} as decimal(3, 0)) * cast(a as decimal(19, 0))")
    kept = weakest.join(held, ["lang", "phrase"], "left").filter(~F.coalesce(absorbed, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases: ``a`` occurrences, those of the parts of the weakest cut (``l``, ``r``), all words ``n``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    totals = stored(count_words(texts), "words")
    sizes = dict(totals.collect())
    groups = [
        mine_group(texts.filter(F.col("lang").isin(langs)), sum(sizes[lang] for lang in langs), least) for langs in language_groups(sizes) or [[]]
    ]
    return rank_phrases(stored(reduce(DataFrame.unionByName, groups), "phrases"), totals, top)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the ``documents`` table."""
    return collocations(documents(spark, data_dir))
