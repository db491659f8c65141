"""Personal data and secrets in texts, replaced by made-up values of the same kind.

A replacement follows from a secret key and the value itself, so a value gets the same one wherever it
occurs.  It keeps the format: digits stay digits, letters stay letters of their case, and punctuation
stays.  Names become names of the same gender and script.  No two values share a replacement, and no
replacement is a value that occurs in the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import documents, let, stored

_IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"
_CARD = r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])"
_SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: What can follow a phone number after a blank and is no further group of it.
_OTHER = rf"(?!{_IP}|{_CARD}(?! \d)|{_SSN}|\d{{3}}-\d{{3}}-\d{{4}}(?!\w))"
#: A phone number ends with a whole group, not within digits joined by dots or hyphens.
_END = r"(?!\w|[.-]\d)"
_PHONES = [
    # North America, with the country code
    r"(?<![\w+])(?<!\d[.-])\+?1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
    # other countries, in groups of any length
    r"(?<!\w)\+(?=(?:[ ().-]{0,3}\d){8})\d{1,3}[ .-]?(?:\(0\) ?)?\(?\d{1,12}\)?(?:[ .]" + _OTHER + r"\d{2,12}|-\d{1,12}){0,5}",
    # national, in short groups
    r"(?<![\w+])(?=(?:[ ().+-]{0,3}\d){9})\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .]" + _OTHER + r"\d{2,4}|-\d{1,4}){1,5}",
    r"\(\d{3}\) ?\d{3}-?\d{4}",
    # national, unbroken or after an area code; ten digits from 1 on are left, as they are mostly times in seconds
    r"(?<![\w+])(?<!\d[.-])(?:[2-9]\d{9}|0\d{8,11}|(?:0\d{2,4}[ /-]|\(0\d{1,4}\) ?)\d{5,8}|\d{3}[ -]\d{7})",
]
#: Kinds of values in the order in which they are looked for.  No part can backtrack over a long run of letters.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]++@[\w-]++(?:\.[\w-]++)+",
    "secret": r"""(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b\s?[=:]\s?["']?)[\w+/=-]{8,}+|\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})\b""",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": _IP,
    "card": _CARD,
    "ssn": _SSN,
    "phone": f"(?:{'|'.join(_PHONES)}){_END}",
    "name": r"\b(?:Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?|(?:Господин|Госпожа|г-н|г-жа) \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: First and last names by gender and script.
NAMES = {
    ("male", "latin"): (["James", "Martin", "Lucas", "Peter", "Simon", "Oscar", "Victor", "Adrian"], ["Miller", "Weber", "Moreau", "Santos", "Fischer", "Carter", "Lambert", "Romero"]),
    ("female", "latin"): (["Anna", "Clara", "Julia", "Laura", "Sofia", "Emma", "Nora", "Elena"], ["Miller", "Weber", "Moreau", "Santos", "Fischer", "Carter", "Lambert", "Romero"]),
    ("male", "cyrillic"): (["Иван", "Пётр", "Олег", "Антон", "Павел", "Максим"], ["Волков", "Соколов", "Морозов", "Лебедев", "Козлов", "Новиков"]),
    ("female", "cyrillic"): (["Анна", "Мария", "Ольга", "Елена", "Ирина", "Дарья"], ["Волкова", "Соколова", "Морозова", "Лебедева", "Козлова", "Новикова"]),
}
_FEMALE = r"^(?:Mrs|Ms|Frau|Madame|Señora|Госпожа|г-жа)\b"
_TITLE = r"^\S+ "
#: The part of a value that says what it is, such as a country code, and so stays.
HEADS = {
    "secret": r"""^(?i:(?:token|secret|password|passwd|api[_-]?key)\s?[=:]\s?["']?|AKIA|gh[pousr]_)""",
    "phone": r"^\+\d{1,3}(?=[ .(-])",
    "iban": r"^[A-Z]{2}",
}
#: From this attempt on a replacement grows by a character each time, so that every value finds one.
GROWING_ATTEMPT = 8


def kind_of(value: Column) -> Column:
    """The first kind whose pattern the whole value fits."""
    out = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return out


def _reshaped(value: Column, digest: Column) -> Column:
    """The value with each digit and ASCII letter replaced by one of its class that the digest picks."""
    letters = F.split(value, "")
    low_letters = F.when(value.rlike("^[0-9a-f]+$"), 6).otherwise(26)  # hexadecimal values stay so

    def other(c: Column, i: Column) -> Column:
        # Two hexadecimal digits of the digest for each character; long values use it again, shifted.
        pick = F.conv(F.substring(F.sha2(F.concat(digest, F.floor(i / 32).cast("string")), 256), (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")

        def one_of(alphabet: str, size: Column | int) -> Column:
            return F.substring(F.lit(alphabet), pick % size + 1, F.lit(1))

        return (
            F.when(c.rlike("[0-9]"), one_of("0123456789", 10)).when(c.rlike("[a-z]"), one_of("abcdefghijklmnopqrstuvwxyz", low_letters))
            .when(c.rlike("[A-Z]"), one_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 26)).otherwise(c)
        )

    return F.array_join(F.transform(letters, other), "")


def surrogate(value: Column, kind: Column, key: str, attempt: int) -> Column:
    """A replacement of the value's kind and format; each attempt gives another one."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, F.lit(str(attempt)), value), 256)
    number = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

    head = F.lit("")
    for k, pattern in HEADS.items():
        head = F.when(kind == k, F.regexp_extract(value, pattern, 0)).otherwise(head)
    rest = F.substring(value, F.length(head) + 1, F.length(value))
    # Each part of an address stays within 1 to 254; mail goes to a domain that nobody can own.
    ip = F.array_join(F.transform(F.lit([0, 2, 4, 6]), lambda i: (F.conv(F.substring(digest, i * 3 + 1, F.lit(6)), 16, 10).cast("long") % 254 + 1).cast("string")), ".")
    email = F.concat(_reshaped(F.substring_index(value, "@", 1), digest), F.lit("@example."), F.element_at(F.array(*map(F.lit, ["com", "net", "org"])), (number % 3 + 1).cast("int")))
    female, title = value.rlike(_FEMALE), F.regexp_extract(value, _TITLE, 0)
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = F.lit(None).cast("string")
    for (gender, letters), (first, last) in NAMES.items():
        pick = [F.element_at(F.lit(n), (F.shiftright(number, s) % len(n) + 1).cast("int")) for n, s in ((first, 0), (last, 16))]
        # Each further attempt adds an initial, which makes room for more people than the lists have.
        alphabet = "ABCDEFGHIKLMNOPR" if letters == "latin" else "АБВГДЕЗИКЛМНОПРС"
        initials = [
            F.concat(F.substring(F.lit(alphabet), F.conv(F.substring(digest, 20 + i % 40, 1), 16, 10).cast("int") + 1, F.lit(1)), F.lit(". "))
            for i in range(attempt)
        ]
        name = F.when((female == F.lit(gender == "female")) & (script == letters), F.concat(title, pick[0], F.lit(" "), *initials, pick[1])).otherwise(name)
    shaped = F.when(kind == "email", email).when(kind == "ip", ip).otherwise(F.concat(head, _reshaped(rest, digest)))
    return F.when(kind == "name", name).otherwise(F.concat(shaped, F.substring(digest, 1, max(0, attempt - GROWING_ATTEMPT + 1))))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``value``: ``value``, ``kind`` and ``replacement``, all replacements distinct.

    Values whose replacement is taken, or is itself a value of the texts, try again with another
    attempt; each round's losers are a small share of the round before.
    """
    real = stored(values.select("value").distinct().withColumn("kind", kind_of(F.col("value"))), "values")
    open_, done, attempt = real, None, 0
    while True:
        tried = open_.withColumn("replacement", surrogate(F.col("value"), F.col("kind"), key, attempt))
        free = tried.join(real.select(F.col("value").alias("replacement")), "replacement", "left_anti")
        if done is not None:
            free = free.join(done.select("replacement"), "replacement", "left_anti")
        first = Window.partitionBy("replacement").orderBy("value")
        won = stored(free.withColumn("n", F.row_number().over(first)).filter("n = 1").select("value", "kind", "replacement"), "replacements")
        done = won if done is None else done.unionByName(won)
        open_ = stored(open_.join(won.select("value"), "value", "left_anti"), "values")
        if open_.isEmpty():
            return done
        attempt += 1


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """Every document's ``doc_id`` and ``text`` with all detected values replaced, and their ``n_replaced``.

    Null texts stay null.  Rows that agree in id and text get the same result.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = F.regexp_extract_all(F.col("text"), F.lit(ANY), F.lit(0))
    held = stored(docs.select("row_key", found.alias("found")).filter(F.size("found") > 0).dropDuplicates(["row_key"]), "found")
    placed = held.select("row_key", F.posexplode("found").alias("nth", "value"))
    table = assign_surrogates(placed, key)
    new = placed.join(table.select("value", "replacement"), "value")
    lists = new.groupBy("row_key").agg(F.transform(F.array_sort(F.collect_list(F.struct("nth", "replacement"))), lambda x: x["replacement"]).alias("new"))
    joined = docs.join(lists, "row_key", "left")
    # Between two values the text stays as it is.
    pieces = F.split("text", ANY)
    rebuilt = let(pieces, lambda p: F.array_join(F.transform(p, lambda s, i: F.concat(s, F.coalesce(F.get("new", i), F.lit("")))), ""))
    return joined.select("doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(rebuilt).alias("text"), F.coalesce(F.size("new"), F.lit(0)).alias("n_replaced"))


def replace_private_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents without personal data and secrets.

    The key comes from the setting ``spindle.surrogate.key``; without one, replacements can be guessed.
    """
    return replace_private(documents(spark, data_dir), key or spark.conf.get("spindle.surrogate.key", "") or "")
