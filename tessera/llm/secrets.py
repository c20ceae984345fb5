"""Secrets in texts: credentials by pattern and random-looking strings by entropy.

Three patterns find assignments such as ``password = ...``, access keys and long hex
strings.  Beyond them, every other long string of one character class is scored by
the Shannon entropy of a window that slides over it.  The window keeps a count per
character, and each step only changes the counts of the characters that enter and
leave.  Strings that match an allow-list of placeholders are passed over, and so are
strings that a pattern has already reported.

Positions are code points, the end exclusive.

Defined results: a null or empty text has no spans, and the digest of the empty
string; equal texts give equal spans; an empty table gives an empty result; other
columns may have any name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import documents

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
MIN_ASSIGNED = 8

# Per character class: its characters, what a string of less than 24 must have to be
# looked at (longer ones may be anything), and the entropy, in bits, of random-looking
# windows of 16 and of 24 characters.
SHORT, WINDOW = 16, 24
CLASSES = {
    "hex": ("0123456789abcdef", ("0-9", "a-f"), 2.9, 3.0),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", ("0-9", "a-z", "A-Z"), 3.5, 3.9),
}
# Placeholders in documentation, alphabets and UUIDs.
ALLOWED = (r"(?i)example|placeholder|x{8}|0123456789|abcdefgh"
           r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")

_SPAN = "struct<kind:string,at:int,till:int,found:string>"


def _spans(kind: str, text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost matches of ``pattern`` with their places.  The text between
    matches, from a split by the same pattern, tells how far apart they are."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("all"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        at = done["at"] + F.length(part["gap"])
        till = at + F.coalesce(F.length(part["all"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), at.alias("at"), till.alias("till"), part["value"].alias("found"))
        return F.struct(till.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # the last part has no match after it
    spans = F.filter(F.aggregate(parts, start, step, lambda done: done["spans"]), lambda s: s["found"].isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _top_entropy(found: Column, characters: str, window: int) -> Column:
    """The highest entropy, in bits, of any window of ``found``."""
    codes = F.transform(F.split(found, ""), lambda c: F.instr(F.lit(characters), c))
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    # a character enters as its number and leaves, a window later, as the negative of it
    left = F.slice(F.concat(F.array_repeat(F.lit(0), window), codes), F.lit(1), F.length(found))
    moves = F.flatten(F.transform(F.arrays_zip(codes.alias("new"), left.alias("old")), lambda c: F.when(
        c["old"] == 0, F.array(c["new"])).otherwise(F.array(c["new"], -c["old"]))))
    start = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0).alias("n"),
                     F.lit(0.0).alias("sum"), F.lit(0.0).alias("top"))

    def step(a: Column, move: Column) -> Column:
        place, sign = F.abs(move) - 1, F.signum(move).cast("int")
        before, n = F.get(a["counts"], place), a["n"] + sign
        total = a["sum"] + F.get(weight, before + sign) - F.get(weight, before)
        entropy = F.when(n == window, F.lit(math.log2(window)) - total / window).otherwise(0.0)
        return F.struct(F.transform(a["counts"], lambda c, i: F.when(i == place, c + sign).otherwise(c)).alias("counts"),
                        n.alias("n"), total.alias("sum"), F.greatest(a["top"], entropy).alias("top"))

    return F.aggregate(moves, start, step, lambda a: a["top"])


def _random_strings(text: Column) -> Column:
    """Strings of one class with a random-looking window."""
    def of_class(characters: str, kinds: tuple[str, ...], least_short: float, least: float) -> list[Column]:
        one = "[" + characters.replace("-", r"\-") + "]"
        has = "".join(f"(?={one}*[{kind}])" for kind in kinds)
        tests = ((rf"(?<!{one}){has}{one}{{{SHORT},{WINDOW - 1}}}(?!{one})", SHORT, least_short),
                 (rf"(?<!{one}){one}{{{WINDOW},}}", WINDOW, least))
        return [F.filter(_spans("entropy", text, pattern), lambda s: ~s["found"].rlike(ALLOWED) & (
            _top_entropy(s["found"], characters, window) >= limit)) for pattern, window, limit in tests]

    return F.array_distinct(F.concat(*[spans for c in CLASSES.values() for spans in of_class(*c)]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and two arrays of (kind, at, till, found): ``base`` with what
    the patterns find, by place, and ``more`` with random-looking strings."""
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", F.filter(_spans("assign", text, ASSIGN, 2),
                                                  lambda s: F.length(s["found"]) >= MIN_ASSIGNED).alias("assign"),
                       _spans("access", text, ACCESS).alias("access"), _spans("hex", text, HEX).alias("hex"),
                       _random_strings(text).alias("more"))
    # kinds in this order where they start together
    order = F.create_map(*[F.lit(x) for pair in (("assign", 0), ("access", 1), ("hex", 2), ("entropy", 3)) for x in pair])
    by_place = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["at"].alias("at"), order[s["kind"]].alias("rank"), s["till"].alias("till"), s.alias("span")))), lambda s: s["span"])
    rows = rows.select("doc_id", F.concat("assign", "access", "hex").alias("base"), "more")
    new = F.filter("more", lambda s: ~F.exists("base", lambda b: (b["at"] < s["till"]) & (s["at"] < b["till"])))
    return rows.select("doc_id", by_place(F.col("base")).alias("base"), new.alias("more")).select(
        "doc_id", "base", "more", by_place(F.concat("base", "more")).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: pattern matches by kind, the SHA-256 of their places, and
    the places of all spans as ``kind:start:end``."""
    placed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["at"].cast("string"), s["till"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_spans(documents(spark, folder)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(placed(F.col("base")), 256).alias("base_sha256"), placed(F.col("spans")).alias("spans"))
