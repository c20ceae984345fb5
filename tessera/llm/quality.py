"""Quality filtering by weak supervision.

Simple rules look at a text and each votes "good", votes "bad" or abstains.  No
rule is trusted outright: expectation-maximisation estimates from all documents
how often each rule is right, and a document is kept when the posterior
probability that it is good, given its votes, is at least one half.

Only the counts of the vote patterns leave the executors: with seven rules there
are at most 3**7 patterns, however many documents there are.

Defined results: a null or blank text has no words, and fails the base limits;
repeated rows are judged alike; an empty table gives an empty result; columns
besides the id and the text may have any name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import documents, words
from tessera.operators.sizing import materialize

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
SYMBOLS = "#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _removed(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _measured(rows: DataFrame) -> DataFrame:
    """``row`` and ``text`` become ``row`` and the measures that the rules use."""
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = rows.select("row", text.alias("text"), words(text).alias("w"))
    hashed = hashed.select("row", "text", F.transform("w", lambda x: F.xxhash64(x)).alias("w"))
    n = F.size("w")
    windows = F.transform(F.slice("w", F.lit(1), F.greatest(n - 2, F.lit(0))),
                          lambda h, i: F.xxhash64(h, F.get("w", i + 1), F.get("w", i + 2)))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = hashed.select("row", "text", n.cast("long").alias("n_words"), windows.alias("windows"),
                            lines.alias("lines"))
    # windows sorted by content stand next to their repeats
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = counted.select(
        "row", "n_words",
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        _removed(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _removed(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        _removed(F.col("text"), ".,;?").cast("long").alias("n_stops"),
        _removed(F.col("text"), "!").cast("long").alias("n_shouts"),
        F.when(repeats, placed).alias("placed"))
    again = F.filter("placed", lambda x, i: F.coalesce(x["h"] == F.get("placed", i - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("placed", i + 1)["h"], F.lit(False)))
    covered = F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return counted.withColumn("n_repeat_words",
                              F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")).drop("placed")


def _votes() -> Column:
    """One vote per rule: 1 good, -1 bad, 0 abstains.  Six rules look for a
    fault and abstain without it; the last looks for ordinary sentences."""
    c = F.col
    per_word = lambda name: c(name) / F.greatest(c("n_words"), F.lit(1))
    per_char = lambda count: count / F.greatest(c("word_chars"), F.lit(1))
    bad_if = lambda fault: F.when(fault, -1).otherwise(0)
    length = c("word_chars") / F.greatest(c("n_words"), F.lit(1))
    marks, capitals = per_char(c("n_symbols") + c("n_shouts")), per_char(c("n_capitals"))
    sentences = per_word("n_stops").between(0.02, 0.6) & length.between(2.5, 12) & (marks < 0.03) & (capitals < 0.2)
    return F.array(
        bad_if(per_word("n_symbols") > 0.2), bad_if(per_word("n_shouts") > 0.3), bad_if(marks > 0.06),
        bad_if(capitals > 0.4), bad_if(per_word("n_repeat_words") > 0.4),
        bad_if(c("n_dup_lines") > 0.3 * c("n_lines")),
        F.when(sentences, 1).when(per_word("n_stops") < 0.005, -1).otherwise(0))


# Imagined documents that steady each rule: how many good (True) and bad (False) ones get
# each vote.  A rule that looks for a fault mostly abstains on good documents.
_FAULT_RULE = {(True, 1): 0.1, (True, -1): 0.1, (True, 0): 9.8, (False, 1): 0.1, (False, -1): 4.0, (False, 0): 5.9}
_SENTENCE_RULE = {(True, 1): 8.0, (True, -1): 0.1, (True, 0): 1.9, (False, 1): 1.0, (False, -1): 3.0, (False, 0): 6.0}
_RULES = [_FAULT_RULE] * 6 + [_SENTENCE_RULE]


def estimate_accuracies(patterns: list[tuple[list[int], int]], max_rounds: int = 500) -> tuple[float, list[dict]]:
    """Expectation-maximisation over counted vote patterns.

    Returns the share of good documents and, per rule, the probability of each
    vote on good and on bad documents: ``{(is_good, vote): p}``.
    """
    share, accuracy = 0.8, [{k: v / 10 for k, v in rule.items()} for rule in _RULES]
    for _ in range(max_rounds):
        docs = {True: 10.0, False: 10.0}
        seen = [dict(rule) for rule in _RULES]
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-_log_odds(votes, share, accuracy)))
            for is_good, part in ((True, n * p), (False, n * (1 - p))):
                docs[is_good] += part
                for counts, v in zip(seen, votes):
                    counts[is_good, v] += part
        after = [{k: v / docs[k[0]] for k, v in counts.items()} for counts in seen]
        moved = max([0.0] + [abs(new[k] - old[k]) for new, old in zip(after, accuracy) for k in new])
        share, accuracy = docs[True] / (docs[True] + docs[False]), after
        if moved < 1e-9:
            break
    return share, accuracy


def _log_odds(votes: list[int], share: float, accuracy: list[dict]) -> float:
    odds = math.log(share / (1 - share)) + sum(_weight(a, v) for v, a in zip(votes, accuracy))
    return max(-500.0, min(500.0, odds))


def _weight(accuracy: dict, vote: int) -> float:
    """What a rule's vote adds to the log odds that a document is good."""
    return math.log(accuracy[True, vote] / accuracy[False, vote])


def _judged(rows: DataFrame) -> DataFrame:
    """``row``, the measures, ``base_failed``, ``p_good`` and ``kept``."""
    seen = materialize(_measured(rows).withColumn("votes", _votes()))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    patterns = [(list(r["votes"]), r["n"]) for r in seen.groupBy("votes").agg(F.count("*").alias("n")).collect()]
    share, accuracy = estimate_accuracies(patterns)
    odds = F.lit(math.log(share / (1 - share)))
    for i, a in enumerate(accuracy):
        odds = odds + (F.when(F.col("votes")[i] > 0, _weight(a, 1)).when(F.col("votes")[i] < 0, _weight(a, -1))
                       .otherwise(_weight(a, 0)))
    p_good = 1 / (1 + F.exp(-odds))
    return (seen.withColumn("base_failed", base_failed).withColumn("p_good", p_good)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: its measures, whether it fails the base limits (under 50
    words, or over half of them inside repeated three-word runs), the posterior
    probability that it is good, and whether it is kept."""
    judged = _judged(docs.select(F.struct("doc_id").alias("row"), "text"))
    return judged.select("row.doc_id", *_COUNTS, "base_failed", "kept", "p_good")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, unchanged."""
    judged = _judged(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"))
    return judged.where("kept").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts of every document."""
    return quality_verdicts(documents(spark, folder))
