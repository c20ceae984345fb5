"""Removing lines that repeat earlier lines, exactly or nearly, across documents.

Lines are ordered by document id and place.  A line goes when an earlier one has a set
of words with a Jaccard similarity of at least 0.8, which includes exact copies.

Lines with the same set are collapsed first.  The distinct words of each line, its tokens,
are then put in order of rarity, and two similar lines must share one of the rarest, the
prefix.  Rarity comes from a hashed count table of fixed size, built from all lines.

A line needs only one earlier match to go.  So each line is first compared with the earliest
ones that share a few minimum hashes, which settles the members of big families.  Only the
lines that this leaves are looked up among all others with a common prefix token.  There,
sizes, positions and parity bits of the whole sets tell most lines apart, so hardly any pair
is left to verify on its words.

Defined results: lines without a word stay; a null text stays null; rows without an id
stay as they are and are not compared; rows that share an id count as one document; an
empty table gives an empty result; other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.hashed_counts import bucket, hashed_counts
from tessera.llm.text_hashes import line_words, mixed
from tessera.llm.words import SPACES, documents, stored_small, word_hashes
from tessera.operators.sizing import BROADCAST_MAX_ROWS, materialize

SIMILAR_PCT = 80
_WORD = r"[^\x20\x09-\x0D]"
_PLACE = ["doc", "line_no"]
_U = np.uint64
_FAMILY_KEYS = 3  # each of two minimum hashes
_ODD = np.random.default_rng(77).integers(1, 2**63, 2 * _FAMILY_KEYS, dtype=np.uint64) * _U(2) + _U(1)
_SIGNED = ("doc long, line_no int, k1 long, k2 long, n int, p0 long, p1 long, family array<long>, prefix array<int>")


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word, and its place."""
    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").alias("doc"), F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
    return rows.where(F.ltrim("line", F.lit(SPACES)) != "")


def _words_of_lines(texts: pa.Array) -> Iterator[np.ndarray]:
    for hashes, *_ in line_words(texts):
        yield hashes


def _signer(rarity: np.ndarray):
    """Per line with a word: its place, a key of its set of words, the size of the set,
    parity bits, keys that near copies are likely to share, and its prefix."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for hashes, line, row, number in line_words(batch.column(1)):
                if not len(hashes):
                    continue
                # rare words first, equal ones side by side
                tokens = (rarity[bucket(hashes)].astype(_U) << _U(56)) | (hashes >> _U(8))
                order = np.lexsort((tokens, line))
                tokens, line = tokens[order], line[order]
                new = np.append(True, (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1]))
                tokens, line = tokens[new], line[new]
                first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
                n = np.diff(np.append(first, len(line)))
                lines = line[first]

                keys = [np.add.reduceat(mixed(tokens ^ _U(salt)), first) for salt in (0x51, 0xA7C3)]
                spread = mixed(tokens)
                bit = _U(1) << (spread & _U(63))
                side = (spread >> _U(6)) & _U(1)
                parities = [np.bitwise_xor.reduceat(np.where(side == k, bit, _U(0)), first) for k in (0, 1)]
                least = [np.minimum.reduceat(spread * odd, first) for odd in _ODD]
                family = np.stack([mixed(a + mixed(b + _U(i))) for i, (a, b) in enumerate(zip(least[::2], least[1::2]))], 1)

                held = n - -(-SIMILAR_PCT * n // 100) + 1
                leading = np.arange(len(tokens)) - np.repeat(first, n) < np.repeat(held, n)
                ends = np.append(0, np.cumsum(held)).astype(np.int32)
                yield pa.record_batch({
                    "doc": pa.array(ids[row[lines]], pa.int64()), "line_no": pa.array(number[lines], pa.int32()),
                    "k1": pa.array(keys[0].view(np.int64)), "k2": pa.array(keys[1].view(np.int64)), "n": pa.array(n, pa.int32()),
                    "p0": pa.array(parities[0].view(np.int64)), "p1": pa.array(parities[1].view(np.int64)),
                    "family": pa.ListArray.from_arrays(
                        pa.array(np.arange(len(n) + 1, dtype=np.int32) * _FAMILY_KEYS), pa.array(family.ravel().view(np.int64))),
                    "prefix": pa.ListArray.from_arrays(
                        pa.array(ends), pa.array((spread[leading] >> _U(32)).astype(np.uint32).view(np.int32)))})
    return sign


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of places that share a token and may be similar, the later one open.

    Rows come sorted by token and size, so that the partners of a line stand next to it;
    those that later batches may still need are kept."""
    kept: dict[str, np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        now = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
        old = len(kept["n"]) if kept else 0
        r = {c: np.concatenate((kept[c], v)) if kept else v for c, v in now.items()}
        token, n, size = r["token"], r["n"].astype(np.int64), len(r["n"])

        def near(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (token[low] == token[high]) & (100 * n[low] >= SIMILAR_PCT * n[high])

        def similar(low: np.ndarray, high: np.ndarray) -> pa.RecordBatch | None:
            both = n[low] + n[high]
            apart = sum(np.bitwise_count((r[p][low] ^ r[p][high]).view(_U)).astype(np.int64) for p in ("p0", "p1"))
            fits = (100 + SIMILAR_PCT) * apart <= (100 - SIMILAR_PCT) * both
            low, high, both = low[fits], high[fits], both[fits]
            left = np.minimum(n[low] - r["at"][low], n[high] - r["at"][high])
            fits = (100 + SIMILAR_PCT) * left >= SIMILAR_PCT * both
            low, high = low[fits], high[fits]
            swap = (r["doc"][low] > r["doc"][high]) | ((r["doc"][low] == r["doc"][high]) & (r["line_no"][low] > r["line_no"][high]))
            early, late = np.where(swap, high, low), np.where(swap, low, high)
            fits = r["open"][late] & ((r["doc"][early] != r["doc"][late]) | (r["line_no"][early] != r["line_no"][late]))
            early, late = early[fits], late[fits]
            return pa.record_batch({"doc": r["doc"][early], "line_no": r["line_no"][early],
                                    "late_doc": r["doc"][late], "late_no": r["line_no"][late]}) if len(early) else None

        # open lines against all smaller ones, then against larger ones that are not open
        high = old + np.flatnonzero(r["open"][old:])
        low = high - 1
        while len(high):
            fits = low >= 0
            low, high = low[fits], high[fits]
            fits = near(low, high)
            low, high = low[fits], high[fits]
            if found := similar(low, high):
                yield found
            low = low - 1
        low = np.flatnonzero(r["open"])
        high = np.maximum(low + 1, old)
        while len(low):
            fits = high < size
            low, high = low[fits], high[fits]
            fits = near(low, high)
            low, high = low[fits], high[fits]
            closed = ~r["open"][high]
            if found := similar(low[closed], high[closed]):
                yield found
            high = high + 1
        wanted = (token == token[-1]) & (100 * n >= SIMILAR_PCT * n[-1])
        kept = {c: v[wanted] for c, v in r.items()}


def _matched(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The places ``late`` of pairs whose sets of words are similar."""
    pairs = materialize(pairs)
    wanted = stored_small(pairs.select("early.*").union(pairs.select("late.*")).distinct())
    sets = materialize(_lines(docs).join(wanted, _PLACE).select(
        F.struct(*_PLACE).alias("place"), F.array_distinct(word_hashes(F.col("line"))).alias("w")))
    both = (pairs.join(sets.select(F.col("place").alias("early"), F.col("w").alias("x")), "early")
            .join(sets.select(F.col("place").alias("late"), F.col("w").alias("y")), "late"))
    both = both.select("late", F.size("x").alias("n"), F.size("y").alias("m"), F.size(F.array_intersect("x", "y")).alias("shared"))
    return materialize(both.where(100 * F.col("shared") >= SIMILAR_PCT * (F.col("n") + F.col("m") - F.col("shared")))
                       .select("late.*").distinct())


def _near_copies(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Places of the signed ``lines`` of ``docs`` that are similar to an earlier one."""
    place = F.struct(*_PLACE)
    line = F.struct(*_PLACE, "n", "p0", "p1")
    likely = (lines.select(line.alias("y"), F.explode("family").alias("key"))
              .withColumn("x", F.min("y").over(Window.partitionBy("key")))
              .select(*[F.struct(*[F.col(f"{side}.{c}") for c in _PLACE]).alias(name) for side, name in (("x", "early"), ("y", "late"))], "x", "y")
              .where("early < late"))
    apart = sum(F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in ("p0", "p1"))
    both = F.col("x.n") + F.col("y.n")
    likely = likely.where((100 + SIMILAR_PCT) * apart <= (100 - SIMILAR_PCT) * both)
    first = _matched(likely.select("early", "late").distinct(), docs)

    settled = stored_small(first.withColumn("settled", F.lit(True)))
    tokens = (lines.join(settled, _PLACE, "left")
              .select(*_PLACE, "n", "p0", "p1", F.col("settled").isNull().alias("open"), F.posexplode("prefix").alias("at", "token")))
    pairs = (tokens.repartition("token").sortWithinPartitions("token", "n")
             .mapInArrow(_alike, "doc long, line_no int, late_doc long, late_no int").distinct())
    pairs = pairs.select(place.alias("early"), F.struct(F.col("late_doc").alias("doc"), F.col("late_no").alias("line_no")).alias("late"))
    return first.union(_matched(pairs, docs))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc`` and ``removed``, the ascending numbers (from 0) of the lines that
    repeat earlier ones, for each document that has any."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    counts = hashed_counts(docs.select("text"), _words_of_lines)
    rarity = np.minimum(255, 8 * np.log2(np.maximum(1, counts))).astype(np.uint8)
    same = Window.partitionBy("k1", "k2").orderBy(*_PLACE)
    lines = materialize(docs.mapInArrow(_signer(rarity), _SIGNED)
                        .withColumn("copy", F.rank().over(same) > 1).withColumn("nth", F.row_number().over(same))
                        .select(*_PLACE, "copy", "nth", "n", "p0", "p1", *[F.when(F.col("nth") == 1, F.col(c)).alias(c) for c in ("family", "prefix")]))
    near = _near_copies(lines.where("nth = 1"), docs)
    return (lines.where("copy").select(*_PLACE).union(near)
            .groupBy("doc").agg(F.sort_array(F.collect_set("line_no")).alias("removed")))


def _without(text: str, removed: str) -> Column:
    """``text`` without the lines whose ascending numbers are in ``removed``: the
    stretches between them, each taken in one piece."""
    def joined(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda i: i + 1))
        between = F.arrays_zip(starts.alias("start"), F.concat(F.col(removed), F.array(F.size(lines))).alias("end"))
        return F.array_join(F.flatten(F.transform(between, lambda b: F.slice(lines, b["start"] + 1, b["end"] - b["start"]))), "\n")

    # an array of one item, so that the text is split once and not for every stretch
    return F.get(F.transform(F.array(F.split(text, "\n")), joined), F.lit(0))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and ``n_chars``,
    where there is one, set to its new length.  A document that loses all its
    lines goes."""
    gone = materialize(repeated_lines(docs)).select(F.col("doc").alias("_doc"), F.col("removed").alias("_removed"))
    # few line numbers go to the texts, so that the texts need no shuffle
    if gone.agg(F.coalesce(F.sum(F.size("_removed")), F.lit(0))).first()[0] <= BROADCAST_MAX_ROWS:
        gone = F.broadcast(gone)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(
        gone, F.col("row.doc_id") == F.col("_doc"), "left")
    text = F.when(F.col("_doc").isNull(), F.col("row.text")).otherwise(_without("row.text", "_removed"))
    rows = rows.select("row", text.alias("text"), F.col("_doc").isNotNull().alias("changed"))
    rows = rows.where(~F.col("changed") | F.col("text").rlike(_WORD))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text")).otherwise(F.col("row.n_chars"))
           if "n_chars" in docs.columns else None}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many lines it has and which of them repeat earlier ones."""
    docs = documents(spark, folder)
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long")
    none = F.array().cast("array<int>")
    found = docs.select("doc_id", lines.alias("n_lines")).join(repeated_lines(docs), F.col("doc_id") == F.col("doc"), "left")
    return found.select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
                        F.coalesce("removed", none).alias("removed"))
