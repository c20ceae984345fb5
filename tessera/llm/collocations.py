"""Fixed phrases of a corpus: runs of two to four words that occur together far more
often than their parts.

The search goes level by level.  A run of words can only be frequent if the run without
its last word and the run without its first word are, so each level looks at no others;
a bit table of fixed size tells which those are.  Its totals stand under 64-bit ids and
may be too high, never too low.  The runs that remain go into double-array tries, from
which every place of the text is followed at once: all states take a step, those that
accept are counted, and the counts of all parts of the text are added up.

Defined results: a null text has no words; a null language counts as ``und``; phrases do
not cross the marks ``. , ; : ! ?`` or line ends; overlapping occurrences all count;
repeated rows count each time; texts have no length limit; an empty table gives an empty
result; other columns may have any name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_hashes import mixed
from tessera.llm.words import documents
from tessera.operators.sizing import materialize

LONGEST = 4  # words of a phrase
MIN_COUNT = 30
INSIDE_PERCENT = 80  # a phrase is dropped if so many of its occurrences lie in a longer one
BEST = 2000  # phrases reported per language

_U = np.uint64
_BLOCK = 1 << 22  # bytes of text handled at once, which bounds the working memory
_BITS = 26  # a table of frequent runs has 2**26 bits, 8 MB, at any size of the corpus
_TRIE_PHRASES = 500_000  # phrases in one trie, which bounds what is broadcast
_SLICE = 4096  # phrases whose counts travel together

_STOPS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_STOPS + bytes(range(65, 91)) + b"\t", b"\n" * len(_STOPS) + bytes(range(97, 123)) + b" ")
_GAP = re.compile(rb"[ \n]")
_BYTE = np.random.default_rng(41).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_STEP = 0x9E3779B97F4A7C15


# --- words and runs of words --------------------------------------------------------

def _blocks(texts: list[bytes]) -> Iterator[bytes]:
    """The texts with capitals and marks made plain, in blocks that end between words."""
    data = b"\n".join(texts).translate(_PLAIN)
    start = 0
    while start < len(data):
        gap = _GAP.search(data, start + _BLOCK)
        end = gap.start() if gap else len(data)
        yield data[start:end]
        start = end


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _words(data: bytes, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word of ``data``: its id, the number of marks before it, its start and its end."""
    text = np.frombuffer(data, np.uint8)
    mark = text == 10
    gap = mark | (text == 32)
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    ends = np.flatnonzero(~gap & np.concatenate((gap[1:], [True]))) + 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[text] * _powers(_STEP, len(text)))))
    ids = (total[ends] - total[starts]) * _powers(pow(_STEP, -1, 1 << 64), len(text))[starts]
    return mixed(ids ^ _U(salt)), np.cumsum(mark)[starts], starts, ends


def _runs(texts: list[bytes], salt: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Word ids, the numbers of the pieces they stand in, and how many of the words are
    starts of runs here; the others are repeated at the front of the next part."""
    ids, pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    marks = 0
    for block in _blocks(texts):
        more, before, _, _ = _words(block, salt)
        ids, pieces = np.concatenate((ids, more)), np.concatenate((pieces, before + marks))
        marks += block.count(b"\n")
        own = max(0, len(ids) - LONGEST + 1)
        yield ids, pieces, own
        ids, pieces = ids[own:], pieces[own:]
    yield ids, pieces, len(ids)


def _by_language(batch: pa.RecordBatch, rows: int = 5000) -> Iterator[tuple[str, int, list[bytes]]]:
    """Language, its salt for word ids, and its texts, for runs of rows."""
    for start in range(0, len(batch), rows):
        part = batch.slice(start, rows)
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary())):
            if text.is_valid:
                texts.setdefault(lang, []).append(text.as_py())
        for lang, held in texts.items():
            yield lang, int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big"), held


def _extended(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The id of a run with one more word."""
    return ((run << _U(17)) | (run >> _U(47))) ^ word


def run_id(words: list[Column]) -> Column:
    """The id of a run of words, given the ids of the words."""
    return reduce(lambda run, word: F.shiftleft(run, 17).bitwiseOR(F.shiftrightunsigned(run, 47)).bitwiseXOR(word), words)


# --- search, level by level -----------------------------------------------------------

def _mapped(texts: DataFrame, find: Callable, schema: str) -> DataFrame:
    return texts.mapInArrow(lambda batches: (out for batch in batches for out in find(batch)), schema)


def word_counts(texts: DataFrame) -> DataFrame:
    """``id``, ``lang``, ``word`` and its count ``n``, for every word of every language."""
    def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lang, salt, held in _by_language(batch):
            for block in _blocks(held):
                ids, _, starts, ends = _words(block, salt)
                found, first, n = np.unique(ids, return_index=True, return_counts=True)
                spans = zip(starts[first].tolist(), ends[first].tolist())
                yield pa.record_batch({
                    "id": found.view(np.int64), "lang": pa.array([lang]).take(pa.array(np.zeros(len(found), np.int8))),
                    "word": pa.array([block[a:b] for a, b in spans], pa.binary()).cast(pa.string()), "n": n})

    return _mapped(texts, find, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(
        F.sum("n").alias("n"))


def _bit_table(runs: DataFrame) -> np.ndarray:
    """A bit for the id of each run, in a table of fixed size."""
    slot = F.shiftrightunsigned("id", 64 - _BITS) + 1
    parts = runs.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    table = np.zeros(1 << (_BITS - 3), np.uint8)
    for part in parts:
        start = (part["at"] - 1) * 4096
        table[start:start + 4096] = np.frombuffer(part["bits"], np.uint8)
    return table


def _has(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = (ids >> _U(64 - _BITS)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _longer_runs(texts: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """``before`` (the run without its last word), ``last`` and an upper bound ``n`` of the
    count, for runs of ``size`` words whose parts may both be among ``shorter``."""
    shared = texts.sparkSession.sparkContext.broadcast(_bit_table(shorter))

    def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, salt, held in _by_language(batch):
            for ids, pieces, own in _runs(held, salt):
                run = ids
                for k in range(1, size - 1):
                    run = _extended(run[:len(ids) - k], ids[k:])
                own = min(own, len(ids) - size + 1)
                if own <= 0:
                    continue
                frequent = _has(shared.value, run)
                whole = frequent[:own] & frequent[1:own + 1] & (pieces[:own] == pieces[size - 1:size - 1 + own])
                before, last = run[:own][whole], ids[size - 1:size - 1 + own][whole]
                order = np.lexsort((last, before))
                before, last = before[order], last[order]
                new = np.ones(len(before), bool)
                new[1:] = (before[1:] != before[:-1]) | (last[1:] != last[:-1])
                at = np.flatnonzero(new)
                yield pa.record_batch({"before": before[at].view(np.int64), "last": last[at].view(np.int64),
                                       "n": np.diff(np.append(at, len(before)))})

    return _mapped(texts, find, "before long, last long, n long").groupBy("before", "last").agg(F.sum("n").alias("n"))


def candidates(texts: DataFrame, words: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``id``, ``lang``, ``phrase`` and ``words`` (their ids) of all runs of two to
    ``LONGEST`` words that may occur ``min_count`` times."""
    single = words.where(F.col("n") >= min_count).select(
        "id", "lang", F.col("word").alias("phrase"), F.array("id").alias("words"))
    ends = single.select(F.col("id").alias("last"), F.col("phrase").alias("_end"))
    levels = [single]
    for size in range(2, LONGEST + 1):
        found = _longer_runs(texts, levels[-1], size).where(F.col("n") >= min_count).drop("n")
        grown = found.join(levels[-1].withColumnRenamed("id", "before"), "before").join(ends, "last")
        levels.append(materialize(grown.select(
            run_id([F.col("before"), F.col("last")]).alias("id"), "lang",
            F.concat_ws(" ", "phrase", "_end").alias("phrase"),
            F.concat("words", F.array("last")).alias("words"))))
    return reduce(DataFrame.union, levels[1:])


# --- counting with tries ----------------------------------------------------------------

class PhraseTrie:
    """A double-array trie of phrases.  Each word has a number, written as bytes; from
    state ``s``, byte ``b`` leads to ``base[s] + b`` if ``check`` there is ``s``, and
    ``value`` is the place of the phrase that ends in a state, or -1."""

    def __init__(self, phrases: list[np.ndarray]):
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *phrases]))
        self.width = 1 + (max(1, len(self.vocabulary)).bit_length() - 1) // 8
        length = np.array([len(p) for p in phrases], np.int64)
        numbers = np.zeros((len(phrases), LONGEST), np.int64)
        for k in range(LONGEST):
            longer = np.flatnonzero(length > k)
            numbers[longer, k] = np.searchsorted(self.vocabulary, np.array([phrases[i][k] for i in longer], np.uint64))
        self.base, self.check = np.zeros(1, np.int32), np.full(1, -1, np.int32)
        state = np.zeros(len(phrases), np.int64)
        for step in range(LONGEST * self.width):
            on = np.flatnonzero(length > step // self.width)
            byte = self.byte(numbers[on, step // self.width], step % self.width)
            edges, which = np.unique(state[on] * 256 + byte, return_inverse=True)
            if len(edges):
                state[on] = self._place(edges >> 8, edges & 255)[which]
        self.value = np.full(len(self.base), -1, np.int32)
        self.value[state] = np.arange(len(phrases))

    def byte(self, numbers: np.ndarray, i: int) -> np.ndarray:
        return (numbers >> (8 * (self.width - 1 - i))) & 255

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Find room for the children of each parent; returns their states."""
        draw = np.random.default_rng(len(parents))
        states = np.zeros(len(parents), np.int64)
        left = np.arange(len(parents))
        while len(left):
            room = 2 * len(left) + 512
            low = len(self.base)
            self.base = np.concatenate((self.base, np.zeros(room, np.int32)))
            self.check = np.concatenate((self.check, np.full(room, -1, np.int32)))
            for _ in range(4):
                if not len(left):
                    break
                first = np.flatnonzero(np.diff(parents[left], prepend=-1))
                family = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(left))))
                at = draw.integers(low, len(self.base) - 255, len(first))
                wanted = at[family] + codes[left]
                taker = np.full(room, -1, np.int64)
                taker[wanted - low] = family
                fits = np.logical_and.reduceat((self.check[wanted] < 0) & (taker[wanted - low] == family), first)
                placed = fits[family]
                self.check[wanted[placed]] = parents[left][placed]
                self.base[parents[left][first[fits]]] = at[fits]
                states[left[placed]] = wanted[placed]
                left = left[~placed]
        return states

    def count(self, ids: np.ndarray, pieces: np.ndarray, own: int) -> np.ndarray:
        """How often each phrase starts at one of the first ``own`` words."""
        found = np.zeros(int(self.value.max(initial=-1)) + 1, np.int64)
        if not len(found) or not len(ids):
            return found
        numbers = np.minimum(np.searchsorted(self.vocabulary, ids), len(self.vocabulary) - 1)
        known = self.vocabulary[numbers] == ids
        at, state = np.arange(own), np.zeros(own, np.int64)
        for k in range(LONGEST):
            inside = at + k < len(ids)
            at, state = at[inside], state[inside]
            on = known[at + k] & (pieces[at + k] == pieces[at])
            at, state = at[on], state[on]
            for i in range(self.width):
                onward = self.base[state] + self.byte(numbers[at + k], i)
                on = self.check[onward] == state
                at, state = at[on], onward[on]
            ended = self.value[state]
            found += np.bincount(ended[ended >= 0], minlength=len(found))
        return found


def phrase_counts(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``id`` and count ``n`` of every phrase (``id``, ``words``) that occurs."""
    spark = texts.sparkSession
    tries = 1 + phrases.count() // _TRIE_PHRASES
    counted = []
    for part in range(tries):
        held = phrases.where(F.pmod("id", F.lit(tries)) == part).select("id", "words").toArrow()
        ids = held.column(0).combine_chunks().to_numpy(zero_copy_only=False)
        shared = spark.sparkContext.broadcast(
            (ids, vars(PhraseTrie([np.array(w, np.int64).view(np.uint64) for w in held.column(1).to_pylist()]))))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, arrays = shared.value
            trie = PhraseTrie.__new__(PhraseTrie)
            vars(trie).update(arrays)
            n = np.zeros(len(ids), np.int64)
            for batch in batches:
                for _, salt, texts in _by_language(batch):
                    for run in _runs(texts, salt):
                        n += trie.count(*run)
            for start in range(0, len(n), _SLICE):
                if n[start:start + _SLICE].any():
                    yield pa.record_batch({"start": [start], "counts": [n[start:start + _SLICE].tobytes()]})

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for start, counts in zip(*(c.to_pylist() for c in batch.columns)):
                    total[start] = total.get(start, 0) + np.frombuffer(counts, np.int64)
            for start, n in total.items():
                seen = np.flatnonzero(n)
                yield pa.record_batch({"id": shared.value[0][start + seen], "n": n[seen]})

        counted.append(texts.mapInArrow(count, "start long, counts binary").repartition("start")
                       .mapInArrow(add, "id long, n long"))
    return reduce(DataFrame.union, counted)


# --- scores ---------------------------------------------------------------------------

def _parts(phrases: DataFrame, sizes: Callable[[int], list[tuple[int, int]]]) -> Column:
    """The ids of the parts (start, end) of each phrase, by the phrase's length."""
    word = lambda i: F.get("words", F.lit(i))
    part = lambda a, b: run_id([word(i) for i in range(a, b)])
    of = F.array().cast("array<bigint>")
    for k in range(2, LONGEST + 1):
        of = F.when(F.size("words") == k, F.array(*[part(a, b) for a, b in sizes(k)]).cast("array<bigint>")).otherwise(of)
    return of


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language in ``docs`` (``lang``, ``text``).

    A phrase of count ``a`` is cut in two parts that occur ``l`` and ``r`` times; its
    ``score`` is 2,000,000 a / (l + r), rounded down, at the cut where that is lowest.
    Phrases that mostly occur inside a longer one are left out.  ``n`` is the number of
    words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = materialize(word_counts(texts))
    found = materialize(candidates(texts, words, min_count))
    phrases = materialize(found.join(phrase_counts(texts, found), "id").where(F.col("n") >= min_count))

    # phrases that a longer one covers
    inner = lambda k: [(a, a + size) for size in range(2, k) for a in range(k - size + 1)]
    covered = (phrases.where(F.size("words") > 2).select(F.explode(_parts(phrases, inner)).alias("id"), "n")
               .groupBy("id").agg(F.max("n").alias("_outer")))
    kept = phrases.join(covered, "id", "left").where(
        F.col("_outer").isNull() | (F.col("_outer") * 100 < F.col("n") * INSIDE_PERCENT))

    # the weakest cut
    counts = phrases.select("id", "n").union(words.where(F.col("n") >= min_count).select("id", "n"))
    cuts = kept.select("id", "lang", "phrase", F.col("n").alias("a"), F.posexplode(F.arrays_zip(
        _parts(kept, lambda k: [(0, i) for i in range(1, k)]).alias("left"),
        _parts(kept, lambda k: [(i, k) for i in range(1, k)]).alias("right"))).alias("cut", "part"))
    cuts = (cuts.join(counts.select(F.col("id").alias("_l"), F.col("n").alias("l")), F.col("part.left") == F.col("_l"))
            .join(counts.select(F.col("id").alias("_r"), F.col("n").alias("r")), F.col("part.right") == F.col("_r")))
    score = F.expr("cast(2000000 * cast(a as decimal(30, 0)) div (l + r) as bigint)")
    scored = cuts.groupBy("id").agg(
        F.first("lang").alias("lang"), F.first("phrase").alias("phrase"), F.first("a").alias("a"),
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_cut")).select(
            "id", "lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")

    # the best of parts of each language first, so that no task sorts a whole language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = scored.withColumn("_part", F.pmod("id", F.lit(64)))
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order)))
    ranked = first.where(F.col("rank") <= best).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language of the documents."""
    return collocations(documents(spark, folder))
