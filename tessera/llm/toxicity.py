"""Toxicity of texts, by gradient-boosted trees over a few dense features.

The features are how dense the words of two lexicons are, how often such words stand near
a second person, and the rates of capitals, punctuation and disguised words.  One lexicon
is given; the other is learned from labelled texts, as word beginnings that are much more
common in toxic ones.  Labelled texts are never scored with counts that they took part in
themselves, so the trees see the same kind of features as for new texts.  Isotonic
regression on texts the trees have not seen turns their output into probabilities.

Defined results: a null or blank text is scored by its features, which are all zero; if the
labels are missing or all alike, every score is their mean, or 0 without any; texts have no
length limit; repeated rows are scored alike; an empty table gives an empty result; other
columns may have any name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.llm.words import documents
from tessera.operators.sizing import materialize

TRAINING_ROWS = 12_000  # labelled texts that are learned from, at most about so many
TOXIC_FROM = 0.3  # score from which a text counts as toxic

_FOLDS = 4  # of the labelled texts; the last one calibrates the scores
_LEARNED = 5_000  # word beginnings in the learned lexicon, at most
_LEAST_TEXTS, _LEAST_ODDS = 4, 2.0  # toxic texts that must have one, and its log odds
_REMEMBERED = 500_000  # words that a task keeps
_NEAR = 5  # words between an insult and the person it is for
_PART = 1 << 20  # characters split into words at once

# insults and slurs against persons, in English, Spanish, French and German
INSULTS = frozenset("""
    arrogant bastard brainless clown coward creep degenerate disgusting dumb dumbass failure filth fool freak garbage
    hypocrite idiot idiotic idiots imbecile jerk liar loser losers lunatic moron morons parasite pathetic pervert pig
    psycho scum scumbag shameful slob stupid trash ugly useless vermin worthless
    asqueroso basura cobarde estúpida estúpido idiota imbécil inútil maldito mentiroso payaso tonto
    abruti connard crétin débile dégoûtant imbécile menteur minable ordure stupide
    abschaum arschloch blödmann dumm dummkopf ekelhaft feigling lügner nutzlos trottel versager widerlich
""".split())
# words for the person spoken to, in the same languages
SECOND_PERSON = frozenset("""
    you your yours yourself u ur
    tú ti tu tus te usted ustedes vosotros vuestro
    toi ton ta tes vous votre vos
    du dich dir dein deine deiner deinen ihr euch euer
""".split())
# characters that stand for a letter in disguised words
_LETTERS = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_OUTSIDE = re.compile(r"^[\W_]+|[\W_]+$")
_INSIDE = re.compile(r"[\W\d_]")
_STRETCHED = re.compile(r"(.)\1{2,}")

FEATURES = ("words", "insults", "insult_share", "learned", "learned_share", "strongest", "near_person",
            "capitals", "shouted", "punctuation", "exclaimed", "disguised", "disguised_insults")


def _beginnings(word: str) -> set[str]:
    """The word itself and its first letters, which related words share."""
    return {word + "$"} | {word[:n] for n in (4, 5, 6) if len(word) >= n}


def _parts(text: str) -> Iterator[list[str]]:
    """The words of a text, split part by part."""
    start = 0
    while start < len(text):
        end = min(len(text), start + _PART)
        while end < len(text) and not text[end].isspace():
            end += 1
        yield text[start:end].split()
        start = end


class _Lexicon(dict):
    """What is worth knowing about a word as it is written; most have nothing."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned

    def __missing__(self, written: str) -> tuple | None:
        if len(self) >= _REMEMBERED:
            self.clear()
        bare = _OUTSIDE.sub("", written)
        word = bare.lower()
        plain = _STRETCHED.sub(r"\1", _INSIDE.sub("", word.translate(_LETTERS)))
        disguised = plain != word and any(c.isalpha() for c in bare) and not word.replace("-", "").replace("'", "").isalpha()
        insult = word in INSULTS or plain in INSULTS
        weight = max((self.learned.get(b, 0.0) for b in _beginnings(word)), default=0.0)
        shouted = len(bare) > 1 and bare.isupper()
        person = word in SECOND_PERSON
        found = (insult, weight, person, shouted, disguised, insult and word not in INSULTS)
        self[written] = found if any(found) else None
        return self[written]


def features(text: str, lexicon: _Lexicon) -> list[float]:
    """The values of ``FEATURES`` for a text."""
    n, marked = 0, []
    for words in _parts(text):
        marked += [(i, found) for i, word in enumerate(words, n) if (found := lexicon[word])]
        n += len(words)
    data = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    capitals, letters = data[65:91].sum(), data[65:91].sum() + data[97:123].sum()
    marks = data[33:48].sum() + data[58:65].sum() + data[91:97].sum() + data[123:127].sum()
    total = lambda i: sum(1 for _, found in marked if found[i])
    persons = np.array([i for i, found in marked if found[2]] or [-10**9])
    hits = np.array([i for i, found in marked if found[0] or found[1]], np.int64)
    after = np.searchsorted(persons, hits)
    gap = np.minimum(np.abs(hits - persons[np.maximum(after - 1, 0)]), np.abs(persons[np.minimum(after, len(persons) - 1)] - hits))
    insults, learned, size, length = total(0), total(1), max(n, 1), max(int(data.sum()), 1)
    return [math.log1p(n), math.log1p(insults), insults / size, math.log1p(learned), learned / size,
            max((found[1] for _, found in marked), default=0.0), math.log1p(int((gap <= _NEAR).sum())),
            capitals / max(letters, 1), total(3) / size, marks / length, (data[33] + data[63]) / length,
            total(4) / size, math.log1p(total(5))]


def learned_lexicons(labelled: DataFrame) -> list[dict[str, float]]:
    """Log odds of word beginnings in toxic texts: one lexicon for each fold, learned
    without it, and one learned from all.  ``labelled`` has ``fold``, ``toxic``, ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                found: Counter = Counter()
                for fold, toxic, text in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    words = {_OUTSIDE.sub("", w).lower() for part in _parts(text) for w in part}
                    found.update((b, fold, toxic) for b in {b for w in words if w for b in _beginnings(w)})
                keys = list(zip(*found)) or [(), (), ()]
                yield pa.record_batch({"start": pa.array(keys[0], pa.string()), "fold": pa.array(keys[1], pa.int32()),
                                       "toxic": pa.array(keys[2], pa.int32()), "n": pa.array(found.values(), pa.int64())})

    texts = {(r["fold"], r["toxic"]): r["count"] for r in labelled.groupBy("fold", "toxic").count().collect()}
    counts = labelled.select("fold", "toxic", "text").mapInArrow(count, "start string, fold int, toxic int, n long")
    of = lambda fold, toxic: F.sum(F.when((F.col("fold") == fold) & (F.col("toxic") == toxic), F.col("n")).otherwise(0))
    table = counts.groupBy("start").agg(*[of(f, t).alias(f"n{t}_{f}") for f in range(_FOLDS) for t in (0, 1)])
    held = lambda toxic, without: sum((F.col(f"n{toxic}_{f}") for f in range(_FOLDS) if f != without), F.lit(0))
    of_texts = lambda toxic, without: sum(n for (f, t), n in texts.items() if t == toxic and f != without)
    lexicons = []
    for without in [*range(_FOLDS), None]:
        odds = F.log((held(1, without) + 0.5) / (of_texts(1, without) + 1)) - F.log((held(0, without) + 0.5) / (of_texts(0, without) + 1))
        lexicons.append(F.when((held(1, without) >= _LEAST_TEXTS) & (odds >= _LEAST_ODDS), odds).otherwise(0.0))
    rows = (table.select("start", F.array(*lexicons).alias("odds"), held(1, None).alias("n"))
            .where(F.array_max("odds") > 0).orderBy(F.desc("n"), "start").limit(_LEARNED).collect())
    return [{r["start"]: r["odds"][i] for r in rows if r["odds"][i]} for i in range(_FOLDS + 1)]


def with_features(docs: DataFrame, lexicons: list[dict[str, float]]) -> DataFrame:
    """``docs`` with their features in place of ``text``; a column ``fold`` tells which
    lexicon to use."""
    kept = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [_Lexicon(learned) for learned in shared.value]
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                rows = [features(text.as_py() or "", known[fold]) for fold, text in
                        zip(part.column("fold").to_pylist(), part.column("text"))]
                yield pa.record_batch([*(part.column(c) for c in kept), pa.array(rows, pa.list_(pa.float64()))],
                                      [*kept, "features"])

    schema = docs.select(*kept).schema.add("features", ArrayType(DoubleType()))
    return docs.select(*kept, "text").mapInArrow(score, schema).withColumn("features", array_to_vector("features"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    ``held_out`` is a condition on ``doc_id``; labels (``doc_id``, ``toxic``) of such
    documents are never read.  About ``training_rows`` of the other labels are used, chosen
    by a hash of their id.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(~held_out & F.col("toxic").isin(0, 1))
    share = min(1.0, training_rows / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(_FOLDS)).cast("int")
    labelled = materialize(drawn.join(texts, "doc_id").select(fold.alias("fold"), "toxic", "text"))
    balance = labelled.groupBy("fold").agg(F.count("*"), F.sum("toxic")).collect()
    rows, toxic = sum(r[1] for r in balance), sum(r[2] for r in balance)
    mixed_folds = {r[0] for r in balance if 0 < r[2] < r[1]}
    every = texts.select("doc_id", F.lit(_FOLDS).alias("fold"), "text")

    if not mixed_folds - {_FOLDS - 1}:
        scored = every.select("doc_id", F.lit(toxic / max(rows, 1)).alias("score"))
    else:
        lexicons = learned_lexicons(labelled)
        known = materialize(with_features(labelled, lexicons).withColumn("toxic", F.col("toxic").cast("double")))
        last = F.col("fold") == _FOLDS - 1
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(known.where(~last))
        guess = lambda df: trees.transform(df).select(*df.columns[:2], F.col("probability").alias("likely"))
        scored = guess(with_features(every, lexicons))
        if _FOLDS - 1 in mixed_folds:
            levels = IsotonicRegression(featuresCol="likely", featureIndex=1, labelCol="toxic", predictionCol="score")
            checked = trees.transform(known.where(last)).select("toxic", F.col("probability").alias("likely"))
            scored = levels.fit(checked).transform(scored)
        else:
            scored = scored.withColumn("score", vector_to_array("likely")[1])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; labels of every fourth one, by checksum, are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return toxicity_scores(documents(spark, folder), documents(spark, folder, "labels"), held_out)
