"""Column expressions for words and word shingles, shared by the text operators.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return.  Shingles are runs of consecutive words and
are represented by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sizing import BROADCAST_MAX_ROWS, materialize

SPACES = " \t\n\x0b\f\r"
SHINGLE_WORDS = 5


def documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null or blank text."""
    # words with one space between them, as in most lines, need no pattern
    plain = (text != "") & ~text.startswith(" ") & ~text.endswith(" ")
    for other in ["  ", *SPACES[1:]]:
        plain &= ~text.contains(other)
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return (F.when(plain, F.split(text, " ")).when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def shingle_hashes(hashes: Column, k: int = SHINGLE_WORDS) -> Column:
    """A hash of every run of ``k`` words, in order, given the array column of
    word hashes.  ``hashes`` has to be a stored column of the input, not an
    expression, since it is looked up once per word."""
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (k - 1), F.lit(0)))
    return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + j) for j in range(1, k)]))


def with_shingles(rows: DataFrame, text: str, out: str, k: int = SHINGLE_WORDS) -> DataFrame:
    """``rows`` with the array column ``out``: the hashed ``k``-word shingles of
    the lower-cased column ``text``."""
    return (rows.withColumn("_hashes", word_hashes(F.lower(F.col(text))))
            .withColumn(out, shingle_hashes(F.col("_hashes"), k)).drop("_hashes"))


def constants(values: list[int]) -> Column:
    """A constant array of 64-bit integers."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def stored_small(rows: DataFrame) -> DataFrame:
    """``rows`` stored once, and marked for broadcast if they are few."""
    stored = materialize(rows)
    return F.broadcast(stored) if stored.count() <= BROADCAST_MAX_ROWS else stored
