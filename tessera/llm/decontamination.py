"""Benchmark decontamination: documents that contain a test item.

A test item is much shorter than most documents, so the similarity of the two as
whole sets says nothing; what counts is containment, the share of the item's
five-word shingles that the document has.  The smaller set alone is sampled by
MinHash: of each item the shingles with the smallest hashes.  A document that has
one of them is a candidate, and is then verified on all shingles of the item.  The
items are partitioned by size, and each partition is only searched in documents
large enough to contain its items.

An item contained to 80 % is missed only if all its sampled shingles are among the
missing fifth: never for items of up to 16 shingles, and otherwise with a chance
below 0.2**16.  Items are taken in blocks of a fixed size, so what is sent to every
executor stays small however many there are.

Defined results: letter case is ignored; items of fewer than five words have no
shingle and are never found; null and blank texts neither contain anything nor are
found; repeated rows give one result row; an empty table on either side gives an
empty result; other columns may have any name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import constants, documents, with_shingles
from tessera.operators.sizing import materialize

CONTAINED_PCT = 80
SAMPLED = 16
BLOCK_ITEMS = 2_000


def _signed_items(items: DataFrame) -> DataFrame:
    """Per item its shingles, its MinHash sample and the class of its size."""
    signed = with_shingles(items.select("item_id", "text"), "text", "shingles").select(
        "item_id", F.array_sort(F.array_distinct("shingles")).alias("shingles")).where(F.size("shingles") > 0)
    return signed.select("item_id", "shingles", F.slice("shingles", 1, SAMPLED).alias("sample"),
                         F.floor(F.log2(F.size("shingles"))).cast("int").alias("size_class"))


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared`` and ``containment`` for every item
    (columns ``item_id`` and ``text``) that a document contains."""
    signed = materialize(_signed_items(items))
    blocks = -(-signed.count() // BLOCK_ITEMS) or 1
    hashed = with_shingles(docs.select("doc_id", "text"), "text", "have").select("doc_id", "have")
    found = []
    for block in range(blocks):
        some = signed if blocks == 1 else signed.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(blocks)) == block)
        sample = some.select("item_id", "shingles", "size_class", F.explode("sample").alias("minhash"))
        wanted = constants([r["minhash"] for r in sample.select("minhash").distinct().collect()])
        # rows are only repeated for what is met, so long texts are not copied
        reached = hashed.select("doc_id", "have", F.explode_outer(F.array_intersect("have", wanted)).alias("minhash"))
        reached = reached.join(F.broadcast(sample), "minhash").where(
            100 * F.size("have") >= CONTAINED_PCT * F.pow(2.0, "size_class"))
        found.append(reached.select("doc_id", "item_id", F.size("shingles").alias("n"),
                                    F.size(F.array_intersect("shingles", "have")).alias("n_shared")))
    matches = reduce(DataFrame.union, found).where(100 * F.col("n_shared") >= CONTAINED_PCT * F.col("n"))
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("n_shared").cast("long").alias("n_shared"), F.max(F.col("n_shared") / F.col("n")).alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document contains no item.  Rows without an id
    cannot be named by a match and stay."""
    gone = materialize(contained_items(docs, items).select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def decontamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return contained_items(documents(spark, folder), documents(spark, folder, "benchmark"))
