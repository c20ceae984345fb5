"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.8.  Each set is put in one common order, rare
shingles first; similar sets must then share a shingle among their first fifth,
the prefix.  Sets with the same prefix and size are collapsed into one group, and
only groups are matched; the members of matching groups are then verified on
their whole sets.

Which shingles are common is told by a hashed table of counts over all texts.  It
has a fixed size, and it only sets the order, so that passages shared by many
documents come last and hardly ever reach a prefix.

Big families of near copies would give a pair for every two members.  So each
group is first compared with one partner per shared shingle; all further pairs are
built only between groups that these links leave apart, which loses no link that
changes a component.  Parity bits of the whole sets leave out most pairs that share
only a passage.

Defined results: capital A-Z count as a-z; a text of one to four words is one
shingle; null and blank texts have no shingles and are linked with nothing;
repeated rows each get a row, and rows that share an id are taken for copies; an id that is null stays null and its document is
left out of the links; other columns are ignored and may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import smallest_reachable
from tessera.llm.hashed_counts import bucket, hashed_counts
from tessera.llm.text_hashes import distinct_shingles, mixed, shingles
from tessera.llm.words import documents, stored_small
from tessera.operators.sizing import materialize

SIMILAR_PCT = 80
_PARITIES = [f"p{i}" for i in range(8)]  # of 64 bits each


def _shingles_of(texts: pa.Array) -> Iterator[np.ndarray]:
    for hashes, _ in shingles(texts):
        yield hashes


def _how_common(texts: DataFrame) -> np.ndarray:
    """Per bucket of shingles, 0 for ordinary counts and more for higher ones."""
    counts = hashed_counts(texts, _shingles_of)
    return np.log2(np.maximum(1, counts / max(1.0, 2 * counts.mean()))).astype(np.uint8)


def _prefix_length(n: int) -> int:
    """How many leading shingles of a set of ``n`` can hold the first common one."""
    return n - -(-SIMILAR_PCT * n // 100) + 1 if n else 0


def _signer(common: np.ndarray):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, prefixes, groups, parities = [], [], [], [], []
            for found in distinct_shingles(batch.column(1)):
                level = common[bucket(found)]
                ordered = found if not level.any() else found[np.lexsort((found, level))]
                prefix = ordered[:_prefix_length(len(found))]
                sizes.append(len(found))
                keys.append(_digest(found))
                groups.append(_digest(prefix))
                parities.append(_parity(found))
                prefixes.append(prefix.view(np.int64))
            at = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            bits = np.array(parities, np.int64).reshape(-1, len(_PARITIES))
            yield pa.record_batch({
                "doc_id": batch.column(0), "n": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()),
                "prefix_key": pa.array(groups, pa.binary()),
                "prefix": pa.ListArray.from_arrays(pa.array(at), pa.array(flat)),
                "parity": pa.StructArray.from_arrays([pa.array(column) for column in bits.T.copy()], _PARITIES)})
    return sign


def _parity(hashes: np.ndarray) -> np.ndarray:
    """For each of 512 parts of all hashes, whether an odd number of ``hashes`` is in it."""
    odd = np.bincount((mixed(hashes) & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _digest(hashes: np.ndarray) -> bytes:
    """128 bits that tell one set of hashes from another."""
    if not len(hashes):
        return b""
    return b"".join(np.add.reduce(mixed(hashes ^ np.uint64(salt))).tobytes() for salt in (0x51, 0xA7C3))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            yield pa.record_batch({"id": part.column(0), "hashes": pa.array(
                [s.tobytes() for s in distinct_shingles(part.column(1))], pa.binary())})


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            shared = len(x) + len(y) - len(np.union1d(x, y))
            if 100 * shared >= SIMILAR_PCT * (len(x) + len(y) - shared):
                kept.append(i)
        yield pa.record_batch({"a": batch.column("a").take(pa.array(kept, pa.int64())),
                               "b": batch.column("b").take(pa.array(kept, pa.int64()))})


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of ids ``a``, ``b`` whose whole sets are similar."""
    pairs = materialize(pairs)
    wanted = stored_small(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    sets = materialize(texts.join(wanted, "id", "left_semi").mapInArrow(_sets, "id long, hashes binary"))
    both = (pairs.join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("y")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("x")), "a").select("a", "b", "x", "y"))
    return materialize(both.mapInArrow(_verify, "a long, b long").distinct())


def _may_be_similar(shared, n, m):
    """Whether sets of ``n`` and ``m`` shingles with ``shared`` common ones in
    their prefixes can reach the similarity: behind its prefix a set has too few
    shingles left to make up for a small common part."""
    behind = F.ceil(F.greatest(n, m) * SIMILAR_PCT / 100) - 1
    return ((100 * F.least(n, m) >= SIMILAR_PCT * F.greatest(n, m))
            & ((100 + SIMILAR_PCT) * (shared + behind) >= SIMILAR_PCT * (n + m)))


def _parities_allow(x: str, y: str) -> Column:
    """Whether the sets of two groups can differ in so few shingles that they are similar.
    Groups of several sets have no parity bits and may always be."""
    apart = sum(F.bit_count(F.col(f"{x}.parity.{p}").bitwiseXOR(F.col(f"{y}.parity.{p}"))) for p in _PARITIES)
    fits = (100 + SIMILAR_PCT) * apart <= (100 - SIMILAR_PCT) * (F.col(f"{x}.n") + F.col(f"{y}.n"))
    return F.coalesce(fits, F.lit(True))


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document: set size, key of the whole set, its prefix and its parity bits."""
    common = _how_common(docs.select("text"))
    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signer(common), "doc_id long, n long, set_key binary, prefix_key binary, prefix array<long>, "
                         f"parity struct<{', '.join(f'{p}: long' for p in _PARITIES)}>"))


def _links(signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the smallest ids of different sets, enough of them to give
    the right components."""
    sets = (signed.where("n > 0 and doc_id is not null").groupBy("n", "set_key", "prefix_key")
            .agg(F.min("doc_id").alias("id"), F.first("parity").alias("parity")))
    members = materialize(sets.withColumn("grp", F.min("id").over(Window.partitionBy("n", "prefix_key"))))

    # prefix shingles that at least two groups share
    by_shingle = Window.partitionBy("shingle").orderBy("grp")
    shared = materialize(
        signed.select("set_key", F.col("doc_id").alias("grp"), "prefix")
        .join(members.where("id = grp").select("set_key", "grp", "n"), ["set_key", "grp"])
        .select("grp", "n", F.explode("prefix").alias("shingle"))
        .withColumn("before", F.lag("grp").over(by_shingle)).withColumn("after", F.lead("grp").over(by_shingle))
        .where("before <> grp or after <> grp").select("grp", "n", "shingle"))

    # the most likely partner of each group, among groups of about its size
    band = F.log("n") / F.log(F.lit(1.25))
    partners = []
    for shift in (0.0, 0.5):
        near = Window.partitionBy("shingle", F.floor(band + shift))
        counted = (shared.withColumn("least", F.min(F.struct("grp", "n")).over(near)).where("least.grp <> grp")
                   .groupBy(F.col("grp").alias("b"), "n", F.col("least.grp").alias("a"), F.col("least.n").alias("m"))
                   .agg(F.count("*").alias("shared")).where(_may_be_similar(F.col("shared"), F.col("n"), F.col("m"))))
        partners.append(counted.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a")).select("a", "b"))
    within = members.where("id <> grp").select(F.col("grp").alias("a"), F.col("id").alias("b"))
    first = _similar(partners[0].union(partners[1]).union(within).distinct(), texts)

    # every further pair between what is still apart
    part_of = smallest_reachable(first)
    placed = materialize(members.select("id", "grp", "n", "parity").join(part_of.withColumnRenamed("node", "id"), "id", "left")
                         .withColumn("component", F.coalesce("component", "id")))
    groups = placed.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.when(F.count("*") == 1, F.first("parity")).alias("parity"))
    open_ = shared.join(groups, "grp")
    apart = open_.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l <> h").select("shingle")
    open_ = materialize(open_.join(apart, "shingle"))
    x, y = open_.alias("x"), open_.alias("y")
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.grp") < F.col("y.grp"))
                   & ((F.col("x.low") != F.col("y.low")) | (F.col("x.low") != F.col("x.high")) | (F.col("y.low") != F.col("y.high")))
                   & (100 * F.least("x.n", "y.n") >= SIMILAR_PCT * F.greatest("x.n", "y.n")) & _parities_allow("x", "y"))
    pairs = (pairs.groupBy(F.col("x.grp").alias("g"), F.col("y.grp").alias("h"), F.col("x.n").alias("n"), F.col("y.n").alias("m"))
             .agg(F.count("*").alias("shared")).where(_may_be_similar(F.col("shared"), F.col("n"), F.col("m"))).select("g", "h"))
    inside = groups.where("low <> high").select(F.col("grp").alias("g"), F.col("grp").alias("h"))
    left = placed.select(F.col("grp").alias("g"), F.col("id").alias("a"), F.col("component").alias("ca"))
    right = placed.select(F.col("grp").alias("h"), F.col("id").alias("b"), F.col("component").alias("cb"))
    rest = pairs.union(inside).join(left, "g").join(right, "h").where("ca <> cb").select("a", "b").distinct()
    return first.union(_similar(rest, texts))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest id that links lead to, its own included."""
    signed = _signatures(docs)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    joined = smallest_reachable(_links(signed, texts))
    own = signed.where("n > 0 and doc_id is not null").groupBy("n", "set_key").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    # only sets with copies or links need a look-up; all others stand alone
    linked = (own.join(joined, "node", "left").where("copies > 1 or component is not null")
              .select("n", "set_key", F.coalesce("component", "node").alias("component")))
    return (signed.select("doc_id", "n", "set_key").join(linked, ["n", "set_key"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document
    with the smallest id stays.  Rows without an id stay."""
    groups = near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def ngram_join_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(documents(spark, folder))
