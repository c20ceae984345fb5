"""Trees and groups in tables of references, without one step per level.

Every node remembers how far up it has looked.  By asking the node found there for what it
has found itself, the distance doubles with each round, so a chain of 10,000 takes 14.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sizing import materialize


def roll_up(nodes: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """``node``, ``top``, ``level`` and totals for a forest given as ``node`` and ``parent``.

    A node whose parent is NULL or unknown is a top.  ``level`` counts the nodes above.
    Each column of ``sums`` is added up over the node and everything below it.  Where going
    up never ends, ``top`` and ``level`` are NULL and the totals mean nothing.
    """
    known = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("_known"))
    has_parent = F.col("_known").isNotNull()
    # up: the node found so far; steps: how far up it is; done: it is a top
    state = materialize(nodes.join(known, "parent", "left").select(
        "node", F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("up"),
        has_parent.cast("int").alias("steps"), (~has_parent).alias("done"), *sums))
    span, before, looking = 1, None, state.where("steps = 1").count()
    # levels have no gaps: if none ended within the last doubling, only loops are left
    while looking and looking != before:
        above = state.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"),
                             F.col("done").alias("_done"))
        moved = state.where("not done").join(above, "up").select(
            "node", F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_done").alias("done"),
            *sums)
        state_now = moved.unionByName(state.where("done"))
        if sums:
            gained = state.where(F.col("steps") == span).groupBy(F.col("up").alias("node")).agg(
                *[F.sum(c).alias(f"_more_{c}") for c in sums])
            state_now = state_now.join(gained, "node", "left").select(
                "node", "up", "steps", "done", *[(F.col(c) + F.coalesce(f"_more_{c}", F.lit(0))).cast(state.schema[c].dataType).alias(c)
                                                 for c in sums])
        state, span = materialize(state_now), span * 2
        before, looking = looking, state.where(F.col("steps") == span).count()
    return state.select("node", F.when(F.col("done"), F.col("up")).alias("top"),
                        F.when(F.col("done"), F.col("steps")).alias("level"), *sums)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node it is linked with directly or through
    others, for every node of ``links`` (columns ``a`` and ``b``, in either direction).

    Each round hangs every node below its smallest neighbour, if that is smaller, follows
    the chains to their tops, and keeps only links between different tops.
    """
    links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    members = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")).select(
            "node", F.when(F.col("parent") < F.col("node"), F.col("parent")).alias("parent"))
        tops = roll_up(parents).select("node", "top")
        if members is None:
            members = tops.withColumnRenamed("top", "group")
        else:
            members = materialize(members.join(tops.withColumnRenamed("node", "group"), "group", "left").select(
                "node", F.coalesce("top", "group").alias("group")))
        links = materialize(
            links.join(tops.select(F.col("node").alias("a"), F.col("top").alias("_a")), "a")
            .join(tops.select(F.col("node").alias("b"), F.col("top").alias("_b")), "b")
            .where("_a <> _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return members
