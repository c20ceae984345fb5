"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sizing import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of a node ``a`` to the smallest one."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, for
    every node of ``links`` (columns ``a`` and ``b``, in either direction).

    Alternates two steps until nothing changes: link the larger neighbours of
    each node to its smallest one, then the smaller neighbours.  Every step only
    groups and joins the links, which never grow in number, and the steps needed
    grow with the logarithm of the longest chain.
    """
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = state
        both = now.union(now.select("b", "a"))
        # larger neighbours
        large = _to_smallest(both).where("b > a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        # smaller neighbours, with the node itself
        small = _to_smallest(large)
        now = materialize(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                          .union(small.select("a", "least")).where("a <> b").distinct())
