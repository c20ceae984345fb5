"""Accepting rows in order, each only if no accepted row before it has one of its keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sizing import materialize


def first_come(rows: DataFrame, order: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The ``order`` columns of the accepted rows; these must tell the rows apart.

    A refused row blocks nothing, so with several keys a decision may depend on earlier
    ones.  Each round accepts the rows that come first for all their keys and refuses those
    that share a key with them; with one key that decides everything, and otherwise a round
    is needed for each link of the longest chain of rows that hang on each other.  NULL keys
    conflict with nothing.
    """
    at = F.struct(*order)
    open_keys = materialize(rows.select(at.alias("at"), F.explode(F.array(
        *[F.struct(F.lit(k).alias("kind"), F.col(k).cast("string").alias("value")) for k in keys])).alias("_key"))
        .select("at", "_key.*"))
    accepted = None
    while True:
        first = open_keys.where("value is not null").groupBy("kind", "value").agg(F.min("at").alias("first"))
        seen = open_keys.join(first, ["kind", "value"], "left")
        won = materialize(seen.groupBy("at").agg(F.bool_and(F.coalesce(F.col("first") == F.col("at"), F.lit(True))).alias("won"))
                          .where("won").select("at"))
        accepted = won if accepted is None else accepted.union(won)
        if len(keys) == 1:
            break
        taken = open_keys.join(won, "at", "left_semi").where("value is not null").select("kind", "value")
        gone = open_keys.join(taken, ["kind", "value"], "left_semi").select("at").union(won).distinct()
        open_keys = materialize(open_keys.join(gone, "at", "left_anti"))
        if open_keys.isEmpty():
            break
    return accepted.select("at.*")
