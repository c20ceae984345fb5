"""Relational building blocks whose SQL semantics need care on Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """``WHERE col NOT IN (SELECT sub_col FROM sub)`` with SQL NULL semantics.

    One NULL in the subquery empties the result; an empty subquery keeps every
    row, NULL keys included; otherwise rows whose key is NULL are dropped and
    the rest is a hash anti join.  Spark's own null-aware form falls back to a
    nested-loop join when the subquery cannot be broadcast, so the two
    special cases are decided by two scalar aggregates instead.
    """
    stats = sub.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(sub_col)).alias("values")).first()
    if stats["rows"] == 0:
        return df
    if stats["values"] < stats["rows"]:
        return df.limit(0)
    keys = sub.select(F.col(sub_col).alias("_k"))
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_k"), "left_anti")


def semi(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """``WHERE col IN (SELECT sub_col ...)`` / correlated EXISTS, as a semi join."""
    keys = sub.select(F.col(sub_col).alias("_k"))
    return df.join(keys, F.col(col) == F.col("_k"), "left_semi")


def greater_than_any(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """``WHERE col > ANY (SELECT sub_col ...)``: above the least non-NULL value."""
    least = sub.agg(F.min(sub_col)).first()[0]
    if least is None:
        return df.limit(0)
    return df.where(F.col(col) > F.lit(least))


def patch_by_key(df: DataFrame, patch: DataFrame, on: tuple[str, str], sets: dict[str, str],
                 flag: str = "patched") -> DataFrame:
    """Replace columns of ``df`` from the ``patch`` row with the same key.

    ``sets`` maps a column of ``df`` to a column of ``patch``.  A matched row
    takes the patch value even when it is NULL (a coalesce would lose it); an
    unmatched row keeps its value.  ``patch`` must be unique on its key.
    """
    left_key, right_key = on
    p = patch.select(F.col(right_key).alias("_pk"), *[F.col(v).alias(f"_p_{k}") for k, v in sets.items()],
                     F.lit(True).alias("_hit"))
    joined = df.join(p, F.col(left_key) == F.col("_pk"), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = [F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c) if c in sets else F.col(c) for c in df.columns]
    return joined.select(*out, hit.alias(flag))


def when_true(cond: Column) -> Column:
    """A condition where unknown counts as false (WHERE, UPDATE, DELETE)."""
    return F.coalesce(cond, F.lit(False))


def fails(cond: Column) -> Column:
    """A CHECK rule fails only when its test is false; unknown passes."""
    return ~F.coalesce(cond, F.lit(True))


def natural_join(a: DataFrame, b: DataFrame, how: str = "inner") -> DataFrame:
    """``a NATURAL JOIN b``: equi-join on every column name both share.

    Shared columns appear once; NULL keys never match.
    """
    shared = [c for c in a.columns if c in b.columns]
    if not shared:
        raise ValueError("no shared columns to join on")
    return a.join(b, shared, how)
