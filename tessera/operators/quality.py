"""Whole-table integrity checks that return the offending rows.

Constraints are evaluated as DataFrame checks: row rules in one pass as an
array of failed rule names, uniqueness and references by aggregation and
anti joins.  A rule whose test is unknown because of NULLs passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import fails
from tessera.operators.sizing import materialize


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the rules (name, failure test) that fail, in order."""
    flagged = F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def check_rules(df: DataFrame, keys: Sequence[str], rules: Sequence[tuple[str, Column]],
                out: str = "failed") -> DataFrame:
    """Rows failing at least one CHECK rule (name, test); unknown passes."""
    return (df.select(*keys, failed_rules([(n, fails(t)) for n, t in rules]).alias(out))
            .where(F.size(out) > 0))


def duplicated(df: DataFrame, cols: Sequence[str], flag: str = "_dup") -> DataFrame:
    """``df`` with ``flag`` true on rows whose non-NULL key (all of ``cols``)
    is held by more than one row.  Keys holding a NULL are exempt.

    Counting is an aggregation (partial counts before the shuffle, so a key
    held by a third of the rows costs no more than any other); the flag is
    joined back on the key.
    """
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    repeated = (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > 1).select(*[F.col(c).alias(f"_d_{c}") for c in cols],
                                                     F.lit(True).alias(flag)))
    cond = None
    for c in cols:
        e = F.col(c) == F.col(f"_d_{c}")
        cond = e if cond is None else cond & e
    joined = df.join(repeated, cond, "left")
    return joined.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def duplicate_keys(df: DataFrame, cols: Sequence[str], out: str = "copies") -> DataFrame:
    """Non-NULL keys held by more than one row, with their number of rows."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
            .where(F.col(out) > 1))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    keys = parent.select(F.col(parent_col).alias("_pk")).distinct()
    return child.where(F.col(child_col).isNotNull()).join(keys, F.col(child_col) == F.col("_pk"), "left_anti")


def is_superkey(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row (``ok``): no two rows agree on all ``cols``, NULL equal to NULL."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.max("_n"), F.lit(0)).alias("_max"))
            .select((F.col("_max") <= 1).alias("ok")))


def profile_keys(df: DataFrame, table_name: str, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """Which candidate column sets identify every row, and which are minimal.

    One grouping per candidate, in one job; the minimality test compares the
    flags of candidates that are proper subsets of each other.
    """
    flags = None
    for i, cols in enumerate(candidates):
        one = is_superkey(df, cols).select(F.lit(i).alias("i"), "ok")
        flags = one if flags is None else flags.unionByName(one)
    wide = flags.groupBy().agg(*[F.max(F.when(F.col("i") == i, F.col("ok"))).alias(f"k{i}")
                                 for i in range(len(candidates))])
    rows = []
    for i, cols in enumerate(candidates):
        subsets = [j for j, other in enumerate(candidates)
                   if j != i and set(other) < set(cols)]
        minimal = F.col(f"k{i}")
        for j in subsets:
            minimal = minimal & ~F.col(f"k{j}")
        rows.append(F.struct(F.lit(table_name).alias("table_name"),
                             F.array(*[F.lit(c) for c in cols]).alias("columns"),
                             F.col(f"k{i}").alias("is_superkey"), minimal.alias("is_minimal")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def dependency_violations(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str]) -> DataFrame:
    """Groups of equal ``lhs`` values holding more than one distinct ``rhs``.

    NULLs compare equal.  Returns (lhs_value, rhs_count, lhs_is_key) where
    lhs_value joins the lhs values as text with '|', NULL as empty text.
    """
    label = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in lhs])
    groups = materialize(df.groupBy(*lhs).agg(F.count(F.lit(1)).alias("_rows"),
                                              F.count_distinct(F.struct(*rhs)).alias("rhs_count")))
    biggest = groups.agg(F.max("_rows")).first()[0]
    lhs_is_key = biggest is None or biggest <= 1
    return groups.where(F.col("rhs_count") > 1).select(
        label.alias("lhs_value"), F.col("rhs_count").cast("bigint"), F.lit(lhs_is_key).alias("lhs_is_key"))


def natural_join_null_equal(parts: Sequence[DataFrame]) -> DataFrame:
    """Join tables on all shared columns, NULL equal to NULL."""
    out = parts[0]
    for p in parts[1:]:
        shared = [c for c in p.columns if c in out.columns]
        renamed = p.select(*[F.col(c).alias(f"_r_{c}") if c in shared else F.col(c) for c in p.columns])
        cond = None
        for c in shared:
            e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
            cond = e if cond is None else cond & e
        out = out.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in shared])
    return out


def lossless_report(wide: DataFrame, parts: Sequence[Sequence[str]]) -> DataFrame:
    """Rows lost and invented when ``wide`` is split into ``parts`` and rejoined.

    Both sides are distinct row sets; one full outer join on every column
    (NULL equal to NULL) counts the rows present on one side only.
    """
    wide, cols = materialize(wide.distinct()), wide.columns
    base = wide.withColumn("_in_wide", F.lit(True))
    rejoined = natural_join_null_equal([wide.select(*p).distinct() for p in parts]).select(*cols)
    rejoined = rejoined.select(*[F.col(c).alias(f"_j_{c}") for c in cols], F.lit(True).alias("_in_join"))
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_j_{c}"))
        cond = e if cond is None else cond & e
    both = base.join(rejoined, cond, "full_outer")
    counts = both.agg(F.count(F.when(F.col("_in_join").isNull(), 1)).alias("lost"),
                      F.count(F.when(F.col("_in_wide").isNull(), 1)).alias("invented"))
    return counts.select(F.col("lost").cast("bigint"), F.col("invented").cast("bigint"),
                         ((F.col("lost") == 0) & (F.col("invented") == 0)).alias("lossless"))
