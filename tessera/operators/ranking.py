"""RANK without a single-task or single-group window.

``rank() OVER ([PARTITION BY keys] ORDER BY v DESC NULLS FIRST)`` sorts each
group in one task; for the whole table, or for a group holding a third of the
rows, that task does all the work.  Here the rank of a value is 1 + the
number of rows of its group ordered before it, computed in parallel:

1. count rows per (group, distinct value): partial aggregation before the
   shuffle collapses a hot value to one row;
2. cut the value range into buckets at approximate quantiles of the distinct
   values (only when there are many), so that equal values share a bucket
   and bucket order is value order;
3. inside each (group, bucket), a running sum of the counts of earlier values;
4. add the counts of the group's earlier buckets (one row per group and
   bucket) and, when NULLs sort first, the group's NULL count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sizing import materialize


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for a, b in pairs:
        e = left[a].eqNullSafe(right[b])
        cond = e if cond is None else cond & e
    return cond


def rank_over(df: DataFrame, value: str, out: str = "rank", partition_by: Sequence[str] = (),
              descending: bool = True, nulls_first: bool = True, buckets: int = 64,
              single_bucket_max: int = 200_000) -> DataFrame:
    """``df`` with ``out`` = RANK of ``value`` within ``partition_by`` groups.

    Ties share a rank and leave gaps.  NULL values rank first when
    ``nulls_first`` (all NULLs of a group tie), else after every value.
    Group keys compare NULL-equal.  When the measured number of distinct
    (group, value) pairs is at most ``single_bucket_max`` one bucket is used.
    """
    keys = list(partition_by)
    counts = materialize(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    non_null = counts.where(F.col(value).isNotNull())
    n_distinct = non_null.count()
    key = F.col(value).cast("double")
    cuts: list[float] = []
    if n_distinct > single_bucket_max:
        cuts = sorted(set(non_null.select(key.alias("_k")).approxQuantile(
            "_k", [i / buckets for i in range(1, buckets)], 0.001)))
    bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda b: b < key)) if cuts else F.lit(0)
    if descending:
        bucket = F.lit(len(cuts)) - bucket
    ranked = non_null.withColumn("_b", bucket)
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    per_bucket = non_null.withColumn("_b", bucket).groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bn").over(wb), F.lit(0))).select(
        *[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_b").alias("_o_b"), "_off")
    if not keys:
        # one row per bucket: at most ``buckets`` rows, so the broadcast is bounded
        offsets = F.broadcast(offsets)
    group_nulls = counts.where(F.col(value).isNull()).select(*[F.col(k).alias(f"_z_{k}") for k in keys],
                                                             F.col("_n").alias("_nulls"))
    group_values = per_bucket.groupBy(*keys).agg(F.sum("_bn").alias("_vals")).select(
        *[F.col(k).alias(f"_v_{k}") for k in keys], "_vals")

    if not keys:
        # without groups the two per-group counts are scalars, read as two numbers
        totals = counts.agg(F.sum(F.when(F.col(value).isNull(), F.col("_n"))).alias("_nulls"),
                            F.sum(F.when(F.col(value).isNotNull(), F.col("_n"))).alias("_vals")).first()
        scalars = {"_z_": ("_nulls", totals["_nulls"] or 0), "_v_": ("_vals", totals["_vals"] or 0)}

    def attach(left: DataFrame, right: DataFrame, prefix: str, extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
        pairs = [(k, f"{prefix}{k}") for k in keys] + list(extra)
        if not pairs:
            name, number = scalars[prefix]
            return left.withColumn(name, F.lit(number).cast("bigint"))
        return left.join(right, _null_safe_on(left, right, pairs), "left")

    if cuts or keys:
        with_offsets = attach(ranked, offsets, "_o_", [("_b", "_o_b")])
    else:
        # a single bucket (a measured, bounded number of distinct values): no earlier buckets
        with_offsets = ranked.withColumn("_off", F.lit(0).cast("bigint"))
    value_rank = attach(with_offsets, group_nulls, "_z_")
    lead = F.coalesce(F.col("_nulls"), F.lit(0)) if nulls_first else F.lit(0)
    value_rank = value_rank.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(value).alias("_r_v"),
                                   (lead + F.col("_off") + F.col("_before") + 1).cast("int").alias(out))
    null_rank = attach(counts.where(F.col(value).isNull()), group_values, "_v_")
    null_pos = F.lit(1) if nulls_first else F.coalesce(F.col("_vals"), F.lit(0)) + 1
    null_rank = null_rank.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(value).alias("_r_v"),
                                 null_pos.cast("int").alias(out))
    ranks = value_rank.unionByName(null_rank)
    pairs = [(k, f"_r_{k}") for k in keys] + [(value, "_r_v")]
    joined = df.join(ranks, _null_safe_on(df, ranks, pairs), "left")
    return joined.drop(*[f"_r_{k}" for k in keys], "_r_v")


def global_rank(df: DataFrame, value: str, out: str = "rank", descending: bool = True,
                nulls_first: bool = True, buckets: int = 64, single_bucket_max: int = 200_000) -> DataFrame:
    """``df`` with ``out`` = RANK over all rows ordered by ``value``."""
    return rank_over(df, value, out, (), descending, nulls_first, buckets, single_bucket_max)
