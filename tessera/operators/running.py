"""Running totals that spread a busy key over many tasks.

A window over a key sorts all its rows in one task.  Here the rows of a key are first
split into ranges of their order; each range has its own running totals, and what the
ranges before it add up to is worked out from one row per range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, key: str, part: Column, order: Sequence[Column], sums: Mapping[str, Column],
                   opening: DataFrame | None = None) -> DataFrame:
    """``df`` with the running total, up to and including each row, of every ``sums`` entry.

    ``part`` numbers the ranges: it must be an integer that never falls along ``order``,
    whose columns must tell the rows of a key apart.  ``opening`` (``key`` and more columns)
    is joined to the ranges, so keys without a row in it are left out and its columns come
    along without touching every row.
    """
    df = df.withColumn("_part", part)
    within = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_k").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    ranges = df.groupBy(F.col(key).alias("_k"), F.col("_part").alias("_p")).agg(
        *[F.sum(value).alias(f"_sum_{name}") for name, value in sums.items()])
    ranges = ranges.select("_k", "_p", *[F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}")
                                         for name in sums])
    extra = []
    if opening is not None:
        extra = [c for c in opening.columns if c != key]
        ranges = ranges.join(opening.withColumnRenamed(key, "_k"), "_k")
    running = df.select("*", *[F.sum(value).over(within).alias(f"_run_{name}") for name, value in sums.items()])
    joined = running.join(ranges, (F.col(key) == F.col("_k")) & (F.col("_part") == F.col("_p")))
    kept = [c for c in df.columns if c != "_part"]
    return joined.select(*kept, *extra, *[(F.col(f"_before_{name}") + F.col(f"_run_{name}")).alias(name) for name in sums])
