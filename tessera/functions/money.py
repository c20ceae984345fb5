"""Exact decimal arithmetic helpers.

Rounded means come from whole-number division of exact sums by counts, so they are
rounded once.  A quotient that is first held with a limited number of places, as
``avg`` or a decimal division give it, could be rounded a second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient(total: Column, count: Column, scale: int) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places; NULL
    when ``count`` is 0."""
    n = count.cast("decimal(20,0)")
    twice = F.abs(total.cast("decimal(38,8)") * F.lit(2 * 10**scale).cast("decimal(8,0)")) + n
    whole = ((twice - twice % (n * 2)) / (n * 2)).cast("decimal(38,0)").cast("decimal(38,8)") / F.lit(10**scale).cast("decimal(8,0)")
    return F.when(count > 0, F.when(total < 0, -whole).otherwise(whole).cast(f"decimal(38,{scale})"))


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a decimal with 8 places; NULL when count is 0."""
    return F.when(count > 0, total.cast("decimal(38,8)") / count.cast("decimal(20,0)"))


def round_half_up(c: Column, scale: int) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals)."""
    return F.round(c, scale)


def mean_rounded(c: str | Column, scale: int, as_type: str) -> Column:
    """Aggregate: mean of non-NULL values rounded half up to ``scale`` places."""
    col = F.col(c) if isinstance(c, str) else c
    return rounded_quotient(F.sum(col), F.count(col), scale).cast(as_type)


def mean_double(c: str | Column) -> Column:
    """Aggregate: mean of non-NULL values as a double, from the exact quotient."""
    col = F.col(c) if isinstance(c, str) else c
    return exact_mean(F.sum(col), F.count(col)).cast("double")
