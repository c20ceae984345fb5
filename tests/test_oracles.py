"""Every job that has DuckDB SQL beside it returns what that SQL returns."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tessera.plans
import tessera.streaming
from conftest import assert_same


def _modules():
    for pkg in (tessera.plans, tessera.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            yield importlib.import_module(f"{pkg.__name__}.{info.name}")


def _pairs():
    out = []
    for mod in _modules():
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_sql_tiny(spark, tiny, fn, sql):
    assert_same(fn(spark, tiny), tiny, sql)


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_sql_odd(spark, odd, fn, sql):
    assert_same(fn(spark, odd), odd, sql)


def test_global_rank_buckets_equal_single_bucket(spark):
    """Ranks from quantile buckets equal a plain RANK window, ties and NULLs included."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.operators.ranking import global_rank

    # made-up values with many ties, a hot value and NULLs
    rows = [(i, None if i % 17 == 0 else (i % 50) * 1.5 if i % 3 else 7.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, v double")
    want = {r["id"]: r["r"] for r in df.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())).alias("r")).collect()}
    for kwargs in ({"single_bucket_max": 0, "buckets": 8}, {}):
        got = {r["id"]: r["r"] for r in global_rank(df, "v", "r", **kwargs).collect()}
        assert got == want
    asc = {r["id"]: r["r"] for r in df.select("id", F.rank().over(Window.orderBy(F.col("v").asc_nulls_last())).alias("r")).collect()}
    got = {r["id"]: r["r"] for r in global_rank(df, "v", "r", descending=False, nulls_first=False,
                                                 single_bucket_max=0, buckets=8).collect()}
    assert got == asc


def test_rank_within_groups_equals_window(spark):
    """Ranks within groups from buckets equal a RANK window; NULL group keys form one group."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.operators.ranking import rank_over

    # made-up rows: a hot group, a NULL group key, tied and NULL values
    rows = [(i, None if i % 11 == 0 else ("hot" if i % 4 else f"g{i % 7}"),
             None if i % 13 == 0 else float((i * 7) % 90)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id bigint, g string, v double")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())
    want = {r["id"]: r["r"] for r in df.select("id", F.rank().over(w).alias("r")).collect()}
    for kwargs in ({"single_bucket_max": 0, "buckets": 6}, {}):
        got = {r["id"]: r["r"] for r in rank_over(df, "v", "r", ["g"], **kwargs).collect()}
        assert got == want
    w2 = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())
    want2 = {r["id"]: r["r"] for r in df.select("id", F.rank().over(w2).alias("r")).collect()}
    got2 = {r["id"]: r["r"] for r in rank_over(df, "v", "r", ["g"], descending=False, nulls_first=False,
                                               single_bucket_max=0, buckets=6).collect()}
    assert got2 == want2
