"""Versioned Parquet tables.

A table lives in a folder; each write adds a version sub-folder named so that
versions sort by time (``v=<epoch micros>-<random>``).  Spark's commit
protocol writes ``_SUCCESS`` only once every task has committed, so a version
is visible to readers only when complete: a refresh replaces the whole table
without readers ever seeing a partial one, and older versions stay readable.
Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str) -> list[str]:
    fs, p = filesystem(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version of the table at ``root``."""
    names = _versions(spark, root)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = f"{root.rstrip('/')}/v={time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def create_table(spark: SparkSession, root: str, schema: str) -> str:
    """``CREATE TABLE IF NOT EXISTS``: an empty typed first version, unless the
    table already has a complete version.  Returns the current version."""
    current = latest_version(spark, root)
    if current is not None:
        return current
    return write_version(spark.createDataFrame([], schema), root)


def read_latest(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The newest complete version, or an empty table of ``schema``."""
    path = latest_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no complete version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_latest_or_folder(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of an append-only table folder (empty if it does not exist yet)."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def append(df: DataFrame, root: str) -> None:
    """Append the rows of ``df`` to the table folder ``root`` (one commit)."""
    df.write.mode("append").parquet(root)


def append_new(df: DataFrame, root: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose key (NULL equal to NULL) is not in the
    table folder ``root`` yet, so that a rerun stores nothing twice."""
    if exists(df.sparkSession, root):
        held = df.sparkSession.read.schema(df.schema).parquet(root).select(*[F.col(k).alias(f"_held_{k}") for k in keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys])
        df = df.join(held, same, "left_anti")
    append(df, root)
