"""Materializing derived data and the size limit for broadcasting it.

A derived dimension is computed once into the shared checkpoint folder; its
size is then measured on the stored data, and it is broadcast only below
``BROADCAST_MAX_ROWS`` (beyond that the join is left to a shuffle).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.session import shared_dir

# A broadcast side above this many rows is joined by shuffle instead.
BROADCAST_MAX_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and read it back.

    The rows are written as Parquet to a new folder below the session's
    shared folder (``spark.checkpoint.dir``) and read again, which cuts the
    lineage and survives the loss of executors.  Unlike an eager
    ``checkpoint()``, which computes the plan once to count it and once more
    to write it, this computes the plan a single time.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
