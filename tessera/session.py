"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and never replaced.  Only when it is unset (a local run) does
the library name its own, below the session's warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "tessera", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``.  When the session has none, the folder
    ``_tessera`` below ``spark.sql.warehouse.dir`` is used and registered as
    the checkpoint folder, so that ``DataFrame.checkpoint`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    chosen = spark.conf.get("tessera.shared.dir", None)
    if chosen:
        return chosen
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        root = current.rstrip("/").rsplit("/", 1)[0]
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_tessera"
        sc.setCheckpointDir(root + "/checkpoints")
    spark.conf.set("tessera.shared.dir", root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    root = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return f"{root}/runs/{job}/{uuid.uuid4().hex}"

