"""Ledger feed as a stream: ingest once per id, raise suspicious-activity
alerts, keep per-day outgoing totals.

Each job is a Structured Streaming query whose micro-batches are merged into
stored tables by ``foreachBatch``.  Every write is idempotent by key or by
micro-batch id, and the query's checkpoint records which input files were
consumed, so a restart after a stop resumes without loss and without double
rows.  Copies of a transaction may arrive in any later micro-batch; each job
keeps the ids it has seen in a stored table (not in streaming state) and
drops a micro-batch's rows whose ids are already there.  The lookup reads only
the id range of the micro-batch, which Parquet statistics prune.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import epoch_seconds
from tessera.operators.sizing import materialize
from tessera.plans.bank_reports import activity_flags
from tessera.session import run_dir
from tessera.sources import store
from tessera.sources.tables import SCHEMAS, table_path

LEDGER = SCHEMAS["bank_transactions"]


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """A file becomes a one-file glob: file sources stream directories."""
    fs, p = store.filesystem(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


# Files in a micro-batch unless a caller says otherwise, so a long backlog is not one batch.
FILES_PER_BATCH = 1000


def feed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The ledger feed at ``path`` (folder of Parquet files, or one file)."""
    reader = spark.readStream.schema(LEDGER).option("maxFilesPerTrigger", max_files or FILES_PER_BATCH)
    return reader.parquet(_as_stream_path(spark, path))


def unseen(batch: DataFrame, seen_path: str, cols: list[str]) -> DataFrame:
    """Rows of a micro-batch whose transaction id is not yet stored.

    The batch is deduplicated by id; the stored ids are read only within the
    batch's id range.  The result is materialized so that it is computed
    once, before any table is changed.
    """
    spark = batch.sparkSession
    fresh = batch.select(*cols).dropDuplicates(["transaction_id"])
    if not store.exists(spark, seen_path):
        return materialize(fresh)
    lo, hi = fresh.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    if lo is None:
        return materialize(fresh)
    ids = (spark.read.schema("transaction_id bigint").parquet(seen_path)
           .where(F.col("transaction_id").between(lo, hi)).select(F.col("transaction_id").alias("_k")))
    return materialize(fresh.join(ids, fresh["transaction_id"] == ids["_k"], "left_anti"))


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


# --- ingest ---------------------------------------------------------------------

INGEST_COLUMNS = ["transaction_id", "from_account_id", "to_account_id", "amount_kzt", "type", "status", "created_at"]


def ingest_handler(target: str):
    """foreachBatch function appending each transaction id once to ``target``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append(unseen(batch, target, batch.columns), target)
    return handle


def start_ingest(spark: SparkSession, feed: str, target: str, checkpoint: str, once: bool = True,
                 max_files: int | None = None):
    """Stream the feed into the ledger table at ``target``."""
    return _run(feed_stream(spark, feed, max_files), ingest_handler(target), checkpoint, once)


def ledger_ingest_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read the ledger feed as a stream and append each transaction once."""
    out_dir = out_dir or run_dir(spark, "ledger_ingest_stream")
    start_ingest(spark, table_path(folder, "bank_transactions"), out_dir + "/ledger", out_dir + "/checkpoint")
    return store.read_latest_or_folder(spark, out_dir + "/ledger", SCHEMAS["bank_transactions"]).select(*INGEST_COLUMNS)


# --- suspicious activity ------------------------------------------------------------

ALERT_COLUMNS = "transaction_id bigint, big boolean, burst boolean, quick boolean, batch_id bigint"
SEEN_COLUMNS = ["transaction_id", "from_account_id", "created_at", "amount_kzt"]
SEEN_SCHEMA = ("transaction_id bigint, from_account_id bigint, created_at timestamp_ntz, amount_kzt decimal(18,2), "
               "day date")


def alert_handler(seen: str, alerts: str, span: dt.timedelta = dt.timedelta(hours=1)):
    """foreachBatch function raising alerts for a micro-batch.

    A new row can change the flags of rows of the same account up to ``span``
    later, and its own flags need rows up to ``span`` earlier.  The stored
    rows of the touched (account, span-wide time bucket) cells and their
    neighbours are therefore re-flagged together with the new rows, and the
    rows in the touched cells and the cells after them get their flags
    (every look-back they need is within the re-read rows).  Flags only turn
    on as rows arrive, so alerts are appended and the current alert of a
    transaction is the OR of its appended flags.  Appends are keyed by
    (transaction id, micro-batch id), so a re-executed micro-batch adds
    nothing twice.
    """
    width = int(span.total_seconds())

    def bucket(c: F.Column) -> F.Column:
        return F.floor(epoch_seconds(c) / width).cast("bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = unseen(batch, seen, SEEN_COLUMNS)
        cells = (new.where(F.col("from_account_id").isNotNull() & F.col("created_at").isNotNull())
                 .select(F.col("from_account_id").alias("_a"), bucket(F.col("created_at")).alias("_b")).distinct())
        near = cells.select("_a", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)).alias("_b")).distinct()
        owned = cells.select("_a", F.explode(F.array(F.col("_b"), F.col("_b") + 1)).alias("_b")).distinct()
        if store.exists(spark, seen):
            old = spark.read.schema(SEEN_SCHEMA).parquet(seen)
            lo, hi = new.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
            if lo is not None:
                # the seen rows are stored by day: read only the days around the new rows
                old = old.where(F.col("day").between(lo - dt.timedelta(days=1), hi + dt.timedelta(days=1)))
            old = old.join(near, (old["from_account_id"] == near["_a"]) & (bucket(old["created_at"]) == near["_b"]),
                           "left_semi").select(*SEEN_COLUMNS)
            context = old.unionByName(new)
        else:
            context = new
        flags = activity_flags(context)
        keyed = flags.join(owned, (flags["from_account_id"] == owned["_a"]) & (bucket(flags["created_at"]) == owned["_b"]),
                           "left_semi")
        unkeyed = activity_flags(new.where(F.col("from_account_id").isNull() | F.col("created_at").isNull()))
        raised = keyed.unionByName(unkeyed).where(F.col("big") | F.col("burst") | F.col("quick")).select(
            "transaction_id", "big", "burst", "quick", F.lit(batch_id).cast("bigint").alias("batch_id"))
        raised = materialize(raised)
        if store.exists(spark, alerts):
            done = spark.read.schema(ALERT_COLUMNS).parquet(alerts).where(F.col("batch_id") == batch_id)
            raised = raised.join(done.select("transaction_id"), "transaction_id", "left_anti")
        store.append(raised, alerts)
        by_day = new.withColumn("day", F.to_date("created_at"))
        # few files per day and micro-batch rather than one per task and day; a busy day is split
        by_day.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(seen)

    return handle


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Current flags per transaction: the OR of its appended alerts."""
    a = spark.read.schema(ALERT_COLUMNS).parquet(alerts)
    return a.groupBy("transaction_id").agg(F.max("big").alias("big"), F.max("burst").alias("burst"),
                                           F.max("quick").alias("quick"))


def start_alerts(spark: SparkSession, feed: str, seen: str, alerts: str, checkpoint: str, once: bool = True,
                 max_files: int | None = None):
    return _run(feed_stream(spark, feed, max_files), alert_handler(seen, alerts), checkpoint, once)


def suspicious_activity_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Suspicious-activity flags over the ledger read as a stream."""
    out_dir = out_dir or run_dir(spark, "suspicious_activity_stream")
    start_alerts(spark, table_path(folder, "bank_transactions"), out_dir + "/seen", out_dir + "/alerts",
                 out_dir + "/checkpoint")
    return current_alerts(spark, out_dir + "/alerts")


# --- daily outgoing totals -------------------------------------------------------------

TOTALS_COLUMNS = "from_account_id bigint, day date, out_count bigint, out_kzt decimal(38,2)"


# A micro-batch out of so many stores the totals of all days, so that readers need no older ones.
ALL_DAYS_EVERY = 50


def _part_day(day: F.Column) -> F.Column:
    return F.coalesce(day.cast("string"), F.lit("none"))


def _version(batch_id: int) -> str:
    """The folder of a micro-batch; every so many hold all days, not only those touched."""
    return f"v={batch_id:012d}" + ("-all" if batch_id % ALL_DAYS_EVERY == 0 else "")


def day_versions(spark: SparkSession, totals: str) -> dict[str, str]:
    """For each stored day, the folder of the newest complete version holding it.

    Each micro-batch writes a version containing only the days it touched, one
    sub-folder per day.  From the newest back to the last version with all days,
    the folders are listed; no data is read, and older versions no longer count,
    however long the stream has been running.
    """
    fs, root = store.filesystem(spark, totals)
    if not fs.exists(root):
        return {}
    latest: dict[str, str] = {}
    versions = sorted((st.getPath() for st in fs.listStatus(root)
                       if st.isDirectory() and st.getPath().getName().startswith("v=")),
                      key=lambda path: path.getName(), reverse=True)
    for v in versions:
        if not fs.exists(v.suffix("/_SUCCESS")):
            continue
        for st in fs.listStatus(v):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("part_day="):
                latest.setdefault(name[len("part_day="):], str(st.getPath()))
        if v.getName().endswith("-all"):
            break
    return latest


def read_totals(spark: SparkSession, totals: str, days: list[str] | None = None) -> DataFrame:
    """The current totals, optionally only of some days (as stored day keys)."""
    latest = day_versions(spark, totals)
    paths = [p for d, p in sorted(latest.items()) if days is None or d in days]
    if not paths:
        return spark.createDataFrame([], TOTALS_COLUMNS)
    return spark.read.schema(TOTALS_COLUMNS).parquet(*paths)


def volume_handler(seen: str, totals: str):
    """foreachBatch function upserting a micro-batch into per-day totals.

    The totals of the days the micro-batch touches are read, merged with its
    totals by key (from_account_id, day) and written as a version of those days
    only; other days are not read or rewritten, except by every
    ``ALL_DAYS_EVERY``-th micro-batch, which writes them all.  A re-executed micro-batch finds its complete version and adds
    nothing.  Seen ids are stored after the totals, so a stop between the two
    writes is repaired by the re-executed micro-batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = unseen(batch, seen, ["transaction_id", "from_account_id", "created_at", "amount_kzt"])
        version = f"{totals.rstrip('/')}/{_version(batch_id)}"
        if not store.exists(spark, version + "/_SUCCESS"):
            delta = materialize(
                new.where(F.col("from_account_id").isNotNull())
                .groupBy("from_account_id", F.to_date("created_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_kzt").alias("_s")))
            # the distinct calendar days of one micro-batch: a short list
            touched = [r[0] for r in delta.select(_part_day(F.col("day"))).distinct().collect()]
            old = read_totals(spark, totals, None if version.endswith("-all") else touched)
            d = delta.withColumnRenamed("from_account_id", "_a").withColumnRenamed("day", "_d")
            on = (old["from_account_id"] == d["_a"]) & old["day"].eqNullSafe(d["_d"])
            merged = old.join(d, on, "full_outer").select(
                F.coalesce(F.col("from_account_id"), F.col("_a")).alias("from_account_id"),
                F.when(F.col("_a").isNotNull(), F.col("_d")).otherwise(F.col("day")).alias("day"),
                (F.coalesce(F.col("out_count"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).alias("out_count"),
                (F.coalesce(F.col("out_kzt"), F.lit(0)) + F.coalesce(F.col("_s"), F.lit(0))).cast("decimal(38,2)").alias("out_kzt"))
            (merged.withColumn("part_day", _part_day(F.col("day"))).hint("rebalance", "part_day")
             .write.partitionBy("part_day").parquet(version))
        store.append(new, seen)

    return handle


def start_volume(spark: SparkSession, feed: str, seen: str, totals: str, checkpoint: str, once: bool = True,
                 max_files: int | None = None):
    return _run(feed_stream(spark, feed, max_files), volume_handler(seen, totals), checkpoint, once)


def daily_volume_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-day, per-account outgoing KZT totals kept up to date from the stream."""
    out_dir = out_dir or run_dir(spark, "daily_volume_stream")
    start_volume(spark, table_path(folder, "bank_transactions"), out_dir + "/seen", out_dir + "/totals",
                 out_dir + "/checkpoint")
    return read_totals(spark, out_dir + "/totals")


LEDGER_INGEST_STREAM_SQL = """
SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount_kzt, type, status, created_at
FROM bank_transactions
"""


DAILY_VOLUME_STREAM_SQL = """
WITH l AS (SELECT DISTINCT * FROM bank_transactions)
SELECT from_account_id, CAST(created_at AS DATE) AS day, count(*) AS out_count,
       CAST(coalesce(sum(amount_kzt), 0) AS DECIMAL(38,2)) AS out_kzt
FROM l WHERE from_account_id IS NOT NULL GROUP BY 1, 2
"""
