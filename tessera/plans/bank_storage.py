"""Loading, laying out, copying and merging the bank tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import email_key
from tessera.operators.changes import insert_if_absent
from tessera.session import run_dir
from tessera.sources import store
from tessera.sources.tables import BANK_TABLES, SCHEMAS, STAFF_TABLES, as_tables, read_table


LEDGER_COLUMNS = SCHEMAS["bank_transactions"]


def load_ledger(feed: DataFrame, target: str) -> DataFrame:
    """Append the feed's transactions that the target table lacks.

    ON CONFLICT DO NOTHING by transaction id: an id already stored keeps its
    stored row, and repeats within the feed (identical copies) load once.
    The append is one job commit, so a rerun after a stop, or a second run,
    finds the ids present and adds nothing twice.
    """
    spark = feed.sparkSession
    existing = store.read_latest_or_folder(spark, target, LEDGER_COLUMNS)
    fresh = insert_if_absent(existing, feed, ["transaction_id"])
    store.append(fresh, target)
    return spark.read.schema(LEDGER_COLUMNS).parquet(target)


def load_ledger_ignore_conflicts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the delivered ledger feed into the ledger table, once per id."""
    target = target or run_dir(spark, "load_ledger_ignore_conflicts") + "/ledger"
    return load_ledger(read_table(spark, folder, "bank_transactions"), target)


LOAD_LEDGER_IGNORE_CONFLICTS_SQL = """
SELECT DISTINCT * FROM bank_transactions
"""


def write_ledger_clustered(spark: SparkSession, folder: str, target: str | None = None,
                           files_per_task: int = 4) -> DataFrame:
    """Store the ledger for lookups by day, by source accounts and by account pair.

    No single order serves all three, so there are two copies: ``by_day`` has a folder per
    day, and ``by_account`` is sorted by source and destination over all days, so that the
    statistics of its files rule out all but a few.  ``read_ledger`` picks the right one.
    """
    ledger = as_tables(spark, folder).ledger.withColumn("day", F.to_date("created_at"))
    target = target or run_dir(spark, "write_ledger_clustered") + "/ledger"
    files = files_per_task * max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pair = ["from_account_id", "to_account_id"]
    for copy, order in (("by_day", ["day", *pair]), ("by_account", [*pair, "created_at", "transaction_id"])):
        writer = ledger.repartitionByRange(files, *order).sortWithinPartitions(*order).write
        (writer.partitionBy("day") if copy == "by_day" else writer).parquet(f"{target}/{copy}")
        ledger = read_ledger(spark, target)
    return read_ledger(spark, target).select("transaction_id", "from_account_id", "to_account_id", "amount_kzt",
                                             "type", "created_at", "day")


def read_ledger(spark: SparkSession, target: str, day: dt.date | None = None, sources: tuple[int, int] | None = None,
                pair: tuple[int, int] | None = None) -> DataFrame:
    """The ledger stored at ``target``, or its rows of one day, of a range of source accounts
    or of an account pair, read from the copy that needs the fewest files."""
    copy = "by_account" if (sources or pair) else "by_day"
    rows = spark.read.schema(LEDGER_COLUMNS + ", day date").parquet(f"{target}/{copy}")
    if day:
        rows = rows.where(F.col("day") == F.lit(day))
    if sources:
        rows = rows.where(F.col("from_account_id").between(*sources))
    if pair:
        rows = rows.where((F.col("from_account_id") == pair[0]) & (F.col("to_account_id") == pair[1]))
    return rows


WRITE_LEDGER_CLUSTERED_SQL = """
SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount_kzt, type, created_at,
       CAST(created_at AS DATE) AS day
FROM bank_transactions
"""


def write_lookup_keys(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Accounts with their owner's email key and an active flag, stored
    partitioned by active and opening year for pruned lookups."""
    t = as_tables(spark, folder)
    h = t.account_holders.select(F.col("customer_id").alias("_c"), email_key().alias("email_key"))
    a = t.accounts
    keyed = a.join(h, a["customer_id"] == h["_c"], "left").select(
        "account_id", "customer_id", "account_number", "email_key",
        F.coalesce(F.col("is_active"), F.lit(False)).alias("active"), F.year("opened_at").alias("open_year"))
    target = target or run_dir(spark, "write_lookup_keys") + "/account_keys"
    keyed.write.partitionBy("active", "open_year").parquet(target)
    stored = spark.read.schema(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keyed.schema)).parquet(target)
    return stored.select("account_id", "customer_id", "account_number", "email_key",
                         F.col("active").cast("boolean").alias("active"), F.col("open_year").cast("int"))


WRITE_LOOKUP_KEYS_SQL = """
SELECT a.account_id, a.customer_id, a.account_number, lower(trim(h.email)) AS email_key,
       coalesce(a.is_active, false) AS active, CAST(year(a.opened_at) AS INTEGER) AS open_year
FROM accounts a LEFT JOIN account_holders h ON h.customer_id = a.customer_id
"""


def copy_table(spark: SparkSession, source: DataFrame, path: str, name: str) -> DataFrame:
    """Write one table to ``path`` and compare the copy with the source.

    ``same`` is an exact multiset comparison: both sides are grouped together by
    all columns, and every distinct row must occur equally often in each.
    """
    source.write.parquet(path)
    copy = spark.read.schema(source.schema).parquet(path)

    both = source.withColumn("_copied", F.lit(0)).unionByName(copy.withColumn("_copied", F.lit(1)))
    rows = both.groupBy(*source.columns).agg(F.sum(1 - F.col("_copied")).alias("_here"), F.sum("_copied").alias("_there"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return rows.agg(total("_here").alias("source_rows"), total("_there").alias("copied_rows"),
                    F.coalesce(F.every(F.col("_here") == F.col("_there")), F.lit(True)).alias("same")).select(
        F.lit(name).alias("table_name"), "source_rows", "copied_rows", "same")


def backup_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copy every bank and staff table to a backup folder and verify it."""
    target = target or run_dir(spark, "backup_tables")
    out = None
    for name in BANK_TABLES + STAFF_TABLES:
        one = copy_table(spark, read_table(spark, folder, name), f"{target}/{name}", name)
        out = one if out is None else out.unionByName(one)
    return out


BACKUP_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS source_rows, count(*) AS copied_rows, true AS same FROM {n}"
    for n in BANK_TABLES + STAFF_TABLES)


def latest_account_changes(audit: DataFrame) -> DataFrame:
    """Per account id, the latest UPDATE audit row (by changed_at, log_id)."""
    upd = audit.where((F.col("table_name") == "accounts") & (F.col("action") == "UPDATE")
                      & F.col("record_id").isNotNull())
    return upd.groupBy(F.col("record_id").alias("_id")).agg(
        F.max_by("new_values", F.struct("changed_at", "log_id")).alias("_doc"))


def _typed_field(doc: F.Column, key: str, kinds: tuple[str, ...], as_type: str) -> tuple[F.Column, F.Column]:
    """(present, value) of a top-level JSON field of one of ``kinds``.

    ``present`` is true when the key holds JSON null (value NULL) or a value
    of an accepted kind; a missing key or another kind is not present.
    """
    v = F.try_parse_json(doc)
    path = f"$['{key}']"
    field = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(field)
    is_null = F.coalesce(F.is_variant_null(field), F.lit(False))
    ok = F.coalesce(kind.isin(*kinds) | (kind.startswith("DECIMAL") & F.lit("DECIMAL" in kinds)), F.lit(False))
    value = F.when(ok & ~is_null, F.try_variant_get(v, path, as_type))
    return is_null | ok, value


NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def merge_account_changes(accounts: DataFrame, audit: DataFrame) -> DataFrame:
    """Accounts with the latest audited UPDATE of each merged in by key.

    The keys ``balance`` and ``is_active`` of new_values replace those
    columns: JSON null sets NULL, a missing key or a value of another kind
    keeps the old value; the balance is rounded half up to 2 places.
    """
    latest = latest_account_changes(audit)
    j = accounts.join(latest, accounts["account_id"] == latest["_id"], "left")
    doc = F.col("_doc")
    bal_set, bal = _typed_field(doc, "balance", NUMBER_KINDS, "decimal(38,10)")
    act_set, act = _typed_field(doc, "is_active", ("BOOLEAN",), "boolean")
    changed = F.col("_id").isNotNull()
    out = []
    for c in accounts.columns:
        if c == "balance":
            out.append(F.when(changed & bal_set, F.round(bal, 2).cast("decimal(18,2)")).otherwise(F.col(c)).alias(c))
        elif c == "is_active":
            out.append(F.when(changed & act_set, act).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out, changed.alias("changed"))


def apply_audit_updates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the latest audited account changes into a new accounts version."""
    t = as_tables(spark, folder)
    merged = merge_account_changes(t.accounts, t.audit_log)
    target = target or run_dir(spark, "apply_audit_updates") + "/accounts"
    path = store.write_version(merged.drop("changed"), target)
    flags = merged.select(F.col("account_id").alias("_a"), "changed")
    stored = spark.read.parquet(path)
    return stored.join(flags, stored["account_id"] == flags["_a"]).select("account_id", "balance", "is_active",
                                                                         "changed")


APPLY_AUDIT_UPDATES_SQL = """
WITH u AS (
  SELECT record_id, new_values FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC NULLS LAST, log_id DESC) AS rn
    FROM audit_log WHERE table_name = 'accounts' AND action = 'UPDATE' AND record_id IS NOT NULL) WHERE rn = 1),
j AS (
  SELECT a.account_id, a.balance, a.is_active, u.record_id IS NOT NULL AS changed,
         CASE WHEN json_valid(u.new_values) THEN json_type(u.new_values, '$.balance') END AS bt,
         CASE WHEN json_valid(u.new_values) THEN json_type(u.new_values, '$.is_active') END AS akind,
         CASE WHEN json_valid(u.new_values) THEN json_extract(u.new_values, '$.balance') END AS bv,
         CASE WHEN json_valid(u.new_values) THEN json_extract(u.new_values, '$.is_active') END AS av
  FROM accounts a LEFT JOIN u ON u.record_id = a.account_id)
SELECT account_id,
       CASE WHEN NOT changed THEN balance
            WHEN bt = 'NULL' THEN NULL
            WHEN bt IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(round(CAST(CAST(bv AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
            ELSE balance END AS balance,
       CASE WHEN NOT changed THEN is_active
            WHEN akind = 'NULL' THEN NULL
            WHEN akind = 'BOOLEAN' THEN CAST(CAST(av AS VARCHAR) AS BOOLEAN)
            ELSE is_active END AS is_active,
       changed
FROM j
"""
