"""Integrity checks and validated loads for the bank tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.discovery import Structure
from tessera.operators.quality import duplicated, failed_rules, orphans, profile_keys as profile_candidates
from tessera.operators.relational import fails, when_true
from tessera.session import run_dir
from tessera.sources import store
from tessera.sources.tables import SCHEMAS, as_tables

# Currency codes the bank keeps accounts and requests in.
KNOWN_CURRENCIES = ("KZT", "USD", "EUR", "RUB")
# Holder statuses allowed by the holder table.
HOLDER_STATUSES = ("active", "blocked", "frozen")


def account_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts breaking the declared row rules; unknown tests pass."""
    a = duplicated(as_tables(spark, folder).accounts, ["account_number"], "_dup_number")
    rules = [
        ("currency_known", fails(F.col("currency").isin(*KNOWN_CURRENCIES))),
        ("account_number_unique", F.col("_dup_number")),
        ("closed_after_opened", fails(F.col("closed_at") >= F.col("opened_at"))),
    ]
    return a.select("account_id", failed_rules(rules).alias("failed")).where(F.size("failed") > 0)


ACCOUNT_RULE_VIOLATIONS_SQL = """
WITH d AS (SELECT account_number FROM accounts WHERE account_number IS NOT NULL
           GROUP BY account_number HAVING count(*) > 1),
f AS (SELECT a.account_id,
             list_filter([CASE WHEN NOT coalesce(a.currency IN ('KZT','USD','EUR','RUB'), true) THEN 'currency_known' END,
                          CASE WHEN a.account_number IN (SELECT account_number FROM d) THEN 'account_number_unique' END,
                          CASE WHEN NOT coalesce(a.closed_at >= a.opened_at, true) THEN 'closed_after_opened' END],
                         lambda x: x IS NOT NULL) AS failed
      FROM accounts a)
SELECT * FROM f WHERE len(failed) > 0
"""


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the bank tables whose non-NULL reference matches no parent."""
    t = as_tables(spark, folder)
    holders = t.account_holders
    accounts = t.accounts
    owners = orphans(accounts, "customer_id", holders, "customer_id").select(
        F.lit("accounts").alias("child_table"), F.lit("customer_id").alias("child_column"),
        F.col("account_id").alias("child_key"), F.col("customer_id").alias("missing_value"))
    # one pass over the ledger for both references; copies of a transaction are
    # dropped last, among the few rows without an account
    sides = F.array(*[F.struct(F.lit(c).alias("child_column"), F.col(c).alias("missing_value"))
                      for c in ("from_account_id", "to_account_id")])
    ends = t.bank_transactions.select(F.col("transaction_id").alias("child_key"), F.explode(sides).alias("side"))
    ends = ends.select(F.lit("bank_transactions").alias("child_table"), "side.child_column", "child_key", "side.missing_value")
    return owners.unionByName(orphans(ends, "missing_value", accounts, "account_id").distinct())


CHECK_FOREIGN_KEYS_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id FROM bank_transactions)
SELECT 'accounts' AS child_table, 'customer_id' AS child_column, account_id AS child_key, customer_id AS missing_value
FROM accounts a WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_holders h WHERE h.customer_id = a.customer_id)
UNION ALL
SELECT 'bank_transactions', 'from_account_id', transaction_id, from_account_id FROM l
WHERE from_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = l.from_account_id)
UNION ALL
SELECT 'bank_transactions', 'to_account_id', transaction_id, to_account_id FROM l
WHERE to_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = l.to_account_id)
"""


def holder_checks(holders: DataFrame, stored: DataFrame) -> DataFrame:
    """Holders with ``valid`` and ``reasons`` (failed rule names, in order).

    A number or id that a ``stored`` holder has may only come again with that
    same holder, as it does when a batch is loaded once more.
    """
    h = duplicated(holders, ["iin"], "_dup_iin")
    owners = stored.where("iin is not null").groupBy(F.col("iin").alias("_iin")).agg(F.collect_set("customer_id").alias("_owners"))
    numbers = stored.groupBy(F.col("customer_id").alias("_id")).agg(
        F.collect_set(F.coalesce("iin", F.lit(""))).alias("_numbers"))
    h = h.join(owners, F.col("iin") == F.col("_iin"), "left").join(numbers, F.col("customer_id") == F.col("_id"), "left")
    rules = [
        ("iin_fits", F.col("iin").isNotNull() & (F.length("iin") != 12)),
        ("iin_unique", F.col("_dup_iin") | (F.col("_iin").isNotNull() & ~when_true(F.array_contains("_owners", F.col("customer_id"))))),
        ("status_known", fails(F.col("status").isin(*HOLDER_STATUSES))),
        ("customer_id_free", ~F.array_contains("_numbers", F.coalesce("iin", F.lit("")))),
    ]
    reasons = failed_rules(rules)
    return h.select(*holders.columns, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


def validated_holder_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check a batch of holders, also against those loaded before; valid rows
    go to the holder table and the rest, with reasons, to a quarantine table."""
    out_dir = out_dir or run_dir(spark, "validated_holder_load")
    stored = store.read_latest_or_folder(spark, out_dir + "/account_holders", SCHEMAS["account_holders"])
    checked = holder_checks(as_tables(spark, folder).account_holders, stored)
    path = store.write_version(checked, out_dir + "/staging")
    staged = spark.read.parquet(path)
    store.append_new(staged.where("valid").drop("valid", "reasons"), out_dir + "/account_holders", ["customer_id"])
    rejected = staged.where(~F.col("valid")).drop("valid")
    store.append_new(rejected, out_dir + "/account_holders_quarantine", rejected.columns)
    return staged.select("customer_id", "valid", "reasons")


VALIDATED_HOLDER_LOAD_SQL = """
WITH d AS (SELECT iin FROM account_holders WHERE iin IS NOT NULL GROUP BY iin HAVING count(*) > 1),
r AS (SELECT customer_id,
             list_filter([CASE WHEN iin IS NOT NULL AND length(iin) <> 12 THEN 'iin_fits' END,
                          CASE WHEN iin IN (SELECT iin FROM d) THEN 'iin_unique' END,
                          CASE WHEN NOT coalesce(status IN ('active','blocked','frozen'), true) THEN 'status_known' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM account_holders)
SELECT customer_id, len(reasons) = 0 AS valid, reasons FROM r
"""


def request_checks(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfer requests with ``valid`` and ``reasons`` against the rules and
    the accounts table (numbers must exist, active or not)."""
    numbers = accounts.where(F.col("account_number").isNotNull()).select("account_number").distinct()
    src = numbers.select(F.col("account_number").alias("_src"))
    dst = numbers.select(F.col("account_number").alias("_dst"))
    r = (requests.join(src, requests["from_account"] == src["_src"], "left")
         .join(dst, requests["to_account"] == dst["_dst"], "left"))
    rules = [
        ("amount_positive", ~when_true(F.col("amount") > 0)),
        ("currency_known", fails(F.col("currency").isin(*KNOWN_CURRENCIES))),
        ("from_required", F.col("from_account").isNull()),
        ("to_required", F.col("to_account").isNull()),
        ("from_exists", F.col("from_account").isNotNull() & F.col("_src").isNull()),
        ("to_exists", F.col("to_account").isNotNull() & F.col("_dst").isNull()),
    ]
    reasons = failed_rules(rules)
    return r.select(*requests.columns, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


def validated_request_load(spark: SparkSession, folder: str, mode: str = "quarantine",
                           out_dir: str | None = None) -> DataFrame:
    """Check a batch of transfer requests and load it.

    ``quarantine``: valid rows go to the requests table, rejected rows with
    reasons to a quarantine table.  ``fail``: nothing loads if any row is
    invalid.  Returns (seq, valid, reasons) for every request.
    """
    if mode not in ("quarantine", "fail"):
        raise ValueError(f"unknown mode {mode!r}")
    t = as_tables(spark, folder)
    checked = request_checks(t.transfer_requests, t.accounts)
    out_dir = out_dir or run_dir(spark, "validated_request_load")
    staged = spark.read.parquet(store.write_version(checked, out_dir + "/staging"))
    any_invalid = staged.where(~F.col("valid")).limit(1).count() > 0
    if mode == "quarantine" or not any_invalid:
        loaded = staged.where("valid").drop("valid", "reasons")
        store.append_new(loaded, out_dir + "/transfer_requests", loaded.columns)
        if mode == "quarantine":
            rejected = staged.where(~F.col("valid")).drop("valid")
            store.append_new(rejected, out_dir + "/transfer_requests_quarantine", rejected.columns)
    return staged.select("seq", "valid", "reasons")


VALIDATED_REQUEST_LOAD_SQL = """
WITH r AS (
  SELECT q.seq,
         list_filter([CASE WHEN NOT coalesce(q.amount > 0, false) THEN 'amount_positive' END,
                      CASE WHEN NOT coalesce(q.currency IN ('KZT','USD','EUR','RUB'), true) THEN 'currency_known' END,
                      CASE WHEN q.from_account IS NULL THEN 'from_required' END,
                      CASE WHEN q.to_account IS NULL THEN 'to_required' END,
                      CASE WHEN q.from_account IS NOT NULL AND NOT EXISTS
                           (SELECT 1 FROM accounts a WHERE a.account_number = q.from_account) THEN 'from_exists' END,
                      CASE WHEN q.to_account IS NOT NULL AND NOT EXISTS
                           (SELECT 1 FROM accounts a WHERE a.account_number = q.to_account) THEN 'to_exists' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM transfer_requests q)
SELECT seq, len(reasons) = 0 AS valid, reasons FROM r
"""


def holder_delete_restrict(spark: SparkSession, folder: str, cond: F.Column | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Holders chosen for deletion that accounts still refer to.

    The chosen holders without accounts are deleted (the remaining holders are
    written as a new version); the restricted ones are returned with the
    number of accounts referring to them.
    """
    t = as_tables(spark, folder)
    cond = F.col("status") == "blocked" if cond is None else cond
    h = t.account_holders
    chosen = h.where(when_true(cond))
    refs = (t.accounts.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("_c"))
            .agg(F.count(F.lit(1)).alias("open_accounts")))
    restricted = chosen.join(refs, chosen["customer_id"] == refs["_c"]).select("customer_id", "open_accounts")
    deletable = chosen.join(refs, chosen["customer_id"] == refs["_c"], "left_anti").select("customer_id")
    remaining = h.join(deletable, "customer_id", "left_anti")
    store.write_version(remaining, (out_dir or run_dir(spark, "holder_delete_restrict")) + "/account_holders")
    return restricted


HOLDER_DELETE_RESTRICT_SQL = """
SELECT h.customer_id, count(*) AS open_accounts
FROM account_holders h JOIN accounts a ON a.customer_id = h.customer_id
WHERE h.status = 'blocked'
GROUP BY h.customer_id
"""

# Candidate keys profiled by default for each table.
DEFAULT_CANDIDATES = {
    "accounts": [["account_id"], ["account_number"], ["customer_id"], ["customer_id", "currency"],
                 ["account_id", "currency"]],
    "account_holders": [["customer_id"], ["iin"], ["email"], ["iin", "email"], ["customer_id", "iin"]],
    "bank_transactions": [["transaction_id"], ["from_account_id", "created_at"],
                          ["transaction_id", "created_at"]],
}


def profile_keys(spark: SparkSession, folder: str, table: str = "accounts",
                 candidates: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """Which candidate column sets identify every row, and which are minimal.

    All rows count, repeats included (the raw ledger feed is profiled as
    delivered).
    """
    cands = [list(c) for c in (candidates or DEFAULT_CANDIDATES[table])]
    return profile_candidates(as_tables(spark, folder).read(table), table, cands)


PROFILE_KEYS_SQL = """
WITH k AS (
  SELECT (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts GROUP BY account_id)) AS k0,
         (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts GROUP BY account_number)) AS k1,
         (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts GROUP BY customer_id)) AS k2,
         (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts GROUP BY customer_id, currency)) AS k3,
         (SELECT coalesce(max(n), 0) <= 1 FROM (SELECT count(*) AS n FROM accounts GROUP BY account_id, currency)) AS k4)
SELECT 'accounts' AS table_name, ['account_id'] AS columns, k0 AS is_superkey, k0 AS is_minimal FROM k
UNION ALL SELECT 'accounts', ['account_number'], k1, k1 FROM k
UNION ALL SELECT 'accounts', ['customer_id'], k2, k2 FROM k
UNION ALL SELECT 'accounts', ['customer_id', 'currency'], k3, k3 AND NOT k2 FROM k
UNION ALL SELECT 'accounts', ['account_id', 'currency'], k4, k4 AND NOT k0 FROM k
"""


KEYED_TABLES = ("accounts", "account_holders", "bank_transactions", "employees", "assignments")


def discover_keys(spark: SparkSession, folder: str, tables: Sequence[str] = KEYED_TABLES) -> DataFrame:
    """All minimal sets of columns that tell the different rows of each table apart.

    ``has_nulls`` marks sets with a NULL in one of their columns, which cannot become a
    declared primary key.
    """
    t = as_tables(spark, folder)
    found = []
    for name in tables:
        table = t.read(name)
        structure = Structure(table)
        nulls = table.agg(*[F.coalesce(F.bool_or(F.col(c).isNull()), F.lit(False)).alias(c) for c in table.columns]).first()
        for key in map(structure.names, structure.keys()):
            found.append((name, key, any(nulls[c] for c in key)))
    return spark.createDataFrame(found, "table_name string, columns array<string>, has_nulls boolean")
