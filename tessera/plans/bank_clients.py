"""Accounts and clients in detail: statements with running balances, and clients that
belong together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import letter_key
from tessera.operators.hierarchy import connected
from tessera.operators.running import running_totals
from tessera.operators.sizing import materialize
from tessera.plans.bank_reports import AS_OF, holder_totals
from tessera.sources.tables import as_tables

CLIENT_KEYS = ("iin", "phone", "email")


def ledger_entries(ledger: DataFrame) -> DataFrame:
    """A debit for the source and a credit for the destination of every completed row."""
    leg = lambda side, place, account: F.struct(F.col(account).alias("account_id"), F.lit(side).alias("side"),
                                                F.lit(place).alias("_place"))
    return ledger.where(F.col("status") == "completed").select(
        "transaction_id", "created_at", "amount",
        F.explode(F.array(leg("debit", 0, "from_account_id"), leg("credit", 1, "to_account_id"))).alias("_leg")).select(
            "_leg.*", "transaction_id", "created_at", "amount").where(F.col("account_id").isNotNull())


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's completed ledger movements in time order, with the balance after each.

    Entries are numbered from 1 per account; those without a time come first.  A movement
    counts in its own amount, a NULL amount as 0, and an account with a NULL balance has NULL
    balances.  An account's movements are split by day, so that a house account with a
    tenth of the ledger is worked on by many tasks.
    """
    t = as_tables(spark, folder)
    entries = ledger_entries(t.ledger_rows("from_account_id", "to_account_id", "amount", "status", "created_at",
                                           where=F.col("status") == "completed"))
    change = F.coalesce(F.when(F.col("side") == "debit", -F.col("amount")).otherwise(F.col("amount")), F.lit(0))
    day = F.coalesce(F.datediff(F.to_date("created_at"), F.lit(dt.date(1970, 1, 1))), F.lit(-2**31))
    rows = running_totals(
        entries, "account_id", day, [F.asc_nulls_first("created_at"), F.asc("transaction_id"), F.asc("_place")],
        {"entry_no": F.lit(1).cast("bigint"), "_change": change}, opening=t.accounts.select("account_id", "balance"))
    return rows.select("account_id", "entry_no", "transaction_id", "side", "created_at", "amount",
                       (F.col("balance") + F.col("_change")).cast("decimal(38,2)").alias("balance_after"))


def connected_clients(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Groups of holders linked by a shared iin, phone or email, directly or through others.

    Values are compared without outer spaces and letter by letter in lower case; empty ones
    link nobody.  Every holder is linked to the first one with the same value, not to all of
    them, so a number shared by a third of the holders makes no more links than any other.
    ``group_kzt`` adds up the balances of the group at the rates of ``as_of``.
    """
    t = as_tables(spark, folder)
    keys = materialize(t.account_holders.select("customer_id", F.explode(F.array(
        *[F.struct(F.lit(kind).alias("kind"), letter_key(kind).alias("value")) for kind in CLIENT_KEYS])).alias("_key"))
        .select("customer_id", "_key.*").where(F.col("value") != ""))
    first = keys.groupBy("kind", "value").agg(F.min("customer_id").alias("b"), F.count("*").alias("_holders"))
    links = keys.join(first.where(F.col("_holders") > 1), ["kind", "value"]).select(F.col("customer_id").alias("a"), "b")
    members = connected(links).select(F.col("node").alias("customer_id"), F.col("group").alias("group_id"))
    totals = members.join(holder_totals(t, as_of), "customer_id", "left").groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("total_kzt").cast("decimal(38,8)").alias("group_kzt"))
    return members.join(totals, "group_id").select("customer_id", "group_id", "group_size", "group_kzt")
