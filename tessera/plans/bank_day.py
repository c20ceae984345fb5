"""The whole banking day as one job.

Steps, each reading the state the previous one left:

1. load the delivered ledger feed into the ledger (once per transaction id);
2. settle the transfer requests in seq order (ledger rows, audit rows,
   closing balances);
3. run the payroll batches on the balances and ledger after the transfers;
4. refresh the stored salary summary over the final ledger;
5. produce the daily volume report and the suspicious-activity list.

Every step writes under one run folder; the result lists each step's output
and its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bank_ledger import run_payroll_to, settle_transfers_to
from tessera.plans.bank_reports import daily_transaction_report, suspicious_activity
from tessera.plans.bank_storage import load_ledger
from tessera.session import run_dir
from tessera.sources.tables import SCHEMAS, Tables, as_tables

LEDGER = SCHEMAS["bank_transactions"]
AUDIT = SCHEMAS["audit_log"]


def close_day(t: Tables, out_dir: str) -> dict[str, DataFrame]:
    """Run the banking day over the tables ``t``; outputs go to ``out_dir``."""
    spark = t.spark
    ledger = load_ledger(t.read("bank_transactions"), out_dir + "/ledger")
    settled = settle_transfers_to(t.with_tables(bank_transactions=ledger), out_dir + "/transfers")
    after_transfers = ledger.unionByName(settled["ledger"].select(*ledger.columns))
    audit = t.audit_log.unionByName(settled["audit"].drop("seq"))
    payroll = run_payroll_to(
        t.with_tables(bank_transactions=after_transfers, accounts=settled["accounts"], audit_log=audit),
        out_dir + "/payroll")
    final_ledger = after_transfers.unionByName(payroll["ledger"].select(*ledger.columns))
    final = t.with_tables(bank_transactions=final_ledger)
    return {
        "ledger_loaded": ledger,
        "transfer_decisions": settled["decisions"],
        "transfer_ledger_rows": settled["ledger"],
        "transfer_audit_rows": settled["audit"],
        "payroll_results": payroll["report"],
        "payroll_ledger_rows": payroll["ledger"],
        "salary_batch_summary": payroll["summary"],
        "daily_transaction_report": daily_transaction_report(spark, final),
        "suspicious_activity": suspicious_activity(spark, final),
    }


def bank_daily_close(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole banking day; one row per step output with its row count."""
    outputs = close_day(as_tables(spark, folder), out_dir or run_dir(spark, "bank_daily_close"))
    summary = None
    for i, (name, df) in enumerate(outputs.items()):
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i + 1).alias("step"), F.lit(name).alias("output"), "rows")
        summary = one if summary is None else summary.unionByName(one)
    return summary
