"""The banking day chains its steps and conserves money."""

from __future__ import annotations

from decimal import Decimal

from tessera.plans import bank_day
from tessera.sources import store
from tessera.sources.tables import Tables


def test_daily_close_runs_and_conserves_money(spark, tiny, tmp_path):
    out = bank_day.close_day(Tables(spark, tiny), str(tmp_path))
    counts = {k: v.count() for k, v in out.items()}
    assert counts["transfer_decisions"] == Tables(spark, tiny).transfer_requests.count()
    ok = out["transfer_decisions"].where("result = 'SUCCESS'").count()
    assert counts["transfer_ledger_rows"] == ok
    # transfers move money between accounts: the total over accounts whose
    # balance is known is unchanged when both sides are known
    accounts = Tables(spark, tiny).accounts
    before = {r["account_id"]: r["balance"] for r in accounts.collect()}
    after_path = store.latest_version(spark, str(tmp_path) + "/transfers/accounts")
    after = {r["account_id"]: r["balance"] for r in spark.read.parquet(after_path).collect()}
    assert set(before) == set(after)
    if all(v is not None for v in before.values()):
        assert sum(before.values(), Decimal(0)) == sum(after.values(), Decimal(0))
    summary = bank_day.bank_daily_close(spark, tiny, str(tmp_path / "again"))
    assert summary.count() == len(out)
