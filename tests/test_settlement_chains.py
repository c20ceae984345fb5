"""Settlement on small hand-built tables with long dependency chains.

The rows below are made up for the test: account numbers, holders and
amounts are invented.  They chain credits across accounts (each transfer
funds the next one), include refusals that free funds for later requests,
a self-transfer, NULL balances, a blocked holder, an unknown account, a
missing rate and a daily limit.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tessera.operators import settlement
from tessera.sources.tables import SCHEMAS


def _arrow_type(t: str):
    if t.startswith("decimal"):
        p, s = t[8:-1].split(",")
        return pa.decimal128(int(p), int(s))
    return {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "date": pa.date32(),
            "timestamp_ntz": pa.timestamp("us")}[t]


def write(folder, name, rows):
    fields = [part.split(" ", 1) for part in SCHEMAS[name].split(", ")]
    schema = pa.schema([(n, _arrow_type(t)) for n, t in fields])
    cols = {n: [r.get(n) for r in rows] for n, _ in fields}
    pq.write_table(pa.table(cols, schema=schema), f"{folder}/{name}.parquet")


D = Decimal
T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def build(folder, n_chain: int = 12):
    holders = [
        {"customer_id": 1, "iin": "000000000001", "status": "active", "daily_limit_kzt": D("1000000.00")},
        {"customer_id": 2, "iin": "000000000002", "status": "blocked", "daily_limit_kzt": D("1000000.00")},
        {"customer_id": 3, "iin": "000000000003", "status": None, "daily_limit_kzt": D("150.00")},
    ]
    accounts = []
    for i in range(n_chain):
        accounts.append({"account_id": 100 + i, "customer_id": 1, "account_number": f"KZ{i:03d}",
                         "currency": "KZT", "balance": D("100.00") if i == 0 else D("0.00"), "is_active": True})
    accounts += [
        {"account_id": 200, "customer_id": 2, "account_number": "KZB", "currency": "KZT", "balance": D("500.00"),
         "is_active": True},
        {"account_id": 201, "customer_id": 3, "account_number": "KZL", "currency": "KZT", "balance": D("1000.00"),
         "is_active": True},
        {"account_id": 202, "customer_id": 1, "account_number": "KZN", "currency": "KZT", "balance": None,
         "is_active": True},
        {"account_id": 203, "customer_id": 9, "account_number": "KZX", "currency": "USD", "balance": D("10.00"),
         "is_active": False},
    ]
    requests = []
    seq = 1
    # the chain, issued backwards in seq order first (refused), then forwards (accepted one by one)
    for i in reversed(range(1, n_chain - 1)):
        requests.append((seq, f"KZ{i:03d}", f"KZ{i + 1:03d}", D("100.00"), "KZT"))
        seq += 1
    for i in range(n_chain - 1):
        requests.append((seq, f"KZ{i:03d}", f"KZ{i + 1:03d}", D("100.00"), "KZT"))
        seq += 1
    requests += [
        (seq, "KZ011", "KZ011", D("50.00"), "KZT"),     # self-transfer
        (seq + 1, "KZB", "KZ000", D("10.00"), "KZT"),   # blocked holder
        (seq + 2, "KZL", "KZ000", D("100.00"), "KZT"),  # within the limit
        (seq + 3, "KZL", "KZ000", D("100.00"), "KZT"),  # over the daily limit
        (seq + 4, "KZN", "KZ000", D("5.00"), "KZT"),    # NULL balance passes
        (seq + 5, "KZ000", "KZN", D("5.00"), "KZT"),    # credit to a NULL balance
        (seq + 6, "KZ000", "KZX", D("1.00"), "KZT"),    # inactive destination
        (seq + 7, "KZ000", "KZ001", D("1.00"), "GBP"),  # no rate
        (seq + 8, "nobody", "KZ000", D("1.00"), "KZT"),
        (seq + 9, "KZ000", "KZ001", D("0.00"), "KZT"),
        (seq + 10, "KZ000", "KZ001", None, "KZT"),
    ]
    rows = [{"seq": s, "requested_at": T0 + dt.timedelta(minutes=s), "from_account": f, "to_account": t_,
             "amount": a, "currency": c, "ignore_daily_limit": None} for s, f, t_, a, c in requests]
    write(folder, "account_holders", holders)
    write(folder, "accounts", accounts)
    write(folder, "transfer_requests", rows)
    write(folder, "exchange_rates", [{"rate_id": 1, "from_currency": "USD", "to_currency": "KZT",
                                      "rate": D("500.000000"), "valid_from": T0, "valid_to": T0 + dt.timedelta(days=1)}])
    write(folder, "bank_transactions", [{"transaction_id": 1, "from_account_id": 201, "to_account_id": 100,
                                         "amount": D("10.00"), "currency": "KZT", "amount_kzt": D("10.00"),
                                         "type": "transfer", "status": "completed", "created_at": T0}])
    write(folder, "audit_log", [{"log_id": 1, "table_name": "accounts", "action": "INSERT", "changed_at": T0}])


@pytest.fixture()
def chain(tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    build(str(folder))
    return str(folder)


@pytest.mark.parametrize("length, together, rounds", [(200, 500_000, 2), (9, 1, 12)])
def test_a_long_chain_takes_few_rounds(spark, monkeypatch, length, together, rounds):
    """Each account can only pay with what the one before has sent it."""
    folds = []
    monkeypatch.setattr(settlement, "TOGETHER_MAX_EVENTS", together)
    monkeypatch.setattr(settlement, "fold_once", lambda *a, fold=settlement.fold_once: folds.append(1) or fold(*a))
    openings = spark.createDataFrame([(i, D(100 if i == 0 else 0)) for i in range(length + 1)], "account_id long, balance decimal(18,2)")
    # the chain tried once too early, from its end, and once in order
    moves = [(length - i, length - 1 - i) for i in range(length - 1)] + [(length + 1 + i, i) for i in range(length)]
    debits = spark.createDataFrame([(seq, i, D(100)) for seq, i in moves], "seq long, account_id long, amount decimal(18,2)")
    credits = spark.createDataFrame([(seq, i + 1, D(100)) for seq, i in moves], "seq long, account_id long, amount decimal(18,2)")
    out = settlement.settle(openings, debits, lambda accepted: credits.join(accepted, "seq", "left_semi"), settlement.Rules()).collect()
    assert {r["seq"]: r["result"] for r in out if r["seq"] is not None} == {
        seq: "SUCCESS" if seq > length else "A004" for seq, _ in moves}
    assert {r["account_id"]: r["balance_after"] for r in out if r["seq"] is None} == {i: 100 * (i == length) for i in range(length + 1)}
    assert len(folds) <= rounds
