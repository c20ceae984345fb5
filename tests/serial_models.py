"""Plain-Python models of the order-dependent ledger jobs.

Each model reads the Parquet tables with pyarrow and handles requests one at
a time in order, exactly as the jobs are specified; the Spark jobs must give
the same decisions.
"""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def unique_ledger(folder: str) -> list[dict]:
    seen = {}
    for r in rows(folder, "bank_transactions"):
        seen.setdefault(r["transaction_id"], r)
    return list(seen.values())


class RateModel:
    def __init__(self, folder: str):
        self.rates = [r for r in rows(folder, "exchange_rates") if r["to_currency"] == "KZT"]

    def rate(self, currency, at):
        if currency == "KZT":
            return Decimal(1)
        if currency is None or at is None:
            return None
        best = None
        for r in self.rates:
            if r["from_currency"] != currency or r["valid_from"] is None or r["valid_to"] is None:
                continue
            if r["valid_from"] <= at <= r["valid_to"]:
                key = (r["valid_from"], r["rate_id"])
                if best is None or key > best[0]:
                    best = (key, r["rate"])
        return None if best is None else best[1]


def ledger_day_total(ledger, account_id, at):
    total = Decimal(0)
    if at is None:
        return total
    for r in ledger:
        if r["from_account_id"] == account_id and r["created_at"] is not None and r["amount_kzt"] is not None:
            if r["created_at"].date() == at.date() and r["created_at"] <= at:
                total += r["amount_kzt"]
    return total


def settle_serial(folder: str) -> dict[int, str]:
    accounts = rows(folder, "accounts")
    active = {a["account_number"]: a for a in accounts if a["is_active"] is True and a["account_number"] is not None}
    balance = {a["account_id"]: a["balance"] for a in accounts}
    holders = {h["customer_id"]: h for h in rows(folder, "account_holders")}
    rates = RateModel(folder)
    ledger = unique_ledger(folder)
    by_account = defaultdict(list)
    for r in ledger:
        by_account[r["from_account_id"]].append(r)
    spent = defaultdict(Decimal)
    out = {}
    for q in sorted(rows(folder, "transfer_requests"), key=lambda r: r["seq"]):
        amount = q["amount"]
        src = active.get(q["from_account"])
        dst = active.get(q["to_account"])
        holder = holders.get(src["customer_id"]) if src else None
        if amount is None or amount <= 0:
            res = "INVALID_AMOUNT"
        elif src is None:
            res = "A001"
        elif dst is None:
            res = "A002"
        elif holder is not None and holder["status"] is not None and holder["status"] != "active":
            res = "A003"
        elif balance[src["account_id"]] is not None and balance[src["account_id"]] < amount:
            res = "A004"
        else:
            rate = rates.rate(q["currency"], q["requested_at"])
            if rate is None:
                res = "A006"
            else:
                kzt = amount * rate
                day = q["requested_at"].date() if q["requested_at"] else None
                limit = holder["daily_limit_kzt"] if holder else None
                res = "SUCCESS"
                if not q["ignore_daily_limit"] and limit is not None:
                    total = (ledger_day_total(by_account[src["account_id"]], src["account_id"], q["requested_at"])
                             + spent[(src["account_id"], day)])
                    if total + kzt > limit:
                        res = "A005"
                if res == "SUCCESS":
                    spent[(src["account_id"], day)] += kzt
        if res == "SUCCESS":
            s, d = src["account_id"], dst["account_id"]
            if balance[s] is not None:
                balance[s] -= amount
            if balance[d] is not None:
                balance[d] += amount
        out[q["seq"]] = res
    return out


def transfer_if_sufficient_serial(folder: str) -> tuple[dict[int, str], dict[int, Decimal]]:
    accounts = rows(folder, "accounts")
    by_number = {a["account_number"]: a for a in accounts if a["account_number"] is not None}
    balance = {a["account_id"]: a["balance"] for a in accounts}
    out = {}
    for q in sorted(rows(folder, "transfer_requests"), key=lambda r: r["seq"]):
        amount = q["amount"]
        src = by_number.get(q["from_account"])
        dst = by_number.get(q["to_account"])
        if amount is None or amount <= 0:
            res = "INVALID_AMOUNT"
        elif src is None or balance[src["account_id"]] is None:
            res = "NOT_FOUND"
        elif dst is None:
            res = "NO_DESTINATION"
        elif balance[src["account_id"]] < amount:
            res = "INSUFFICIENT_FUNDS"
        else:
            res = "SUCCESS"
            balance[src["account_id"]] -= amount
            if balance[dst["account_id"]] is not None:
                balance[dst["account_id"]] += amount
        out[q["seq"]] = res
    return out, balance


def guarded_debits_serial(folder: str) -> dict[int, tuple[int, bool, Decimal | None]]:
    accounts = rows(folder, "accounts")
    by_number = {a["account_number"]: a for a in accounts if a["account_number"] is not None}
    balance = {a["account_id"]: a["balance"] for a in accounts}
    out = {}
    for q in sorted(rows(folder, "transfer_requests"), key=lambda r: r["seq"]):
        src = by_number.get(q["from_account"])
        if q["amount"] is None or q["amount"] <= 0 or src is None:
            continue
        a = src["account_id"]
        ok = balance[a] is not None and balance[a] >= q["amount"]
        if ok:
            balance[a] -= q["amount"]
        out[q["seq"]] = (a, ok, balance[a])
    return out


def _amount(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return Decimal(str(v))
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def payroll_serial(folder: str) -> dict[int, tuple[str, int, int, list]]:
    accounts = rows(folder, "accounts")
    active = {a["account_number"]: a for a in accounts if a["is_active"] is True and a["account_number"] is not None}
    balance = {a["account_id"]: a["balance"] for a in accounts}
    holders = rows(folder, "account_holders")
    holder_by_id = {h["customer_id"]: h for h in holders}
    owners = defaultdict(set)
    for h in holders:
        if h["iin"] is not None:
            owners[h["iin"]].add(h["customer_id"])
    out = {}
    for b in sorted(rows(folder, "payroll_batches"), key=lambda r: r["batch_id"]):
        try:
            items = json.loads(b["payments"]) if b["payments"] is not None else None
        except ValueError:
            items = None
        items = items if isinstance(items, list) else []
        company = active.get(b["company_account_number"])
        amounts = [_amount(e.get("amount")) if isinstance(e, dict) else None for e in items]
        if company is None:
            out[b["batch_id"]] = ("NO_COMPANY_ACCOUNT", 0, 0, [])
            continue
        given = [isinstance(e, dict) and e.get("amount") is not None for e in items]
        if any(a is None and there for a, there in zip(amounts, given)):
            out[b["batch_id"]] = ("INVALID_AMOUNT", 0, 0, [])
            continue
        need = sum((a for a in amounts if a is not None and a > 0), Decimal(0))
        cid = company["account_id"]
        if balance[cid] is not None and balance[cid] < need:
            out[b["batch_id"]] = ("INSUFFICIENT_FUNDS", 0, 0, [])
            continue
        holder = holder_by_id.get(company["customer_id"])
        holder_ok = holder is None or holder["status"] is None or holder["status"] == "active"
        ok, failed = 0, []
        for e, amount in zip(items, amounts):
            iin = e.get("iin")
            iin = None if iin is None else str(iin)
            cands = [a for a in accounts if a["is_active"] is True and a["customer_id"] in owners.get(iin, ())]
            payee = min(cands, key=lambda a: a["account_id"]) if cands else None
            if payee is None or payee["account_number"] is None:
                failed.append((iin, "NO_ACTIVE_ACCOUNT"))
            elif amount is None or amount <= 0:
                failed.append((iin, "INVALID_AMOUNT"))
            elif not holder_ok:
                failed.append((iin, "A003"))
            else:
                paid = amount.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
                if balance[cid] is not None:
                    balance[cid] -= paid
                if balance[payee["account_id"]] is not None:
                    balance[payee["account_id"]] += paid
                ok += 1
        out[b["batch_id"]] = ("PROCESSED", ok, len(failed), failed)
    return out
