"""Plain Python models of jobs over registers and feeds, one record at a time."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

EMPLOYEE = ("first_name", "last_name", "dept_id", "salary", "hire_date", "manager_id", "email", "status")


def statements(accounts: list[dict], ledger: list[dict]) -> set[tuple]:
    entries = defaultdict(list)
    for row in {r["transaction_id"]: r for r in ledger}.values():
        if row["status"] == "completed":
            for place, side in enumerate(("debit", "credit")):
                entries[row[("from_account_id", "to_account_id")[place]]].append((row, place, side))
    out = set()
    for account in accounts:
        balance = account["balance"]
        held = sorted(entries[account["account_id"]],
                      key=lambda e: (e[0]["created_at"] or dt.datetime.min, e[0]["transaction_id"], e[1]))
        for n, (row, place, side) in enumerate(held, 1):
            if balance is not None:
                balance += (row["amount"] or 0) * (1 if place else -1)
            out.add((account["account_id"], n, row["transaction_id"], side, row["created_at"], row["amount"], balance))
    return out


def rollup(employees: list[dict]) -> dict[int, tuple]:
    by_id = {e["emp_id"]: e for e in employees}
    out = {i: [0, i, 0, Decimal(0)] for i in by_id}
    for i, employee in by_id.items():
        above, seen = [], {i}
        boss = employee["manager_id"]
        while boss in by_id and boss not in seen:
            above.append(boss)
            seen.add(boss)
            boss = by_id[boss]["manager_id"]
        if boss in by_id:
            out[i] = None
            continue
        out[i][:2] = [len(above), above[-1] if above else i]
        for b in above:
            out[b][2] += 1
            out[b][3] += employee["salary"] or 0
    return {i: tuple(row) if row else (None,) * 4 for i, row in out.items()}


def apply_changes(employees: list[dict], changes: list[dict]) -> tuple[dict[int, tuple], set[int]]:
    """The employees at the end, and the ids of refused changes."""
    staff = {e["emp_id"]: {c: e[c] for c in EMPLOYEE} for e in employees}
    applied, refused = defaultdict(int), set()
    for c in sorted(changes, key=lambda c: c["change_id"]):
        i, view, given = c["emp_id"], c["view_dept"], c["given"] or []
        shown = lambda row: view is None or row["dept_id"] == view
        supplied = {name: c[name] for name in EMPLOYEE if name in given}
        old = staff.get(i)
        if i is None or c["op"] not in ("INSERT", "UPDATE", "DELETE"):
            refused.add(c["change_id"])
        elif c["op"] == "INSERT" and old is None and shown(new := dict.fromkeys(EMPLOYEE) | {"status": "Active"} | supplied):
            staff[i] = new
            applied[i] += 1
        elif c["op"] == "UPDATE" and old and shown(old) and shown(new := old | supplied):
            staff[i] = new
            applied[i] += 1
        elif c["op"] == "DELETE" and old and shown(old):
            del staff[i]
            applied[i] += 1
        else:
            refused.add(c["change_id"])
    return {i: (*row.values(), applied[i]) for i, row in staff.items()}, refused


def load_feed(feeds: dict[str, list[dict]], stored: dict[str, set]) -> dict[tuple[str, int], str | None]:
    """The reason for each delivered row; ``stored`` holds the loaded keys and is added to."""
    required = {"shop_customers": ("customer_id", "name", "email", "registration_date"), "shop_products": ("product_id", "name"),
                "shop_orders": ("order_id", "order_date"), "shop_order_lines": ("order_detail_id",)}
    keys = {"shop_customers": ("customer_id", "email"), "shop_products": ("product_id",), "shop_orders": ("order_id",),
            "shop_order_lines": ("order_detail_id",)}
    refers = {"shop_orders": ("customer_id",), "shop_order_lines": ("order_id", "product_id")}

    def broken(row: dict) -> bool:
        low = any(row.get(c) is not None and row[c] <= 0 for c in
                  ("regular_price", "discount_price", "stock_quantity", "quantity", "unit_price"))
        dear = None not in (row.get("discount_price"), row.get("regular_price")) and row["discount_price"] >= row["regular_price"]
        owed = row.get("total_amount") is not None and row["total_amount"] < 0
        return low or dear or owed or row.get("status", "pending") not in (None, "pending", "processing", "delivered", "cancelled")

    out = {}
    for load in sorted({r["load_no"] for rows in feeds.values() for r in rows}):
        for name in required:
            for row in sorted((r for r in feeds[name] if r["load_no"] == load), key=lambda r: r["line_no"]):
                own = {(c, row[c]) for c in keys[name]}
                if any(row[c] is None for c in required[name]):
                    reason = "required"
                elif broken(row):
                    reason = "rule"
                elif any(row[c] is not None and (c, row[c]) not in stored["all"] for c in refers.get(name, ())):
                    reason = "reference"
                elif own & stored["all"]:
                    reason = "duplicate"
                else:
                    reason = None
                    stored["all"] |= own
                out[name, row["line_no"]] = reason
    return out


def client_groups(holders: list[dict]) -> dict[int, tuple[int, int]]:
    """Group id and size of each holder that is linked with another."""
    group = {h["customer_id"]: {h["customer_id"]} for h in holders}
    first = {}
    for h in holders:
        for kind in ("iin", "phone", "email"):
            value = "".join(c.lower() for c in (h[kind] or "").strip(" "))
            if value:
                a, b = group[first.setdefault((kind, value), h["customer_id"])], group[h["customer_id"]]
                if a is not b:
                    a |= b
                    for i in b:
                        group[i] = a
    return {i: (min(g), len(g)) for i, g in group.items() if len(g) > 1}
