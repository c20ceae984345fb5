"""What the staff and bank queries return, as plain Python over lists of records.

Each function takes the tables and gives the rows of the query it is named after.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

D = Decimal


def half_up(value, places: int = 2):
    return None if value is None else D(value).quantize(D(1).scaleb(-places), ROUND_HALF_UP)


def name(e: dict) -> str | None:
    return None if e["first_name"] is None or e["last_name"] is None else f"{e['first_name']} {e['last_name']}"


def mean(values: list):
    held = [v for v in values if v is not None]
    return sum(held) / D(len(held)) if held else None


def total(values: list, empty=None):
    held = [v for v in values if v is not None]
    return sum(held) if held else empty


def by(rows: list[dict], key: str) -> dict:
    groups = defaultdict(list)
    for r in rows:
        groups[r[key]].append(r)
    return groups


def ranks(values: list) -> list[int]:
    """Ranks from the highest, NULL first; equal values share one and leave a gap."""
    order = [(v is not None, -(v or 0)) for v in values]
    place = {v: i for i, v in reversed(list(enumerate(sorted(order), 1)))}
    return [place[v] for v in order]


class Staff:
    def __init__(self, t):
        self.employees, self.departments, self.projects, self.assignments = t.employees, t.departments, t.projects, t.assignments
        self.dept = {d["dept_id"]: d for d in t.departments}
        self.staff = by([e for e in t.employees if e["dept_id"] is not None], "dept_id")
        self.owned = by([p for p in t.projects if p["dept_id"] is not None], "dept_id")

    def of(self, e: dict, column: str = "dept_name"):
        return self.dept.get(e["dept_id"], {}).get(column)

    def by_department(self) -> dict:
        groups = defaultdict(list)
        for e in self.employees:
            groups[self.of(e)].append(e)
        return groups

    def join_filter_on(s):
        return [(e["emp_id"], name(e), s.of(e) if s.of(e, "location") == "Almaty" else None, e["salary"]) for e in s.employees]

    def join_filter_where(s):
        return [(e["emp_id"], name(e), s.of(e), e["salary"]) for e in s.employees if s.of(e, "location") == "Almaty"]

    def department_project_chain(s):
        none_e, none_p = {"emp_id": None, "first_name": None, "last_name": None, "salary": None}, dict.fromkeys(("project_id", "project_name", "budget"))
        return [(i, d["dept_name"], e["emp_id"], name(e), e["salary"], p["project_id"], p["project_name"], p["budget"])
                for i, d in s.dept.items() for e in s.staff.get(i, [none_e]) for p in s.owned.get(i, [none_p])]

    def employee_managers(s):
        names = {e["emp_id"]: name(e) for e in s.employees}
        return [(e["emp_id"], name(e), e["manager_id"], names.get(e["manager_id"])) for e in s.employees]

    def department_headcount(s):
        return [(i, d["dept_name"], len(s.staff.get(i, []))) for i, d in s.dept.items()]

    def employee_directory(s):
        return [(e["emp_id"], name(e), s.of(e), e["salary"], "No email provided" if e["email"] is None else e["email"]) for e in s.employees]

    def distinct_departments(s):
        return [(d,) for d in s.by_department()]

    def project_budget_bands(s):
        band = lambda b: "Small" if b is None or b < 100000 else "Medium" if b <= 150000 else "Large"
        return [(p["project_id"], p["project_name"], p["budget"], band(p["budget"])) for p in s.projects]

    def employee_filter_flags(s):
        return [(e["emp_id"], e["hire_date"] is not None and e["hire_date"] > dt.date(2020, 1, 1),
                 e["salary"] is not None and 60000 <= e["salary"] <= 70000, (e["last_name"] or "")[:1] in ("S", "J"),
                 e["manager_id"] is not None and s.of(e) == "IT") for e in s.employees]

    def employee_text_fields(s):
        return [(e["emp_id"], name(e) and name(e).upper(), None if e["last_name"] is None else len(e["last_name"]),
                 None if e["email"] is None else e["email"][:3], half_up(e["salary"] and e["salary"] / 12),
                 None if e["salary"] is None else e["salary"] * D("0.10")) for e in s.employees]

    def project_info_text(s):
        text = lambda v: "" if v is None else str(v)
        return [(p["project_id"], f"Project: {text(p['project_name'])} - Budget: ${text(p['budget'])} - Status: {text(p['status'])}")
                for p in s.projects]

    def tenure_years(s):
        years = lambda h: None if h is None else 2026 - h.year - ((3, 31) < (h.month, h.day))
        return [(e["emp_id"], name(e), years(e["hire_date"])) for e in s.employees]

    def employee_project_chain(s):
        return [(e["emp_id"], name(e), i, s.dept[i]["dept_name"], p["project_id"], p["project_name"])
                for i in s.dept for e in s.staff.get(i, []) for p in s.owned.get(i, [])]

    def department_project_full(s):
        rows = [(p["dept_id"] if p["dept_id"] in s.dept else None, s.of(p), p["project_id"], p["project_name"], p["budget"]) for p in s.projects]
        return rows + [(i, d["dept_name"], None, None, None) for i, d in s.dept.items() if i not in s.owned]

    def department_staff(s):
        none = {"emp_id": None, "first_name": None, "last_name": None}
        return [(i, d["dept_name"], e["emp_id"], name(e)) for i, d in s.dept.items() for e in s.staff.get(i, [none])]

    def departments_without_employees(s):
        return [(i, d["dept_name"], d["location"]) for i, d in s.dept.items() if i not in s.staff]

    def employee_department_natural(s):
        return [(e["dept_id"], e["emp_id"], name(e), e["salary"], s.of(e), s.of(e, "location")) for e in s.employees if e["dept_id"] in s.dept]

    def company_salary_rank(s):
        return [(e["emp_id"], name(e), e["salary"], r) for e, r in zip(s.employees, ranks([e["salary"] for e in s.employees]))]

    def department_salary_stats(s):
        return [(d, len(es), half_up(mean([e["salary"] for e in es]), 6)) for d, es in s.by_department().items()]

    def crowded_departments(s):
        return [(d, len(es)) for d, es in s.by_department().items() if len(es) > 1]

    def project_hours(s):
        names, hours = {p["project_id"]: p["project_name"] for p in s.projects}, defaultdict(list)
        for a in s.assignments:
            if a["project_id"] in names:
                hours[names[a["project_id"]]].append(a["hours_worked"])
        return [(n, total(h)) for n, h in hours.items()]

    def payroll_extremes(s):
        held = [e["salary"] for e in s.employees if e["salary"] is not None]
        return [(max(held), min(held), sum(held)) if held else (None,) * 3]

    def salary_or_recent_union(s):
        return list({(e["emp_id"], name(e), e["salary"]) for e in s.employees if (e["salary"] or 0) > 65000
                     or (e["hire_date"] or dt.date.min) > dt.date(2020, 1, 1)})

    def department_salary_rank(s):
        hours = by(s.assignments, "employee_id")
        average = lambda e: mean([a["hours_worked"] for a in hours.get(e["emp_id"], [])])
        return [(e["emp_id"], name(e), d, None if average(e) is None else float(average(e)), r)
                for d, es in s.by_department().items() for e, r in zip(es, ranks([e["salary"] for e in es]))]

    def department_top_earner(s):
        rows = []
        for d, es in s.by_department().items():
            pay = [float(e["salary"]) for e in es if e["salary"] is not None]
            top = min(es, key=lambda e: (e["salary"] is not None, -(e["salary"] or 0), e["emp_id"]))
            average = float(mean([e["salary"] for e in es])) if pay else None
            rows.append((d, len(es), average, name(top), max(*pay, average) if pay else None, min(*pay, average) if pay else None))
        return rows

    def project_overview(s):
        return [(p["project_id"], p["project_name"], p["budget"], s.of(p), s.of(p, "location"), len(s.staff.get(p["dept_id"], [])))
                for p in s.projects]

    def dept_dashboard(s):
        rows = []
        for i, d in s.dept.items():
            es, ps = s.staff.get(i, []), s.owned.get(i, [])
            budget = total([p["budget"] for p in ps], D(0))
            rows.append((i, d["dept_name"], d["location"], len(es), half_up(mean([e["salary"] for e in es]) or 0), len(ps), budget,
                         half_up(budget / len(es)) if es else D(0)))
        return rows

    # changes and checks

    def salary_raise_all(s):
        return [(e["emp_id"], e["salary"], half_up(e["salary"] and e["salary"] * D("1.1"))) for e in s.employees]

    def promote_senior(s):
        hit = lambda e: (e["salary"] or 0) > 60000 and (e["hire_date"] or dt.date.max) < dt.date(2020, 1, 1)
        return [(e["emp_id"], "Senior" if hit(e) else e["status"], hit(e)) for e in s.employees]

    def reclassify_by_salary(s):
        level = lambda v: "Junior" if v is None or v < 50000 else "Senior" if v <= 80000 else "Management"
        return [(e["emp_id"], e["salary"], level(e["salary"])) for e in s.employees]

    def reset_department_default(s):
        return [(e["emp_id"], e["status"], None if e["status"] == "Inactive" else e["dept_id"]) for e in s.employees]

    def budget_from_salaries(s):
        pay = lambda i: mean([e["salary"] for e in s.staff.get(i, [])])
        return [(i, d["budget"], half_up(pay(i) and pay(i) * D("1.2"))) for i, d in s.dept.items()]

    def raise_by_department_budget(s):
        rate = lambda e: D("1.10") if (s.of(e, "budget") or 0) > 100000 else D("1.05")
        return [(e["emp_id"], e["salary"], half_up(e["salary"] and e["salary"] * rate(e))) for e in s.employees]

    def extend_busy_projects(s):
        hit = lambda p: (p["budget"] or 0) > 50000 and len(s.staff.get(p["dept_id"], [])) > 3
        later = lambda p: p["end_date"] and p["end_date"] + dt.timedelta(30 * hit(p))
        return [(p["project_id"], p["end_date"], later(p), hit(p)) for p in s.projects]

    def sales_promotion(s):
        return [(e["emp_id"], half_up(e["salary"] and e["salary"] * D("1.15")), "Promoted") if s.of(e) == "Sales" else
                (e["emp_id"], e["salary"], e["status"]) for e in s.employees]

    def delete_terminated(s):
        low = lambda e: e["salary"] is not None and e["salary"] < 40000 and (e["hire_date"] or dt.date.min) > dt.date(2023, 1, 1) and e["dept_id"] is None
        return [(e["emp_id"], e["status"], "terminated" if e["status"] == "Terminated" else "low_recent_unassigned")
                for e in s.employees if e["status"] == "Terminated" or low(e)]

    def delete_unreferenced_departments(s):
        return [(i, d["dept_name"]) for i, d in s.dept.items() if i not in s.staff]

    def assign_department_managers(s):
        return [(e["emp_id"], s.of(e, "manager_id") if e["dept_id"] in s.dept else e["manager_id"], e["dept_id"] in s.dept) for e in s.employees]

    def staff_rule_violations(s):
        low, long = lambda v, least: v is not None and v < least, lambda v, most: v is not None and len(v) > most
        rows = [("employees", e["emp_id"], [("salary_positive", e["salary"] is not None and e["salary"] <= 0), ("first_name_fits", long(e["first_name"], 50)),
                                           ("last_name_fits", long(e["last_name"], 50)), ("email_fits", long(e["email"], 100))]) for e in s.employees]
        rows += [("projects", p["project_id"], [("budget_nonnegative", low(p["budget"], 0)),
                                                ("dates_ordered", None not in (p["end_date"], p["start_date"]) and p["end_date"] < p["start_date"])])
                 for p in s.projects]
        return [(t, i, [rule for rule, bad in rules if bad]) for t, i, rules in rows if any(bad for _, bad in rules)]

    def duplicate_assignments(s):
        pairs = Counter((a["employee_id"], a["project_id"]) for a in s.assignments)
        return [(*pair, n) for pair, n in pairs.items() if n > 1 and None not in pair]

    def department_cascade_delete(s):
        gone = {i for i, d in s.dept.items() if d["location"] is None}
        lost = {p["project_id"] for p in s.projects if p["dept_id"] in gone}
        return [("departments", i) for i in gone] + [("projects", i) for i in lost] + [
            ("assignments", a["assignment_id"]) for a in s.assignments if a["project_id"] in lost]

    def change_through_view(s):
        def change(e):
            if e["salary"] is None or e["salary"] >= 50000:
                return e["emp_id"], e["salary"], "untouched"
            new = half_up(e["salary"] * D("1.10"))
            return (e["emp_id"], new, "changed") if new < 50000 else (e["emp_id"], e["salary"], "rejected")
        return [change(e) for e in s.employees]


class Bank:
    def __init__(self, t):
        self.t, self.accounts, self.requests, self.log = t, t.accounts, t.transfer_requests, t.audit_log
        self.ledger = list({r["transaction_id"]: r for r in t.bank_transactions}.values())
        self.holders = {h["customer_id"]: h for h in t.account_holders}
        self.active = {a["account_number"]: a for a in t.accounts if a["is_active"] and a["account_number"] is not None}

    def rate(s, currency, at):
        if currency == "KZT":
            return D(1)
        held = [(r["valid_from"], r["rate_id"], r["rate"]) for r in s.t.exchange_rates if None not in (currency, at) and currency == r["from_currency"]
                and r["to_currency"] == "KZT" and None not in (r["valid_from"], r["valid_to"]) and r["valid_from"] <= at <= r["valid_to"]]
        return max(held)[2] if held else None

    def customer_balance_summary(s):
        at, totals = dt.datetime(2026, 3, 31, 18), defaultdict(list)
        rates = {c: s.rate(c, at) for c in {a["currency"] for a in s.accounts}}
        for a in s.accounts:
            if a["customer_id"] in s.holders:
                known = None not in (a["balance"], rates[a["currency"]])
                totals[a["customer_id"]].append(a["balance"] * rates[a["currency"]] if known else None)
        rows = [(s.holders[i], total(v)) for i, v in totals.items()]
        share = lambda v, limit: float(v) / float(limit) * 100 if v is not None and (limit or 0) > 0 else None
        return [(h["customer_id"], h["full_name"], v, share(v, h["daily_limit_kzt"]), r) for (h, v), r in zip(rows, ranks([v for _, v in rows]))]

    def ledger_rate_check(s):
        rows = []
        for r in s.ledger:
            if r["currency"] != "KZT":
                rate, stored = s.rate(r["currency"], r["created_at"]), r["exchange_rate"]
                amount = half_up(r["amount"] * rate) if None not in (r["amount"], rate) else None
                rows.append((r["transaction_id"], r["currency"], stored, rate, rate != stored, amount))
        return rows

    def daily_limit_check(s):
        spent, rows = by(s.ledger, "from_account_id"), []
        for q in s.requests:
            source, rate = s.active.get(q["from_account"]), s.rate(q["currency"], q["requested_at"])
            if source is None or rate is None:
                continue
            at = q["requested_at"]
            today = total([r["amount_kzt"] for r in spent.get(source["account_id"], []) if None not in (at, r["created_at"])
                           and r["created_at"].date() == at.date() and r["created_at"] <= at], D(0))
            limit = s.holders.get(source["customer_id"], {}).get("daily_limit_kzt")
            current = None if q["amount"] is None else q["amount"] * rate
            over = not q["ignore_daily_limit"] and None not in (limit, current) and today + current > limit
            rows.append((q["seq"], today, current, limit, over))
        return rows

    def validate_transfers(s):
        rows = []
        for q in s.requests:
            source, target = s.active.get(q["from_account"], {}), s.active.get(q["to_account"], {})
            status = s.holders.get(source.get("customer_id"), {}).get("status")
            reason = "A001" if not source else "A002" if not target else "A003" if status not in (None, "active") else None
            rows.append((q["seq"], source.get("account_id"), target.get("account_id"), source.get("customer_id"), reason))
        return rows

    def account_rule_violations(s):
        numbers, rows = Counter(a["account_number"] for a in s.accounts), []
        for a in s.accounts:
            failed = [rule for rule, bad in (
                ("currency_known", a["currency"] not in (None, "KZT", "USD", "EUR", "RUB")),
                ("account_number_unique", a["account_number"] is not None and numbers[a["account_number"]] > 1),
                ("closed_after_opened", None not in (a["closed_at"], a["opened_at"]) and a["closed_at"] < a["opened_at"])) if bad]
            if failed:
                rows.append((a["account_id"], failed))
        return rows

    def daily_transaction_report(s):
        groups = defaultdict(list)
        for r in s.ledger:
            groups[r["created_at"] and r["created_at"].date(), r["type"]].append(r["amount_kzt"])
        order = sorted(groups, key=lambda k: (k[0] is None, k[0] or dt.date.min, k[1] is None, k[1] or ""))
        rows, before = [], None
        for k in order:
            volume = total(groups[k])
            running = total([v for other in order for v in groups[other] if k[0] is None or other[0] is not None and other[0] <= k[0]])
            growth = float(volume - before) / float(before) * 100 if before and volume is not None else None
            rows.append((*k, len(groups[k]), volume, half_up(mean(groups[k]), 6), running, before, growth))
            before = volume
        return rows

    def todays_transfers(s):
        return [tuple(r[c] for c in ("transaction_id", "from_account_id", "to_account_id", "amount", "currency", "created_at")) for r in s.ledger
                if r["created_at"] and r["created_at"].date() == dt.date(2026, 2, 16) and r["type"] == "transfer"]

    def account_pair_totals(s):
        pairs = defaultdict(list)
        for r in s.ledger:
            if None not in (r["from_account_id"], r["to_account_id"]):
                pairs[r["from_account_id"], r["to_account_id"]].append(r)
        times = lambda rs: [r["created_at"] for r in rs if r["created_at"]] or [None]
        return [(*p, len(rs), total([r["amount_kzt"] for r in rs]), min(times(rs)), max(times(rs))) for p, rs in pairs.items()]

    def salary_batch_summary(s):
        groups = defaultdict(list)
        for r in s.ledger:
            if (r["description"] or "")[:6].lower() == "salary":
                groups[r["created_at"] and r["created_at"].date(), r["from_account_id"]].append(r["amount_kzt"])
        return [(*key, len(v), total(v)) for key, v in groups.items()]

    def post_transfers(s):
        done, rows = [r for r in s.ledger if r["status"] == "completed"], []
        out, into = by(done, "from_account_id"), by(done, "to_account_id")
        for a in s.accounts:
            spent, got = out.get(a["account_id"], []), into.get(a["account_id"], [])
            debits, credits = total([r["amount"] for r in spent], D(0)), total([r["amount"] for r in got], D(0))
            touching = {r["transaction_id"]: r for r in spent + got}.values()
            odd = sum(None not in (r["currency"], a["currency"]) and r["currency"] != a["currency"] for r in touching)
            rows.append((a["account_id"], debits, credits, None if a["balance"] is None else a["balance"] - debits + credits, odd))
        return rows

    def failed_funds_extract(s):
        def number(doc, key):
            try:
                value = json.loads(doc or "", parse_float=D, parse_int=D)
                value = value.get(key) if isinstance(value, dict) else None
                return half_up(value) if isinstance(value, (D, str)) else None
            except (ValueError, InvalidOperation):
                return None
        rows = [(r["log_id"], r["record_id"], number(r["new_values"], "balance"), number(r["new_values"], "need"))
                for r in s.log if r["action"] == "FAILED_FUNDS"]
        return [(*r, None if None in r[2:] else r[3] - r[2]) for r in rows]

    def audit_trail_latest(s):
        groups, rows = defaultdict(list), []
        for r in s.log:
            if r["record_id"] is not None:
                groups[r["table_name"], r["record_id"]].append(r)
        for key, held in groups.items():
            times = [r["changed_at"] for r in held if r["changed_at"]] or [None]
            last = max(held, key=lambda r: (r["changed_at"] or dt.datetime.min, r["log_id"]))
            rows.append((*key, len(held), min(times), max(times), last["action"], last["new_values"]))
        return rows

    def audit_json_contains(s):
        def blocked(doc):
            try:
                value = json.loads(doc or "")
            except ValueError:
                return False
            return isinstance(value, dict) and value.get("status") == "blocked"
        return [(r["log_id"], r["action"], r["changed_at"]) for r in s.log if blocked(r["new_values"])]
