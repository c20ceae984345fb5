"""Statements, management trees, change feeds, shop loads and client groups against plain
Python models, on stored tables with odd rows and on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from record_models import EMPLOYEE, apply_changes, load_feed, rollup, statements
from test_small_tables import tables

from tessera.operators.hierarchy import connected, roll_up
from tessera.plans import bank_clients, shop, staff_register
from tessera.sources.tables import Tables

FEEDS = ("shop_customers", "shop_products", "shop_orders", "shop_order_lines")


def records(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


@pytest.fixture(params=["odd", "tiny"])
def stored(request, spark) -> Tables:
    return Tables(spark, request.getfixturevalue(request.param))


def test_statements(spark, stored):
    got = [tuple(r) for r in bank_clients.account_statements(spark, stored).collect()]
    want = statements(records(stored.accounts), records(stored.bank_transactions))
    assert len(got) == len(want) and set(got) == want


def test_tree_of_stored_staff(spark, stored):
    got = {r[0]: tuple(r)[1:] for r in staff_register.org_rollup(spark, stored).collect()}
    assert got == rollup(records(stored.employees))


def test_trees_with_chains_and_loops(spark):
    r = random.Random(4)
    staff = [{"emp_id": i, "manager_id": r.choice([i - 1, i - 1, i - 1, r.randrange(1, i + 1), None, 10**6]), "salary": r.choice([None, D(i)])}
             for i in range(1, 400)]
    staff += [{"emp_id": 1000, "manager_id": 1002}, {"emp_id": 1001, "manager_id": 1000}, {"emp_id": 1002, "manager_id": 1001},
              {"emp_id": 1003, "manager_id": 1001}, {"emp_id": 1004, "manager_id": 1004, "salary": D(5)}]
    got = {row[0]: tuple(row)[1:] for row in staff_register.org_rollup(spark, tables(spark, employees=staff)).collect()}
    assert got == rollup([{"salary": None} | e for e in staff])


def test_a_chain_takes_a_round_per_doubling(spark, monkeypatch):
    from tessera.operators import hierarchy

    rounds = []
    monkeypatch.setattr(hierarchy, "materialize", lambda df, keep=hierarchy.materialize: rounds.append(1) or keep(df))
    chain = spark.range(10_000).selectExpr("id as node", "id - 1 as parent", "1L as people")
    end = roll_up(chain, ["people"]).where("node in (0, 9999)").orderBy("node").collect()
    assert [tuple(r) for r in end] == [(0, 0, 0, 10_000), (9999, 0, 9999, 1)]
    assert len(rounds) <= 16


def test_change_feed(spark, stored, tmp_path):
    got = {r[0]: tuple(r)[1:] for r in staff_register.apply_staff_changes(spark, stored, out_dir=str(tmp_path)).collect()}
    want, refused = apply_changes(records(stored.employees), records(stored.staff_changes))
    assert got == want
    kept = spark.read.parquet(str(tmp_path / "staff_changes_quarantine")).collect()
    assert {r["change_id"] for r in kept} == refused and all(r["reason"] for r in kept)


def test_changes_to_few_employees(spark, tmp_path):
    r = random.Random(8)
    staff = [{"emp_id": i, "dept_id": r.choice([1, 2, None]), "first_name": "F", "status": "Old"} for i in range(1, 5)]
    value = {"dept_id": lambda: r.choice([1, 2, None]), "salary": lambda: r.choice([None, D("5.00")])}
    changes = [{"change_id": i, "op": r.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "insert", None]),
                "emp_id": r.choice([1, 2, 3, 4, 5, 6, None]), "view_dept": r.choice([None, None, 1, 2]),
                "given": r.choice([None, [], ["dept_id"], ["dept_id", "salary", "emp_id"], ["status"]]),
                **{c: f() for c, f in value.items()}, "first_name": "ignored", "status": r.choice([None, "New"])} for i in range(600)]
    t = tables(spark, employees=staff, staff_changes=changes)
    got = {row[0]: tuple(row)[1:] for row in staff_register.apply_staff_changes(spark, t, out_dir=str(tmp_path)).collect()}
    blank = dict.fromkeys(EMPLOYEE)
    assert got == apply_changes([blank | e for e in staff], [blank | c for c in changes])[0]


def test_shop_feed_twice(spark, stored, tmp_path):
    feeds = {name: records(stored.read(name)) for name in FEEDS}
    known = {"all": set()}
    for _ in range(2):
        out = shop.load_shop_feed(spark, stored, out_dir=str(tmp_path)).collect()
        want = load_feed(feeds, known)
        assert {(r["table_name"], r["line_no"]): r["reason"] for r in out} == want
        assert all(r["loaded"] == (r["reason"] is None) for r in out) and len(out) == len(want)
    rejected = spark.read.parquet(str(tmp_path / "shop_orders_quarantine"))
    assert rejected.where("reason is null").count() == 0 and rejected.count() > 0


def test_customers_that_hang_on_each_other(spark, tmp_path):
    # each shares a key with the one before: every second one is loaded
    rows = [{"line_no": i, "load_no": 1 + i // 9, "customer_id": i // 2, "name": "N", "email": f"{(i + 1) // 2}@x",
             "registration_date": dt.date(2026, 1, 1)} for i in range(20)]
    out = shop.load_shop_feed(spark, tables(spark, shop_customers=rows), out_dir=str(tmp_path)).orderBy("line_no").collect()
    assert [r["loaded"] for r in out] == [True, False] * 10


def test_links_of_any_shape(spark):
    r = random.Random(2)
    links = [(i, i + 1) for i in range(0, 300)] + [(500, i) for i in range(501, 700)] + [
        (r.randrange(1000, 1300), r.randrange(1000, 1300)) for _ in range(150)]
    group = {i: {i} for pair in links for i in pair}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    got = {x["node"]: x["group"] for x in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: min(g) for i, g in group.items() if len(g) > 1}
    assert connected(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
