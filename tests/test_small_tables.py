"""Jobs on small made-up tables, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from tessera.functions.json import json_decimal, json_plain
from tessera.functions.money import mean_rounded
from tessera.functions.text import email_key
from tessera.operators.quality import dependency_violations, lossless_report
from tessera.plans import bank_quality, bank_storage, staff_changes
from tessera.sources import store
from tessera.sources.tables import SCHEMAS, Tables


def tables(spark, **rows):
    """Tables with the given rows, each a dict of the columns that matter."""
    made = {}
    for name in SCHEMAS:
        columns = [part.split()[0] for part in SCHEMAS[name].replace(",2)", ";2)").replace(",6)", ";6)").replace(",1)", ";1)").split(", ")]
        made[name] = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows.get(name, [])], SCHEMAS[name])
    return Tables(spark, "", made)


@pytest.fixture(scope="module")
def staff(spark):
    return tables(
        spark,
        departments=[{"dept_id": 1, "dept_name": "IT", "location": "A", "budget": D(90000)},
                     {"dept_id": 2, "dept_name": "Sales", "location": "B"}, {"dept_id": 3, "dept_name": "Law"}],
        employees=[{"emp_id": 1, "first_name": "Ann", "last_name": "A", "dept_id": 1, "salary": D(70000)},
                   {"emp_id": 2, "first_name": "Bo", "last_name": "B", "dept_id": 1, "salary": D(50001)},
                   {"emp_id": 3, "first_name": "Cy", "last_name": "C", "dept_id": 2, "salary": D(40000), "manager_id": 1},
                   {"emp_id": 4, "first_name": "Di", "last_name": "D", "dept_id": 9},
                   {"emp_id": 5, "first_name": "Ed", "last_name": "E"}],
        projects=[{"project_id": 1, "project_name": "P", "dept_id": 1, "budget": D(80000), "status": "Active"},
                  {"project_id": 2, "project_name": "Q", "dept_id": 1, "budget": D(10)}],
        assignments=[{"assignment_id": 1, "employee_id": 1, "project_id": 1, "hours_worked": D(100)},
                     {"assignment_id": 2, "employee_id": 2, "project_id": 1, "hours_worked": D("50.5")},
                     {"assignment_id": 3, "employee_id": 3, "project_id": 2, "hours_worked": D(150)}])


def ids(df, column):
    return sorted(r[column] for r in df.collect())


def test_means_are_rounded_once(spark):
    # 101 values whose mean lies just below the half: 100.0049504950...
    df = spark.createDataFrame([(D("100.00"),)] * 100 + [(D("100.50"),)], "v decimal(10,2)")
    assert df.agg(mean_rounded("v", 6, "decimal(16,6)")).first()[0] == D("100.004950")
    df = spark.createDataFrame([(D("-0.01"),), (D("0.00"),)], "v decimal(10,2)")
    assert df.agg(mean_rounded("v", 2, "decimal(16,2)")).first()[0] == D("-0.01")


def test_json_numbers_keep_their_digits(spark):
    df = spark.createDataFrame([('{"a": 12345678.90}',), ('{"a": 1234567890123456.78}',), ('{"a": "7.5"}',), ('{"a": null}',)], "d string")
    got = [tuple(r) for r in df.select(json_plain(df["d"], "a"), json_decimal(df["d"], "a")).collect()]
    assert got == [("12345678.9", D("12345678.90")), ("1234567890123456.78", D("1234567890123456.78")),
                   ("7.5", D("7.50")), (None, None)]


def test_text_that_is_no_json_gives_nothing(spark):
    df = spark.createDataFrame([('{"a": 5} x',), ('{"a": 5',), ("",), ('{"a": "5"}',), ('{"a": "x"}',)], "d string")
    got = [tuple(r) for r in df.select(json_plain(df["d"], "a"), json_decimal(df["d"], "a")).collect()]
    assert got == [(None, None)] * 3 + [("5", D("5.00")), ("x", None)]


def test_email_key_ignores_the_place_of_a_letter(spark):
    df = spark.createDataFrame([(" ΝΙΚΟΣ@x.kz",), ("νικοσ@X.kz ",), (None,)], "email string")
    assert [r[0] for r in df.select(email_key()).collect()] == ["νικοσ@x.kz", "νικοσ@x.kz", None]


def test_second_batch_may_not_repeat_stored_keys(spark, tmp_path):
    def load(*rows):
        holders = [dict(zip(("customer_id", "iin", "status"), r)) for r in rows]
        out = bank_quality.validated_holder_load(spark, tables(spark, account_holders=holders), out_dir=str(tmp_path))
        return {r["customer_id"]: r["reasons"] for r in out.collect()}

    stored = lambda: sorted(r[0] for r in spark.read.parquet(str(tmp_path / "account_holders")).select("customer_id").collect())
    first = [(1, "1" * 12, "active"), (2, "2" * 12, "active"), (3, None, "active")]
    assert load(*first) == {1: [], 2: [], 3: []}
    assert load(*first) == {1: [], 2: [], 3: []} and stored() == [1, 2, 3]
    assert load((4, "1" * 12, "active"), (2, "5" * 12, "active"), (6, "6" * 12, "active"), (7, None, "active")) == {
        4: ["iin_unique"], 2: ["customer_id_free"], 6: [], 7: []}
    assert stored() == [1, 2, 3, 6, 7]


def test_missing_references(spark):
    move = {"transaction_id": 7, "from_account_id": 1, "to_account_id": 9}
    t = tables(spark, account_holders=[{"customer_id": 5}],
               accounts=[{"account_id": 1, "customer_id": 5}, {"account_id": 2, "customer_id": 6}, {"account_id": 3}],
               bank_transactions=[move, move, {"transaction_id": 8, "from_account_id": 9, "to_account_id": 9},
                                  {"transaction_id": 10, "to_account_id": 2}])
    assert sorted(map(tuple, bank_quality.check_foreign_keys(spark, t).collect())) == [
        ("accounts", "customer_id", 2, 6), ("bank_transactions", "from_account_id", 8, 9),
        ("bank_transactions", "to_account_id", 7, 9), ("bank_transactions", "to_account_id", 8, 9)]


def test_successors_enter_through_the_view(spark, tmp_path):
    t = tables(spark, employees=[
        {"emp_id": 1, "dept_id": 4, "salary": D("50000.00"), "status": "Terminated"},
        {"emp_id": 2, "dept_id": 4, "salary": D("90000.00"), "status": "Terminated"},
        {"emp_id": 3, "salary": None, "status": "Terminated"}, {"emp_id": 5, "salary": D("10.00"), "status": "Active"}])
    out = staff_changes.refill_terminated_posts(spark, t, out_dir=str(tmp_path))
    assert sorted(map(tuple, out.collect())) == [
        (6, 4, D("45000.00"), "Active", "entered"), (7, 4, D("81000.00"), "Active", "rejected"),
        (8, None, None, "Active", "rejected")]
    assert store.read_latest(spark, str(tmp_path / "employees")).count() == 5


def test_archived_projects_are_archived_once(spark, tmp_path):
    t = tables(spark, projects=[{"project_id": 1, "end_date": dt.date(2020, 1, 1)}, {"project_id": 2}])
    for _ in range(2):
        assert staff_changes.archive_ended_projects(spark, t, out_dir=str(tmp_path)).count() == 1
    assert spark.read.parquet(str(tmp_path / "project_archive")).count() == 1


def test_copies_are_compared_as_multisets(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    assert tuple(bank_storage.copy_table(spark, rows, str(tmp_path / "t"), "t").first()) == ("t", 3, 3, True)
    assert tuple(bank_storage.copy_table(spark, rows.limit(0), str(tmp_path / "e"), "e").first()) == ("e", 0, 0, True)


def test_splitting_a_table_and_joining_it_again(spark):
    wide = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (2, "a", "y")], "k int, v string, w string")
    assert tuple(lossless_report(wide, [["k", "v"], ["k", "w"]]).first()) == (0, 0, True)
    assert tuple(lossless_report(wide, [["k", "v"], ["v", "w"]]).first()) == (0, 2, False)
    assert [tuple(r) for r in dependency_violations(wide, ["v"], ["w"]).collect()] == [("a", 2, False)]
