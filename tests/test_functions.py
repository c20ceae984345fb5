"""Column expressions on small made-up rows, odd cases included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.dates import completed_years, epoch_seconds, ntz, on_day
from tessera.functions.json import json_contains, json_decimal, json_object, json_text
from tessera.functions.money import mean_rounded
from tessera.functions.text import email_key, full_name, starts_with_ignore_case, text_or_empty


def test_completed_years_counts_whole_years(spark):
    rows = [(dt.date(2020, 2, 29),), (dt.date(2020, 3, 31),), (dt.date(2020, 4, 1),), (dt.date(2027, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "d date")
    got = [r[0] for r in df.select(completed_years("d", dt.date(2026, 3, 31))).collect()]
    assert got == [6, 6, 5, -1, None]
    leap = spark.createDataFrame([(dt.date(2020, 2, 29),)], "d date")
    assert leap.select(completed_years("d", dt.date(2021, 2, 28))).first()[0] == 0
    assert leap.select(completed_years("d", dt.date(2021, 3, 1))).first()[0] == 1


def test_day_range_and_epoch_seconds(spark):
    df = spark.range(1).select(ntz("2026-02-16 00:00:00").alias("a"), ntz("2026-02-16 23:59:59.999999").alias("b"),
                               ntz("2026-02-17 00:00:00").alias("c"))
    row = df.select(on_day("a", dt.date(2026, 2, 16)), on_day("b", dt.date(2026, 2, 16)),
                    on_day("c", dt.date(2026, 2, 16)), epoch_seconds("c")).first()
    assert list(row) == [True, True, False, 1771286400]


def test_text_helpers(spark):
    # made-up names and emails with spaces, case and NULLs
    rows = [(" Ann ", "Lee", "  Ann.Lee@Mail.TEST ", "salary march"), ("Bo", None, None, " salary"),
            ("Зарина", "Ким", "ZARINA@X.TEST", "SALARY"), (None, "X", "a b@x.test", "зарплата")]
    df = spark.createDataFrame(rows, "f string, l string, e string, d string")
    got = df.select(full_name("f", "l"), email_key("e"), starts_with_ignore_case("d", "salary")).collect()
    assert [tuple(r) for r in got] == [(" Ann  Lee", "ann.lee@mail.test", True), (None, None, False),
                                       ("Зарина Ким", "zarina@x.test", True), (None, "a b@x.test", False)]
    assert df.select(text_or_empty(F.lit(None).cast("decimal(12,2)"))).first()[0] == ""


def test_json_helpers(spark):
    # made-up audit documents: numbers as strings, nulls, junk and non-objects
    docs = ['{"balance": 10.5, "need": "12.345", "status": "blocked"}', '{"balance": null, "need": "abc"}',
            '{"status": "Blocked", "n": 1}', '{"n": "1"}', '{"n": 1.0}', '[{"status": "blocked"}]', "not json",
            None, "{}"]
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    doc = F.col("doc")
    got = df.select(json_decimal(doc, "balance"), json_decimal(doc, "need"), json_text(doc, "status"),
                    json_contains(doc, {"status": "blocked"}), json_contains(doc, {"n": 1}),
                    json_contains(doc, {"balance": None}), json_contains(doc, {})).collect()
    assert [r[0] for r in got] == [Decimal("10.50"), None, None, None, None, None, None, None, None]
    assert [r[1] for r in got] == [Decimal("12.35"), None, None, None, None, None, None, None, None]
    assert [r[2] for r in got] == ["blocked", None, "Blocked", None, None, None, None, None, None]
    assert [r[3] for r in got] == [True, False, False, False, False, False, False, False, False]
    assert [r[4] for r in got] == [False, False, True, False, True, False, False, False, False]
    assert [r[5] for r in got] == [False, True, False, False, False, False, False, False, False]
    assert [r[6] for r in got] == [True, True, True, True, True, False, False, False, True]
    built = spark.range(1).select(json_object(("a", F.lit(None).cast("int")), ("b", F.lit(2)))).first()[0]
    assert built == '{"a":null,"b":2}'


def test_exact_mean_rounds_once(spark):
    # two salaries whose mean ends in an exact half cent, and one group without salaries
    rows = [("a", Decimal("100.01")), ("a", Decimal("100.00")), ("b", None)]
    df = spark.createDataFrame(rows, "g string, s decimal(10,2)")
    got = dict(df.groupBy("g").agg(mean_rounded("s", 2, "decimal(14,2)")).collect())
    assert got == {"a": Decimal("100.01"), "b": None}
