"""What the jobs write: layouts, versions, splits and idempotent reloads."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators.changes import insert_rows
from tessera.plans import (bank_quality, bank_storage, staff_changes, staff_quality)
from tessera.sources import store
from tessera.sources.tables import Tables


def files_that_may_hold(copy: Path, **ranges: tuple[int, int]) -> tuple[int, int]:
    """How many files the statistics leave for the given column ranges, and how many there are."""
    files = sorted(copy.rglob("*.parquet"))
    may = 0
    for file in files:
        meta = pq.ParquetFile(file).metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        groups = [{c: meta.row_group(g).column(names.index(c)).statistics for c in ranges} for g in range(meta.num_row_groups)]
        may += any(all(s[c].has_min_max and s[c].min <= high and s[c].max >= low for c, (low, high) in ranges.items()) for s in groups)
    return may, len(files)


def test_ledger_lookups_read_few_files(spark, tiny, tmp_path):
    out = bank_storage.write_ledger_clustered(spark, tiny, str(tmp_path), files_per_task=8)
    ledger = Tables(spark, tiny).ledger
    assert out.count() == ledger.count()
    pairs = ledger.where("from_account_id is not null and to_account_id is not null").groupBy(
        "from_account_id", "to_account_id").count().orderBy(F.desc("count"), "from_account_id", "to_account_id").collect()
    for source, destination, n in (pairs[0], pairs[len(pairs) // 2], pairs[-1]):
        may, files = files_that_may_hold(tmp_path / "by_account", from_account_id=(source, source), to_account_id=(destination,) * 2)
        assert files >= 40 and 1 <= may < files / 10
        assert bank_storage.read_ledger(spark, str(tmp_path), pair=(source, destination)).count() == n
    sources = sorted({r["from_account_id"] for r in pairs})[50:60]
    may, files = files_that_may_hold(tmp_path / "by_account", from_account_id=(sources[0], sources[-1]))
    assert may < files / 10
    found = bank_storage.read_ledger(spark, str(tmp_path), sources=(sources[0], sources[-1]))
    assert found.count() == ledger.where(F.col("from_account_id").between(sources[0], sources[-1])).count() > 0
    one_day = bank_storage.read_ledger(spark, str(tmp_path), day=dt.date(2026, 2, 3))
    assert one_day.select(F.input_file_name()).distinct().count() <= 3
    assert one_day.count() == ledger.where(F.to_date("created_at") == F.lit(dt.date(2026, 2, 3))).count() > 0


def test_lookup_keys_partitioned(spark, tiny, tmp_path):
    target = str(tmp_path / "keys")
    out = bank_storage.write_lookup_keys(spark, tiny, target)
    assert {p.name for p in Path(target).iterdir() if p.is_dir()} <= {"active=true", "active=false"}
    assert out.count() == Tables(spark, tiny).accounts.count()


def test_ledger_load_is_idempotent_and_keeps_stored_rows(spark, odd, tmp_path):
    target = str(tmp_path / "ledger")
    feed = Tables(spark, odd).read("bank_transactions")
    # a stored row under an id of the feed, with a different amount, must stay as stored
    some = feed.limit(1).withColumn("amount", F.lit(-1).cast("decimal(18,2)"))
    store.append(some, target)
    first = bank_storage.load_ledger(feed, target)
    n = first.count()
    again = bank_storage.load_ledger(feed, target)
    assert again.count() == n == feed.select("transaction_id").distinct().count()
    kept = again.join(some.select("transaction_id"), "transaction_id").first()
    assert kept["amount"] == -1


def test_backup_tables_all_same(spark, tiny, tmp_path):
    rows = bank_storage.backup_tables(spark, tiny, str(tmp_path)).collect()
    assert len(rows) == 11 and all(r["same"] and r["source_rows"] == r["copied_rows"] for r in rows)


def test_versions_keep_old_readable(spark, tiny, tmp_path):
    target = str(tmp_path / "accounts")
    first = bank_storage.apply_audit_updates(spark, tiny, target)
    old = store.latest_version(spark, target)
    bank_storage.apply_audit_updates(spark, tiny, target)
    new = store.latest_version(spark, target)
    assert old != new and spark.read.parquet(old).count() == spark.read.parquet(new).count() == first.count()


def test_holder_delete_restrict_deletes_only_unreferenced(spark, odd, tmp_path):
    restricted = bank_quality.holder_delete_restrict(spark, odd, out_dir=str(tmp_path))
    remaining = spark.read.parquet(store.latest_version(spark, str(tmp_path / "account_holders")))
    t = Tables(spark, odd)
    chosen = t.account_holders.where(F.col("status") == "blocked")
    referenced = chosen.join(t.accounts.select("customer_id"), "customer_id", "left_semi")
    assert restricted.count() == referenced.count()
    assert remaining.count() == t.account_holders.count() - (chosen.count() - referenced.count())


def test_validated_request_load_fail_mode_writes_nothing(spark, odd, tmp_path):
    out = bank_quality.validated_request_load(spark, odd, mode="fail", out_dir=str(tmp_path))
    assert out.where(~F.col("valid")).count() > 0
    assert not (tmp_path / "transfer_requests").exists()
    q = bank_quality.validated_request_load(spark, odd, out_dir=str(tmp_path / "q"))
    loaded = spark.read.parquet(str(tmp_path / "q" / "transfer_requests")).count()
    quarantined = spark.read.parquet(str(tmp_path / "q" / "transfer_requests_quarantine")).count()
    assert loaded == q.where("valid").count() and loaded + quarantined == q.count()


def test_archive_puts_each_project_in_one_table(spark, odd, tmp_path):
    moved = staff_changes.archive_ended_projects(spark, odd, out_dir=str(tmp_path))
    archive = spark.read.parquet(str(tmp_path / "project_archive"))
    remaining = spark.read.parquet(store.latest_version(spark, str(tmp_path / "projects")))
    total = Tables(spark, odd).projects.count()
    assert archive.count() == moved.count() and archive.count() + remaining.count() == total
    assert archive.join(remaining, "project_id", "left_semi").count() == 0


def test_cascade_leaves_no_orphans(spark, odd, tmp_path):
    removed = staff_quality.department_cascade_delete(spark, odd, out_dir=str(tmp_path))
    projects = spark.read.parquet(store.latest_version(spark, str(tmp_path / "projects")))
    assignments = spark.read.parquet(store.latest_version(spark, str(tmp_path / "assignments")))
    gone_d = removed.where("table_name = 'departments'").select(F.col("row_id").alias("dept_id"))
    gone_p = removed.where("table_name = 'projects'").select(F.col("row_id").alias("project_id"))
    assert projects.join(gone_d, "dept_id", "left_semi").count() == 0
    assert assignments.join(gone_p, "project_id", "left_semi").count() == 0


def test_evolved_schema_defaults_for_later_inserts(spark, tiny, tmp_path):
    evolved = staff_changes.evolve_employee_schema(spark, tiny, str(tmp_path))
    assert "email" not in evolved.columns and dict(evolved.dtypes)["salary"] == "decimal(12,2)"
    # made-up new hires: one without is_remote, one with an explicit NULL
    rows = spark.createDataFrame([(9_000_001, "Ann", "Lee", None), (9_000_002, "Bo", "Kim", None)],
                                 "emp_id bigint, first_name string, last_name string, is_remote boolean")
    without = insert_rows(evolved, rows.drop("is_remote").where("emp_id = 9000001"),
                          staff_changes.EVOLVED_EMPLOYEE_DEFAULTS)
    explicit = insert_rows(evolved, rows.where("emp_id = 9000002"), staff_changes.EVOLVED_EMPLOYEE_DEFAULTS)
    assert without.where("emp_id = 9000001").first()["is_remote"] is False
    assert without.where("emp_id = 9000001").first()["status"] == "Active"
    assert explicit.where("emp_id = 9000002").first()["is_remote"] is None


def test_normalize_wide_parts_are_distinct(spark, tiny, tmp_path):
    out = staff_quality.normalize_wide(spark, tiny, out_dir=str(tmp_path)).collect()
    assert len(out) == 4
    for r in out:
        part = spark.read.parquet(str(tmp_path / f"part_{r['part']}"))
        assert part.count() == part.distinct().count() == r["rows"]


def test_create_table_if_not_exists(spark, tmp_path):
    root = str(tmp_path / "t")
    first = store.create_table(spark, root, "id bigint, name string")
    assert spark.read.parquet(first).count() == 0
    assert store.create_table(spark, root, "id bigint, name string") == first
    assert store.read_latest(spark, root).schema.simpleString() == "struct<id:bigint,name:string>"
