"""Streaming jobs: the final tables equal the batch answers, also when the
feed arrives in several parts with a stop and restart in between."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from conftest import assert_same
from tessera.streaming import ledger_stream as ls


def split_feed(folder: str, dest, parts: int) -> list:
    """Write the feed as ``parts`` files in delivery order (late rows and
    repeats keep their positions)."""
    table = pq.read_table(f"{folder}/bank_transactions.parquet")
    n = table.num_rows
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = dest / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        files.append(path)
    return files


def test_ingest_matches_distinct_feed(spark, tiny):
    df = ls.ledger_ingest_stream(spark, tiny)
    assert_same(df, tiny, "SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount_kzt, type, "
                          "status, created_at FROM bank_transactions")


def test_ingest_resumes_after_stop(spark, odd, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    table = pq.read_table(f"{odd}/bank_transactions.parquet")
    n = table.num_rows
    pq.write_table(table.slice(0, n // 2), src / "part-000.parquet")
    ls.start_ingest(spark, str(src), str(tmp_path / "ledger"), str(tmp_path / "ck"))
    pq.write_table(table.slice(n // 2), src / "part-001.parquet")
    ls.start_ingest(spark, str(src), str(tmp_path / "ledger"), str(tmp_path / "ck"))
    # a rerun with nothing new adds nothing
    ls.start_ingest(spark, str(src), str(tmp_path / "ledger"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "ledger"))
    assert got.count() == got.select("transaction_id").distinct().count()
    assert_same(got.select(*ls.INGEST_COLUMNS), odd,
                "SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount_kzt, type, status, created_at "
                "FROM bank_transactions")


DAILY_VOLUME_SQL = ls.DAILY_VOLUME_STREAM_SQL


def test_daily_volume_matches_batch(spark, tiny):
    assert_same(ls.daily_volume_stream(spark, tiny), tiny, DAILY_VOLUME_SQL)


def test_daily_volume_resumes_in_parts(spark, odd, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    split_feed(odd, src, 4)
    args = (str(tmp_path / "seen"), str(tmp_path / "totals"), str(tmp_path / "ck"))
    ls.start_volume(spark, str(src), *args, max_files=1)
    ls.start_volume(spark, str(src), *args, max_files=1)
    versions = [p for p in (tmp_path / "totals").iterdir() if p.name.startswith("v=")]
    assert len(versions) == 4
    # a re-executed micro-batch (same id) changes nothing
    handler = ls.volume_handler(str(tmp_path / "seen"), str(tmp_path / "totals"))
    handler(spark.read.parquet(str(src / "part-003.parquet")), 3)
    got = ls.read_totals(spark, str(tmp_path / "totals"))
    assert_same(got, odd, DAILY_VOLUME_SQL)


def test_old_totals_are_not_needed(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(ls, "ALL_DAYS_EVERY", 3)
    ledger = spark.read.parquet(f"{tiny}/bank_transactions.parquet")
    handle = ls.volume_handler(str(tmp_path / "seen"), str(tmp_path / "totals"))
    for i in range(6):
        handle(ledger.where(f"pmod(transaction_id, 6) = {i}"), i)
    used = {Path(p).parent.name for p in ls.day_versions(spark, str(tmp_path / "totals")).values()}
    assert used <= {"v=000000000003-all", "v=000000000004", "v=000000000005"}
    assert_same(ls.read_totals(spark, str(tmp_path / "totals")), tiny, DAILY_VOLUME_SQL)
