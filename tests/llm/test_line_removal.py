"""Taking lines out of very long texts, and documents out of tables with any columns; the
texts are made up for the tests."""

from __future__ import annotations

import random
import time
from pathlib import Path

from pyspark.sql import functions as F

from tessera.llm import decontamination, ngram_join
from tessera.llm.line_dedup import _without, drop_repeated_lines, repeated_lines
from tessera.session import shared_dir


def test_lines_go_in_linear_time(spark):
    lines = [f"line {i}" for i in range(400_000)]
    cases = [("\n".join(lines), list(range(0, 400_000, 2))), ("a\nb\n\nc", [0]), ("a\nb\n\nc", [1, 2]), ("a\nb", [0, 1]), ("a\nb", [])]
    rows = spark.createDataFrame([(i, *case) for i, case in enumerate(cases)], "id int, text string, removed array<int>")
    start = time.monotonic()
    got = {r["id"]: r["left"] for r in rows.select("id", _without("text", "removed").alias("left")).collect()}
    assert time.monotonic() - start < 30
    assert got[0] == "\n".join(lines[1::2])
    assert [got[i] for i in range(1, 5)] == ["b\n\nc", "a\nc", "", "a\nb"]


def test_any_column_names(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([("x", 1, text), ("y", 2, text), (None, 3, "other"), ("z", None, text)], "_gone string, doc_id long, text string")
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r["_gone"] for r in kept.collect()} == {"x", None, "z"}
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and {r["_gone"] for r in clean.collect()} == {None, "z"}


def test_texts_are_not_stored_again(spark):
    r = random.Random(5)
    texts = ["\n".join(" ".join("".join(r.choices("abcdefghilmnoprstu", k=7)) for _ in range(60)) for _ in range(10)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, texts[7])], "doc_id long, text string")
    kept = Path(shared_dir(spark).removeprefix("file:")) / "materialized"
    stored = lambda: sum(f.stat().st_size for f in kept.rglob("*.parquet"))
    before = stored()
    assert [tuple(row) for row in repeated_lines(docs).collect()] == [(400, list(range(10)))]
    assert 0 < stored() - before < 0.4 * sum(map(len, texts))


def test_texts_are_not_shuffled_for_few_lines(spark, capsys):
    docs = spark.createDataFrame([(1, "one line\nanother"), (2, "one line\nthe last")], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = drop_repeated_lines(docs)
        left.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert sorted(map(tuple, left.collect())) == [(1, "one line\nanother"), (2, "the last")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_documents_with_a_common_passage_make_no_pair(spark):
    r = random.Random(8)
    prose = lambda n: " ".join("".join(r.choices("abcdefghilmnoprstu", k=7)) for _ in range(n))
    passage, text = prose(150), prose(500)
    near = text.replace(text.split()[40], "changed")
    docs = spark.createDataFrame([(1, f"{passage} {prose(350)}"), (2, f"{passage} {prose(350)}"), (3, text), (4, near)], "doc_id long, text string")
    sets = ngram_join._signatures(docs).select("doc_id", "n", "parity")
    pairs = sets.alias("x").join(sets.alias("y"), F.expr("x.doc_id < y.doc_id") & ngram_join._parities_allow("x", "y"))
    assert [tuple(p) for p in pairs.select("x.doc_id", "y.doc_id").collect()] == [(3, 4)]
