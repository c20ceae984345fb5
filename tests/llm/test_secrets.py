"""Secret scans against plain Python, on credentials made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

from tessera.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)


def found(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, by place."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 32]
    return sorted(spans)


def test_columns_equal_plain_python(spark, tmp_path):
    r = random.Random(7)
    parts = ["password", "API_key", "apikey", "Token", "secret", " ", ":", "=", "'", '"', "é", "\n", "AKIA", "word ", "=x", "a.b-c/d+e_"]
    runs = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcXYZ019+/"]
    texts = ["".join(r.choice(parts) if r.random() < 0.7 else "".join(r.choices(r.choice(runs), k=r.randint(1, 45)))
                     for _ in range(r.randint(0, 40))) for _ in range(300)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {row["doc_id"]: row for row in secrets.secret_report(spark, str(tmp_path)).collect()}
    assert len(rows) == 302
    for i, text in enumerate(texts):
        spans = found(text or "")
        placed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)
        row = rows[i]
        assert row["base_sha256"] == hashlib.sha256(placed.encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        assert set(filter(None, placed.split(","))) <= set(row["spans"].split(","))


def test_short_and_very_long_random_strings(spark):
    r = random.Random(3)
    text = lambda n: "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    keys = ["k7Qz9XvB2mWd4TpL", "9f3c1b7e2a8d4065", text(300_000)]
    plain = ["internationalization", "1234567890123456", "Donaudampfschifffahrt", "aaaaaaaaaaaaaaaa1A"]
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + plain)], "doc_id long, text string")
    start = time.monotonic()
    got = {row["doc_id"]: [(s["at"], s["till"]) for s in row["more"]] for row in secrets.secret_spans(docs).collect()}
    assert time.monotonic() - start < 60  # hours, were it quadratic
    assert got == {i: [(4, 4 + len(t))] if i < 3 else [] for i, t in enumerate(keys + plain)}
