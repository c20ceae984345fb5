"""Collocations against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import collocations
from tessera.llm.collocations import PhraseTrie

SCHEMA = "doc_id long, lang string, text string, id string, n string, words string"  # clashing names on purpose


def counted(rows: list[tuple[str | None, str | None]], least: int, best: int) -> list[tuple]:
    """The same report by plain counting."""
    capitals = {c: c + 32 for c in range(65, 91)}
    n, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(capitals)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        often = [p for p in f if len(p) > 1 and f[p] >= least]
        inner = {p[i:i + k] for p in often for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * f[p] >= 80 * f[p[i:i + k]]}
        rows = []
        for p in often:
            if p not in inner:
                score, cut = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 22, 50])
def test_report_equals_plain_counting(spark, monkeypatch, block):
    monkeypatch.setattr(collocations, "_BLOCK", block)
    r = random.Random(3)
    words = ["New", "york", "city", "é", "a", "b", "of", "THE", "x" * 100, "end.", "so,", "\t", "\n"]
    texts = [(r.choice(["en", "en", None, "fr"]), " ".join(r.choices(words, weights=range(13, 0, -1), k=r.randint(0, 60))))
             for _ in range(150)]
    texts += [("en", "in the long run we pay")] * 8 + [("en", None), ("de", ""), ("fr", "a  b " * 400)]
    docs = spark.createDataFrame([(i, lang, text, "", "", "") for i, (lang, text) in enumerate(texts)], SCHEMA)
    got = collocations.collocations(docs, min_count=6, best=40)
    want = counted(texts, 6, 40)
    assert len(want) > 60 and sorted(map(tuple, got.collect())) == want


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie_counts_every_phrase():
    r = np.random.default_rng(1)
    text = r.integers(0, 3000, 60_000).astype(np.uint64) ** np.uint64(2)
    phrases = {tuple(text[i:i + k].tolist()) for i in r.integers(0, 59_000, 5000).tolist() for k in (2, 3, 4)}
    phrases = sorted(phrases)
    pieces = np.arange(len(text)) // 7
    want = Counter(tuple(text[i:i + k].tolist()) for i in range(len(text)) for k in (2, 3, 4) if i % 7 + k <= 7 and i + k <= len(text))
    got = PhraseTrie([np.array(p, np.uint64) for p in phrases]).count(text, pieces, len(text))
    assert got.tolist() == [want[p] for p in phrases]
