"""Memory that hashing texts takes, on texts made up for the test."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from tessera.llm.text_hashes import line_words, shingles


def test_working_memory_is_small():
    texts = pa.array([f"some words of text {i}\nand another line " * 20 for i in range(5000)])
    for hashed in (line_words, shingles):
        tracemalloc.start()
        assert sum(len(found[0]) for found in hashed(texts)) > 500_000
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 20_000_000
