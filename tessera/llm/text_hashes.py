"""Word and shingle hashes of whole Arrow batches with numpy, for operators
that work inside Python tasks.

Words are the maximal runs of bytes other than ASCII white space; capital A-Z
count as a-z, except in lines.  Hashes have 64 bits, so two different shingles are taken for
equal about once in 10**19 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_CHUNK = 1 << 18  # bytes of text hashed at once, which bounds the working memory

_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_CASED = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_STEP, _UNSTEP = _U(0x9E3779B97F4A7C15), _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of rows as (bytes, offsets); a longer text makes a run of its own."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + _CHUNK, "right")) - 1)
        yield held[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def _word_hashes(data: np.ndarray, offsets: np.ndarray, byte: np.ndarray = _BYTE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the index of its text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    blank = _BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~blank & (np.concatenate(([True], blank[:-1])) | edge[:-1]))
    ends = np.flatnonzero(~blank & (np.concatenate((blank[1:], [True])) | edge[1:])) + 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(byte[data] * _powers(_STEP, len(data)))))
    hashes = mixed((total[ends] - total[starts]) * _powers(_UNSTEP, len(data))[starts])
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingles(texts: pa.Array, k: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows, in order: the shingle hashes and, per row, where its
    shingles start and end (one more offset than rows).  A text of one to
    ``k - 1`` words has one shingle, the whole sequence."""
    for data, offsets in _chunks(texts):
        words, owner = _word_hashes(data, offsets)
        rows = len(offsets) - 1
        n = np.bincount(owner, minlength=rows)
        first = np.concatenate(([0], np.cumsum(n)))
        found = np.zeros(max(0, len(words) - k + 1), np.uint64)
        for j in range(k):
            found = found * _STEP + words[j:j + len(found)]
        whole = owner[:len(found)] == owner[k - 1:]
        hashes, owners = mixed(found[whole]), owner[:len(found)][whole]
        short = np.flatnonzero((n > 0) & (n < k))
        if len(short):
            extra = np.zeros(len(short), np.uint64)
            for i, row in enumerate(short):
                for w in words[first[row]:first[row + 1]].tolist():
                    extra[i:i + 1] = extra[i:i + 1] * _STEP + _U(w)
            hashes = np.concatenate((hashes, mixed(extra + n[short].astype(np.uint64))))
            owners = np.concatenate((owners, short))
            order = np.argsort(owners, kind="stable")
            hashes, owners = hashes[order], owners[order]
        yield hashes, np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=rows))))


def distinct_shingles(texts: pa.Array, k: int = 5) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    for hashes, at in shingles(texts, k):
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            yield np.unique(hashes[a:b])


def line_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows, in order: the hash of each word, case told apart, and the
    index of its line; and of each line the index of its text and its number there.
    Lines end at newlines."""
    before = 0
    for data, offsets in _chunks(texts):
        breaks = np.flatnonzero(data == 10)
        starts = np.union1d(offsets[:-1], breaks + 1)
        starts = starts[starts < len(data)]
        hashes, line = _word_hashes(data, np.append(starts, len(data)), _CASED)
        row = np.searchsorted(offsets, starts, "right") - 1
        yield hashes, line, row + before, np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[row])
        before += len(offsets) - 1
