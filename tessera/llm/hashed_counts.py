"""How often hashes occur in a whole table of texts, counted in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Buckets in all, and in one row of the count table.
_BUCKETS, _PART = 1 << 20, 1 << 14
_SCHEMA = "part int, counts binary"


def bucket(hashes: np.ndarray) -> np.ndarray:
    """The bucket of each 64-bit hash."""
    return (hashes >> np.uint64(44)).astype(np.int64)


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield _as_parts(total)


def _as_parts(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({"part": pa.array(list(parts), pa.int32()),
                            "counts": pa.array([p.tobytes() for p in parts.values()], pa.binary())})


def hashed_counts(texts: DataFrame, hashes_of: Callable[[pa.Array], Iterator[np.ndarray]]) -> np.ndarray:
    """Per bucket, how many of the hashes that ``hashes_of`` finds in the one column of
    ``texts`` fall into it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for hashes in hashes_of(batch.column(0)):
                counts += np.bincount(bucket(hashes), minlength=_BUCKETS)
        yield _as_parts({i: p for i, p in enumerate(counts.reshape(-1, _PART)) if p.any()})

    parts = texts.mapInArrow(count, _SCHEMA).repartition(_BUCKETS // _PART, "part").mapInArrow(_add_parts, _SCHEMA)
    counts = np.zeros(_BUCKETS, np.int64)
    for row in parts.toLocalIterator():
        counts[row["part"] * _PART:(row["part"] + 1) * _PART] = np.frombuffer(row["counts"], np.int64)
    return counts
