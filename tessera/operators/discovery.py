"""Finding the keys and functional dependencies that hold in a table.

Two rows that agree in some columns and differ in others rule out much at once: no set of
the columns they agree in is a key, and none determines a column they differ in.  What a few
rows do not rule out is the candidates; all of them are tested on the whole table in one
grouping, and each that fails gives new pairs of rows.  So the search needs a few rounds,
and never goes through the sets of columns one by one.

Large tables are grouped as rarely as possible.  Most candidates already fail on a slice of
the groups.  Those left often share columns that are nearly a key; rows that fail any of them
agree in these columns, so one grouping finds the few rows on which all of them are tested.

Columns are handled as bits of a number, values as 64-bit hashes.  NULLs compare equal, and
rows that are equal in every column count once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.sizing import BROADCAST_MAX_ROWS, materialize

_FIRST_ROWS = 3000  # compared with each other before the first test of the whole table
_PAIRS = 64  # pairs of rows taken, at most, where a candidate fails
_SLICE_ROWS = 50_000  # rows, about, in a slice of the groups
_SHARED = 64  # sets of columns shared by candidates, at most, that are tried for a common grouping
_NEARLY = 0.9  # share of rows that columns which are nearly a key tell from all others


def _smallest_hitting(sets: Iterable[int]) -> set[int]:
    """The smallest sets of columns that have a column of every given set."""
    found = {0}
    for wanted in sorted(set(sets), key=lambda s: s.bit_count()):
        hit = {x for x in found if x & wanted}
        grown = {x | 1 << i for x in found - hit for i in range(wanted.bit_length()) if wanted >> i & 1}
        found = hit | {x for x in grown if not any(h & x == h for h in hit)}
    return found


class Structure:
    """Minimal keys and dependencies of a table."""

    def __init__(self, table: DataFrame):
        if len(table.columns) > 62:
            raise ValueError("a table of more than 62 columns has to be searched in parts")
        self.columns = table.columns
        self.all = (1 << len(self.columns)) - 1
        hashed = table.select(F.array(*[F.when(F.col(f"`{c}`").isNull(), 0).otherwise(F.xxhash64(f"`{c}`")) for c in self.columns]).alias("v"))
        self.rows = materialize(hashed.withColumn("row", F.xxhash64("v")))
        self.n_rows = self.rows.count()
        self.slices = max(1, self.n_rows // _SLICE_ROWS)
        self.few: dict[int, DataFrame] = {}  # by columns that are nearly a key: the rows that agree in them with others
        self.agree: set[int] = set()  # columns in which two different rows agree
        self._compare([r["v"] for r in self.rows.orderBy("row").limit(_FIRST_ROWS).collect()])

    def _compare(self, rows: list[list[int]], pairs: tuple[list[int], list[int]] | None = None) -> None:
        if not rows:
            return
        values = np.array(rows, np.int64).reshape(len(rows), -1)
        left, right = pairs or np.triu_indices(len(rows), 1)
        same = np.zeros(len(left), np.int64)
        for i in range(len(self.columns)):
            same |= (values[left, i] == values[right, i]).astype(np.int64) << i
        self.agree |= set(np.unique(same).tolist()) - {self.all}

    def _candidates(self, target: int | None) -> set[int]:
        """Smallest sets that may determine column ``target``, or whole rows."""
        if target is None:
            return _smallest_hitting(self.all & ~s for s in self.agree)
        return _smallest_hitting(self.all & ~s & ~(1 << target) for s in self.agree if not s >> target & 1)

    def _key(self, have: int, salt: int = 0) -> Column:
        return F.xxhash64(F.lit(salt), *[F.get("v", F.lit(i)) for i in range(len(self.columns)) if have >> i & 1])

    def _tested(self, rows: DataFrame, tests: list[tuple[int, int | None]], slices: int = 1) -> DataFrame:
        """For each of the ``rows`` and ``tests``, the group it falls into and what has to
        be the same in all of the group; of several ``slices`` of the groups, one."""
        parts = [F.struct(F.lit(n).alias("test"), self._key(have, n).alias("key"),
                          (F.col("row") if target is None else F.get("v", F.lit(target))).alias("value")) for n, (have, target) in enumerate(tests)]
        tested = rows.select("v", F.explode(F.array(*parts)).alias("t")).select("v", "t.*")
        return tested if slices == 1 else tested.where(F.pmod("key", F.lit(slices)) == 0)

    def _refuted(self, rows: DataFrame, tests: list[tuple[int, int | None]], slices: int = 1) -> set[tuple[int, int | None]]:
        """The ``tests`` that fail on ``rows``; learns from them."""
        groups = self._tested(rows, tests, slices).groupBy("test", "key").agg(
            F.min("value").alias("low"), F.max("value").alias("high")).where("low <> high")
        failed = groups.groupBy("test", F.pmod(F.shiftright("key", 32), F.lit(_PAIRS)).alias("slot")).agg(
            F.min(F.struct("key", "low", "high")).alias("pair")).select("test", "pair.*").collect()
        if failed:
            wanted = rows.sparkSession.createDataFrame(
                [(f["test"], f["key"], f[end]) for f in failed for end in ("low", "high")], "test int, key long, value long")
            found = self._tested(rows, tests, slices).join(F.broadcast(wanted), ["test", "key", "value"]).groupBy(
                "test", "key", "value").agg(F.first("v").alias("v")).collect()
            place = {(r["test"], r["key"], r["value"]): i for i, r in enumerate(found)}
            self._compare([r["v"] for r in found], tuple([place[f["test"], f["key"], f[end]] for f in failed] for end in ("low", "high")))
        return {tests[f["test"]] for f in failed}

    def _nearly_keys(self, tests: list[tuple[int, int | None]]) -> list[int]:
        """Columns shared by several ``tests`` that tell nearly all rows apart."""
        shared = Counter(a & b for (a, _), (b, _) in combinations(tests, 2))
        sets = [have for have, _ in shared.most_common(_SHARED) if have]
        if not sets:
            return []
        groups = self._tested(self.rows, [(have, None) for have in sets], self.slices).groupBy("test", "key").agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).where("low = high")
        alone = groups.groupBy("test").agg(F.sum("n").alias("n")).collect()
        return [sets[r["test"]] for r in alone if r["n"] * self.slices >= _NEARLY * self.n_rows]

    def _narrow(self, tests: list[tuple[int, int | None]]) -> bool:
        """Store the few rows that may fail several of the ``tests``, if there are such."""
        covered = {have: sum(t[0] & have == have for t in tests) for have in (self._nearly_keys(tests) if self.slices > 1 else [])}
        if not covered:
            return False
        most = max(covered, key=covered.get)
        keyed = self.rows.withColumn("key", self._key(most))
        several = materialize(keyed.groupBy("key").agg(F.min("row").alias("low"), F.max("row").alias("high"))
                              .where("low <> high").select("key"))
        if several.count() <= BROADCAST_MAX_ROWS:
            several = F.broadcast(several)
        self.few[most] = materialize(keyed.join(several, "key").select("v", "row"))
        return True

    def _settled(self, targets: list[int | None]) -> list[tuple[int, int | None]]:
        confirmed: set[tuple[int, int | None]] = set()
        tried: set[tuple[int, int | None]] = set()  # on a slice
        while True:
            found = [(have, target) for target in targets for have in sorted(self._candidates(target))]
            tests = [t for t in found if t not in confirmed]
            if not tests:
                return found
            for have, rows in self.few.items():
                if some := [t for t in tests if t[0] & have == have]:
                    confirmed |= set(some) - self._refuted(rows, some)
                    break
            else:
                new = [t for t in tests if t not in tried] if self.slices > 1 else []
                if new:
                    self._refuted(self.rows, new, self.slices)
                    tried |= set(new)
                elif not self._narrow(tests):
                    confirmed |= set(tests) - self._refuted(self.rows, tests)

    def names(self, have: int) -> list[str]:
        return [c for i, c in enumerate(self.columns) if have >> i & 1]

    def keys(self) -> list[int]:
        """All minimal sets of columns that tell the rows apart."""
        return [have for have, _ in self._settled([None])]

    def dependencies(self) -> list[tuple[int, int]]:
        """All (set, column) where the set, and no part of it, determines the column."""
        return self._settled(list(range(len(self.columns))))
