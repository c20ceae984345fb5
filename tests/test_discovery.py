"""Keys and dependencies against trying every set of columns, on tables made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tessera.operators import discovery
from tessera.operators.discovery import Structure
from tessera.plans import bank_quality, staff_quality
from tessera.sources.tables import Tables


def brute(rows: list[tuple], width: int) -> tuple[set, set]:
    """Minimal keys and dependencies, by trying all sets from small to large."""
    rows = list(set(rows))
    part = lambda row, have: tuple(row[i] for i in have)
    sets = [have for n in range(width + 1) for have in combinations(range(width), n)]
    keys, rules = [], []
    for have in sets:
        if not any(set(k) <= set(have) for k in keys) and len({part(r, have) for r in rows}) == len(rows):
            keys.append(have)
        for target in set(range(width)) - set(have):
            if not any(t == target and set(x) <= set(have) for x, t in rules):
                if len({part(r, have) for r in rows}) == len({part(r, (*have, target)) for r in rows}):
                    rules.append((have, target))
    return set(keys), set(rules)


@pytest.mark.parametrize("seed", range(4))
def test_all_are_found(spark, monkeypatch, seed):
    monkeypatch.setattr(discovery, "_FIRST_ROWS", 3)  # most is left to the tests of the whole table
    r = random.Random(seed)
    n = (0, 1, 40, 150)[seed]
    rows = []
    for _ in range(n):
        a, b, c = r.randrange(12), r.choice([None, 1, 2]), r.randrange(30)
        rows.append((a, b, a % 4, c, None if b is None else b * 7 + a, r.choice(["x", "y", "X"])))
    table = spark.createDataFrame(rows + rows[:5], "a int, b int, `c.d` int, row int, v int, e string")
    found, place = Structure(table), lambda have: tuple(i for i in range(6) if have >> i & 1)
    keys, rules = brute(rows, 6)
    assert {place(k) for k in found.keys()} == keys
    assert {(place(have), target) for have, target in found.dependencies()} == rules


def test_wide_staff_table(spark, tiny):
    t = Tables(spark, tiny)
    keys, rules = brute([tuple(r) for r in staff_quality.wide_staff(t).collect()], 8)
    name = lambda have: tuple(staff_quality.WIDE_COLUMNS[i] for i in have)
    got = {(tuple(r["lhs"]), r["rhs"]): r["breaks_bcnf"] for r in staff_quality.discover_dependencies(spark, t).collect()}
    assert got == {(name(have), name([a])[0]): not any(set(k) <= set(have) for k in keys) for have, a in rules}


def test_keys_with_nulls(spark, odd):
    got = bank_quality.discover_keys(spark, odd, ["accounts", "assignments"]).collect()
    assert ("accounts", ["account_id"], False) in [tuple(r) for r in got]
    rows = [tuple(r) for r in Tables(spark, odd).assignments.collect()]
    names = ["assignment_id", "employee_id", "project_id", "hours_worked", "assignment_date"]
    want = {tuple(names[i] for i in key): any(r[i] is None for r in rows for i in key) for key in brute(rows, 5)[0]}
    assert {tuple(r["columns"]): r["has_nulls"] for r in got if r["table_name"] == "assignments"} == want


def test_large_tables_are_rarely_grouped_whole(spark, monkeypatch):
    monkeypatch.setattr(discovery, "_FIRST_ROWS", 3)
    monkeypatch.setattr(discovery, "_SLICE_ROWS", 1000, raising=False)
    r = random.Random(9)
    rows = [(r.randrange(40_000), *[r.randrange(n) for n in (30, 40, 50, 60)]) for _ in range(2000)]
    rows += rows[:20] + [(rows[0][0], *rows[1][1:])]
    whole, refuted = [], Structure._refuted

    def watched(self, table, tests, slices=1):
        whole.extend(tests if table is self.rows and slices == 1 else [])
        return refuted(self, table, tests, slices)

    monkeypatch.setattr(Structure, "_refuted", watched)
    found = Structure(spark.createDataFrame(rows, "a int, b int, c int, d int, e int"))
    keys, rules = brute(rows, 5)
    place = lambda have: tuple(i for i in range(5) if have >> i & 1)
    assert {place(k) for k in found.keys()} == keys and len(keys) >= 3
    assert len(whole) <= 1
    assert {(place(have), target) for have, target in found.dependencies()} == rules
