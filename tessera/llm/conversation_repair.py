"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Each turn is kept, given another role or deleted, and empty turns may
be put in; the Viterbi algorithm finds the cheapest edits, and of equally cheap ones those
whose initials come first in ASCII order.

The best edits for each state of the pattern form a tree that grows at its leaves.  Its
nodes count their branches; once all states descend from one node, the edits before it
are certain and leave memory.  So a conversation of any length passes through its task
turn by turn.  It is not split: a digest of its repaired text has to read it in order.

Defined results: a null role or text counts as empty; turns are taken by number, those
without one first, and equal numbers by role and text; a repeated turn is a duplicate; a
conversation may end up empty; an empty table gives an empty result; other columns may
have any name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for a turn that stays although its end is missing

# the state is the initial of the last role, or empty at the start
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or none


class Edit:
    """A node of the tree: one edit, the one before it, and the branches that follow."""

    __slots__ = ("before", "branches", "kind", "turn", "role")

    def __init__(self, before: "Edit | None", kind: str = "", turn: Turn | None = None, role: str = ""):
        self.before, self.kind, self.turn, self.role = before, kind, turn, role
        self.branches = 1  # the state that it leads to
        if before:
            before.branches += 1


def _release(edit: Edit | None) -> None:
    """Take a branch from an edit; one without any goes, and those that led only there."""
    while edit is not None:
        edit.branches -= 1
        if edit.branches:
            return
        edit.before, edit = None, edit.before


def _ranked(best: dict[str, tuple]) -> dict[str, tuple]:
    """Number the paths by the order of all their initials.

    A path is known by the number of an earlier path and what came after it.  Paths over the
    same turns differ at some initial, or one has only inserts more, which stay as a rest.
    """
    rank, start, ranked = -1, None, {}
    for state, (cost, number, rest, edit) in sorted(best.items(), key=lambda item: item[1][1:3]):
        if start is None or number != start[0] or not rest.startswith(start[1]):
            rank, start = rank + 1, (number, rest)
        ranked[state] = (cost, rank, rest[len(start[1]):], edit)
    return ranked


def edits(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The edits that repair a conversation, in order, each as soon as it is certain."""
    def with_inserts(best: dict[str, tuple]) -> dict[str, tuple]:
        for _ in range(2):  # two turns in a row lead to every state
            for state in list(best):
                (cost, number, rest, edit), to = best[state], _NEXT[state][-1]
                path = (cost + COSTS[INSERT], number, rest + INSERT)
                old = best.get(to)
                if old is None or path < old[:3]:
                    best[to] = (*path, Edit(edit, INSERT, None, _ROLES[to]))
                    _release(old and old[3])
        return _ranked(best)

    root = Edit(None)
    best = with_inserts({"": (0, 0, "", root)})
    unsettled, wait = 0, 32
    for turn in turns:
        offers: dict[str, tuple] = {}
        for state, (cost, number, rest, edit) in best.items():
            stay = cost + (TRUNCATED_COST if turn.fault == "truncated" else 0)
            choices = [(state, cost, DELETE, "")]
            if turn.fault not in ("blank", "duplicate"):
                to = _NEXT[state][-1]
                choices.append((to, stay, REROLE, _ROLES[to]))
                if turn.role and turn.role[0] in _NEXT[state]:
                    choices.append((turn.role[0], stay, KEEP, turn.role))
            for to, total, kind, role in choices:
                path = (total + COSTS[kind], number, rest + kind)
                if to not in offers or path < offers[to][:3]:
                    offers[to] = (*path, edit, kind, role)
        before = best
        best = with_inserts({to: (*path, Edit(edit, kind, turn, role))
                             for to, (*path, edit, kind, role) in offers.items()})
        for *_, edit in before.values():
            _release(edit)
        for state, lead in (("", COSTS[DELETE]), ("s", 0)):
            # after a pair, deleting a system turn does all that these early states can
            if state in best and best[state][0] > best["a"][0] + lead:
                _release(best.pop(state)[3])
        unsettled += 1
        if unsettled >= wait:
            path = _path(root, best["a"][3])
            for i, edit in enumerate(path):
                if root.branches > 1:
                    unsettled = len(path) - i
                    break
                yield edit
                root, edit.before = edit, None
            else:
                unsettled = 0
            wait = max(32, 2 * unsettled)
    yield from _path(root, min(best[state] for state in _ENDS if state in best)[3])


def _path(root: Edit, leaf: Edit) -> list[Edit]:
    path = []
    while leaf is not root:
        path.append(leaf)
        leaf = leaf.before
    return path[::-1]


def edit_cost(edit: Edit) -> int:
    stays = edit.kind in (KEEP, REROLE)
    return COSTS[edit.kind] + (TRUNCATED_COST if stays and edit.turn.fault == "truncated" else 0)


# --- tables -------------------------------------------------------------------------------

def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    """The conversations of sorted batches, turn by turn."""
    def rows():
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield from zip(*(column.to_pylist() for column in batch.slice(start, 256).columns))

    def turn(number, role, text, repeated):
        end = _LAST.search(text)
        fault = "blank" if not end else "duplicate" if repeated else "" if end[1] in ".!?" else "truncated"
        return Turn(number, role, text, fault)

    for conv, held in groupby(rows(), key=lambda row: row[0]):
        yield conv, (turn(*row[1:]) for row in held)


def _in_order(conversations: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Apply ``work`` to each conversation's turns; one shuffle, sorted on disk if need be."""
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = conversations.select("conv_id", "turn", text("role"), text("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    turns = turns.withColumn("_repeated", F.row_number().over(same) > 1)
    return turns.sortWithinPartitions("conv_id", "turn", "role", "text", "_repeated").mapInArrow(work, schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    ``place`` numbers the edits from 1; ``edit`` is K, R, D or I; ``turn`` is the old number
    and ``fault`` what was wrong.  Without the deleted ones, the rows are the repaired
    conversations.
    """
    schema = "conv_id long, place long, edit string, turn long, role string, text string, fault string"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        types = {"conv_id": pa.int64(), "place": pa.int64(), "turn": pa.int64()}
        out: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = zip(*out) if out else [()] * len(names)
            made = pa.record_batch({n: pa.array(c, types.get(n, pa.string())) for n, c in zip(names, columns)})
            out.clear()
            return made

        for conv, turns in _conversations(batches):
            for place, edit in enumerate(edits(turns), 1):
                old = edit.turn or Turn(None, "", "", "")
                out.append((conv, place, edit.kind, old.number, edit.role or old.role, old.text, old.fault))
                if len(out) == 1000:
                    yield batch()
        yield batch()

    return _in_order(conversations, work, schema)


def repair_summary(conversations: DataFrame) -> DataFrame:
    """Per conversation: what was wrong, what the repair costs, and a digest of its result.

    ``gaps`` counts missing turn numbers between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, and ``illegal``
    neighbours whose roles may not follow each other.  ``audit`` holds the initials of the
    edits, and ``repaired_sha256`` the hash of the repaired lines ``role:text``.
    """
    counted = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id long, {', '.join(f'{name} long' for name in counted)}, audit string, repaired_sha256 string"

    def summary(conv: int | None, turns: Iterator[Turn]) -> dict:
        row = {"conv_id": conv} | dict.fromkeys(counted, 0)
        numbers: list[int] = []  # first, last and how many different ones
        role = None

        def observed() -> Iterator[Turn]:
            nonlocal role
            for turn in turns:
                if turn.fault:
                    row[turn.fault] += 1
                if role is not None and role + turn.role[:1] not in ("su", "ua", "au"):
                    row["illegal"] += 1
                role = turn.role[:1]
                if turn.number is not None:
                    if not numbers:
                        numbers[:] = [turn.number, turn.number, 1]
                    elif turn.number != numbers[1]:
                        numbers[1:] = [turn.number, numbers[2] + 1]
                yield turn

        digest, audit, lines = hashlib.sha256(), bytearray(), 0
        for edit in edits(observed()):
            audit += edit.kind.encode()
            row["cost"] += edit_cost(edit)
            if edit.kind != DELETE:
                text = edit.turn.text if edit.turn else ""
                digest.update(("\n" * bool(lines) + edit.role + ":" + text).encode())
                lines += 1
        if numbers:
            row["gaps"] = numbers[1] - numbers[0] + 1 - numbers[2]
        return row | {"audit": audit.decode(), "repaired_sha256": digest.hexdigest()}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in counted), ("audit", pa.string()),
                           ("repaired_sha256", pa.string())])
        out = []
        for conv, turns in _conversations(batches):
            out.append(summary(conv, turns))
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, types)
                out = []
        yield pa.RecordBatch.from_pylist(out, types)

    return _in_order(conversations, work, schema)
