"""Conversation repair against a search over all edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from tessera.llm.conversation_repair import Turn, edit_cost, edits, repair_summary, repaired_turns

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, place string"  # a clashing name on purpose


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """The cost and initials of the best edits, by trying all in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, made, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, made
        other = AFTER[last][-1]
        heapq.heappush(heap, (cost + 5, made + "I", i, other))
        if i == len(turns):
            continue
        turn = turns[i]
        heapq.heappush(heap, (cost + 2, made + "D", i + 1, last))
        if turn.fault not in ("blank", "duplicate"):
            cost += 5 * (turn.fault == "truncated")
            heapq.heappush(heap, (cost + 1, made + "R", i + 1, other))
            if turn.role and turn.role[0] in AFTER[last]:
                heapq.heappush(heap, (cost, made + "K", i + 1, turn.role[0]))


def test_edits_are_the_cheapest_and_first():
    r = random.Random(5)
    for n in range(3000):
        turns = [Turn(i, r.choice(["user", "assistant", "system", "tool", ""]) if r.random() < 0.5 else ("user", "assistant")[i % 2],
                      "", r.choice(["", "", "", "blank", "truncated", "duplicate"]))
                 for i in range(r.choice([0, 1, 2, 3, 5, 9, 40]) if n % 100 else 300)]
        found = list(edits(turns))
        assert (sum(map(edit_cost, found)), "".join(e.kind for e in found)) == cheapest(turns)


def test_long_conversations_leave_memory():
    import tracemalloc

    turns = (Turn(i, ("user", "assistant")[i % 2], "x" * 1000 + str(i), "") for i in range(50_000))
    tracemalloc.start()
    assert sum(1 for _ in edits(turns)) == 50_000
    assert tracemalloc.get_traced_memory()[1] < 2_000_000
    tracemalloc.stop()


def test_faults_and_repaired_turns(spark):
    rows = [(1, None, "system", "Be kind.", ""), (1, 0, "user", "Hello", ""), (1, 1, "assistant", "Hi!", ""),
            (1, 1, "assistant", "Hi!", ""), (1, 4, "assistant", "Why?", ""), (1, 5, "assistant", "So.", ""),
            (2, 3, None, None, ""), (None, 1, "user", "Alone.", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: r for r in repair_summary(turns).collect()}
    first = got[1]
    assert [first[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 0, 1, 1, 3, 6, "RDKDRK"]
    text = "user:Be kind.\nassistant:Hi!\nuser:Why?\nassistant:So."
    assert first["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert (got[2]["blank"], got[2]["audit"], got[2]["repaired_sha256"]) == (1, "D", hashlib.sha256(b"").hexdigest())
    assert got[None]["audit"] == "D"
    kept = repaired_turns(turns).where("conv_id = 1 and edit <> 'D'").orderBy("place").collect()
    assert "\n".join(f"{r['role']}:{r['text']}" for r in kept) == text
    assert repair_summary(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
