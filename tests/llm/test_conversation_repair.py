"""Conversation repair against a search over all edits.  All turns are made up
for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pyarrow as pa

from larkspur.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, key string, place int"


def cheapest(kinds: bytes) -> tuple[int, str]:
    """The first of the cheapest edits in alphabetical order, by uniform-cost search."""
    seen, heap = set(), [(0, "", 0, "")]
    while True:
        cost, letters, row, last = heapq.heappop(heap)
        if (row, last) in seen:
            continue
        seen.add((row, last))
        if row == len(kinds) and last in ("", "a"):
            return cost, letters
        other = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", row, other))
        if row < len(kinds):
            heapq.heappush(heap, (cost + 3, letters + "D", row + 1, last))
            if kinds[row] < 8:
                role, extra = " sua"[kinds[row] % 4], kinds[row] // 4
                heapq.heappush(heap, (cost + extra + 2, letters + "R", row + 1, other))
                if role == other or role == "s" and not last:
                    heapq.heappush(heap, (cost + extra, letters + "K", row + 1, role))


def test_plans_are_the_cheapest_and_first_in_order():
    rng = random.Random(1)
    for _ in range(4000):
        runs = [(rng.randrange(9), rng.choice([1, 1, 2, 3, 8, 13])) for _ in range(rng.randint(0, 5))]
        kinds = b"".join(bytes([kind]) * size for kind, size in runs)
        assert repair.plan_repair(kinds) == cheapest(kinds), kinds


def test_a_million_equal_turns_are_planned_at_once():
    cost, letters = repair.plan_repair(bytes([repair.USER]) * 1_000_001)
    assert cost == 1_000_002 and len(letters) == 1_000_002  # one more turn, and every other one re-labelled


def report_of(spark, rows):
    made = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(made).collect()}


def sha(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_of_small_conversations(spark):
    got = report_of(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "so it\n"), (2, 5, "user", " \t"),
        (3, None, "tool", "Data."), (3, 4, "assistant", "Done."), (3, 4, None, "What?"),
        (4, 0, "user", None), (4, 0, "user", ""),
        (None, 7, "assistant", "Alone.")])
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi!", "assistant:Hello."))
    assert got[2] == (3, 1, 1, 1, 1, 7, "KDKD", sha("user:One?", "assistant:so it\n"))
    assert got[4] == (0, 2, 0, 0, 1, 6, "DD", sha())
    assert got[None] == (0, 0, 0, 0, 0, 2, "IK", sha("user:", "assistant:Alone."))
    assert got[3][:6] == (0, 0, 0, 0, 2, 5)


def test_repaired_turns_take_new_roles_and_keep_texts(spark):
    rows = [(1, i, "user", f"Line {i}.") for i in range(5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = repair.repaired_turns(turns, repair.plan_conversations(turns)).orderBy("place").collect()
    assert [r["role"] for r in got] == ["user", "assistant"] * 3
    assert [r["text"] for r in got if r["text"]] == [text for *_, text in rows]


def test_conversations_stay_whole_across_batches():
    ids = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    for size in (1, 2, 3, 10):
        batches = [pa.RecordBatch.from_pydict({"conv_id": ids[a:a + size]}) for a in range(0, len(ids), size)]
        parts = [part["conv_id"].to_pylist() for part in repair._whole_conversations(iter(batches))]
        assert sum(parts, []) == ids
        assert all(not set(a) & set(b) for a, b in zip(parts, parts[1:]))


def test_an_empty_table_needs_no_repair(spark):
    assert report_of(spark, []) == {}
