"""Repair of chat conversations whose turns are blank, repeated, cut off or out
of order.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  The repair keeps turns, gives them the other
role, deletes them or inserts empty ones at the least total cost.

The costs of one turn are a 4 x 4 matrix over what may precede it (nothing, a
system, user or assistant turn), combined by minimum and sum.  Equal turns in a
row collapse into one run, whose matrix comes from cached binary powers; so do
the choices inside it.  A conversation is planned in one task, from about 30
bytes for each turn; its texts never meet there, they are joined to the turns
that stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import materialize

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; a turn that ends in mid-sentence costs CUT_OFF if kept
WHITE_SPACE = " \t\n\x0b\x0c\r"
NO_ID = -(1 << 63)  # stands for a missing conv_id
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# A turn's kind: its role's number, plus 4 if it is cut off; FAULTY turns (blank or repeated) have to go.
FAULTY = 8
NEVER = 1 << 60
Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]


def _after(state: int) -> int:
    """The role that an inserted or re-labelled turn takes."""
    return ASSISTANT if state == USER else USER


def _edits(kind: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, next state, cost; in order of letters."""
    out = [("D", state, DELETE)]
    if kind < FAULTY:
        role, extra = kind % 4, CUT_OFF * (kind >= 4)
        if role == (SYSTEM if role == SYSTEM and state == NOTHING else _after(state)):
            out.append(("K", role, extra))
        out.append(("R", _after(state), REROLE + extra))
    return out


def _ahead(matrix: Matrix, costs: Costs) -> Costs:
    """Least costs from before the turns of ``matrix`` on, given those after them."""
    return tuple(min(min(a + b for a, b in zip(row, costs)), NEVER) for row in matrix)


@lru_cache(None)
def _power(kind: int, k: int) -> Matrix:
    """Least costs between the states before and after 2^k turns of one kind."""
    if k:
        half = _power(kind, k - 1)
        columns = [_ahead(half, column) for column in zip(*half)]
        return tuple(zip(*columns))
    rows = []
    for state in range(4):
        row, spent = [NEVER] * 4, 0
        for _ in range(3):  # more than two inserted turns only repeat a state
            for _, to, cost in _edits(kind, state):
                row[to] = min(row[to], spent + cost)
            state, spent = _after(state), spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


# Costs of ending: a conversation may not end after a system or user turn.
END = (0, 2 * INSERT, INSERT, 0)


@lru_cache(1 << 16)
def _choices(kind: int, k: int, state: int, costs: Costs) -> tuple[str, int]:
    """Letters of the cheapest edits of 2^k turns, the least of equal ones, and
    the state after them; ``costs`` are those after the turns, less their minimum."""
    if k:
        middle = _ahead(_power(kind, k - 1), costs)
        first, state = _choices(kind, k - 1, state, _level(middle))
        second, state = _choices(kind, k - 1, state, costs)
        return first + second, state
    letters, ahead = "", _ahead(_power(kind, 0), costs)
    while True:
        options = _edits(kind, state)
        options.insert(1, ("I", _after(state), INSERT))
        for letter, to, cost in options:
            if cost + (ahead if letter == "I" else costs)[to] == ahead[state]:
                break
        letters, state = letters + letter, to
        if letter != "I":
            return letters, state


def _level(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(min(c - least, NEVER) for c in costs)


@lru_cache(1 << 14)
def plan_repair(kinds: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of turns of the given kinds: keep
    (K), re-label (R), delete (D), insert (I).  Of equally cheap ones it is the
    first in alphabetical order."""
    turns = np.frombuffer(kinds, np.uint8)
    edges = np.flatnonzero(np.diff(turns, prepend=255, append=255))
    steps = [(int(turns[a]), k) for a, b in zip(edges[:-1], edges[1:])
             for k in range(int(b - a).bit_length()) if int(b - a) >> k & 1]
    after = [END]
    for kind, k in reversed(steps):
        after.append(_ahead(_power(kind, k), after[-1]))
    cost, state, letters = after.pop()[NOTHING], NOTHING, []
    for kind, k in steps:
        part, state = _choices(kind, k, state, _level(after.pop()))
        letters.append(part)
    return cost, "".join(letters) + "I" * (END[state] // INSERT)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with the number of their role, their first fault apart from
    repetition (0 none, 1 cut off, 2 blank) and a key of conversation, role and text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"),
                        F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    initial, end = F.substring("role", 1, 1), F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    return rows.select(
        "*", F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
        .otherwise(NOTHING).alias("role_number"),
        F.when(end == "", 2).when(end.isin(".", "!", "?"), 0).otherwise(1).alias("fault"),
        F.unhex(F.md5(F.concat_ws("\0", "conv_id", "role", "text"))).alias("key"))


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches so that no conversation is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column(0).to_numpy()
        if not len(ids):
            continue
        cut = int(np.searchsorted(ids, ids[-1]))
        if held and (cut or held[-1].column(0)[-1].as_py() != ids[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _plan(turns: pa.Table) -> pa.RecordBatch:
    """Faults, cost, edits and remaining turns of whole conversations."""
    ids, role, fault = (turns[name].to_numpy() for name in ("conv_id", "role_number", "fault"))
    opens = np.append(True, ids[1:] != ids[:-1])
    starts = np.flatnonzero(opens)
    bounds, total = np.append(starts, len(ids)), lambda flags: np.add.reduceat(flags.astype(np.int64), starts)
    # Keys get numbers in the order of their first turns.
    keys = turns["key"].combine_chunks()
    number = keys.dictionary_encode().indices.to_numpy()
    repeated = number <= np.append(-1, np.maximum.accumulate(number)[:-1])
    blank, repeated = fault == 2, repeated & (fault < 2)
    cut_off = (fault == 1) & ~repeated
    kinds = np.where(blank | repeated, FAULTY, role + 4 * cut_off).astype(np.uint8)
    follows = np.append(NOTHING, role[:-1])
    sound = np.isin(follows * 4 + role, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    there = turns["turn"].is_valid().to_numpy()
    turn = turns["turn"].fill_null(0).to_numpy()
    fresh = there & (opens | ~np.append(False, there[:-1]) | (turn != np.append(0, turn[:-1])))
    lowest = np.minimum.reduceat(np.where(there, turn, NEVER), starts)
    highest = np.maximum.reduceat(np.where(there, turn, -NEVER), starts)
    gaps = np.where(total(there) > 0, highest - lowest + 1 - total(fresh), 0)

    plans = [plan_repair(kinds[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
    letters = np.frombuffer("".join(letters for _, letters in plans).encode(), np.uint8)
    ends = np.append(0, np.cumsum([len(letters) for _, letters in plans]))
    stays, kept = letters != ord("D"), letters == ord("K")
    source = np.cumsum(letters != ord("I")) - 1
    cuts = np.append(0, np.cumsum(stays))[ends]
    source, kept, inserted = source[stays], kept[stays], (letters == ord("I"))[stays]
    # Users and assistants take turns, after a system turn if one was kept.
    place = np.arange(len(source)) - np.repeat(cuts[:-1], np.diff(cuts))
    filled = np.flatnonzero(np.diff(cuts))
    leads = np.zeros(len(plans), dtype=np.int64)
    first = cuts[:-1][filled]
    leads[filled] = kept[first] & (role[source[first]] == SYSTEM)
    names = np.where((place - np.repeat(leads, np.diff(cuts))) % 2, "assistant", "user")
    remaining = pa.StructArray.from_arrays(
        [keys.take(pa.array(source, mask=inserted)), pa.array(names.astype(object), pa.string(), mask=kept)],
        ["key", "role"])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[starts]), *(pa.array(values, pa.int64()) for values in (
            gaps, total(blank), total(repeated), total(cut_off), total(~sound & ~opens), [cost for cost, _ in plans])),
         pa.array([letters for _, letters in plans], pa.string()),
         pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), remaining)],
        ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "remaining"])


def plan_conversations(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation of ``turns`` (conv_id,
    turn, role, text; other columns are not read).

    Turns are taken in order of ``turn``, nulls first, and those that share a
    number in the order of a hash of role and text.  A turn is ``blank`` without
    any sign but white space, else ``duplicate`` if its role and text came
    before, else ``truncated`` if it doesn't end with ``.``, ``!`` or ``?``; null
    texts are blank and null roles fit nowhere.  ``gaps`` counts the numbers
    that are missing between the lowest and the highest turn, ``illegal`` the
    neighbours whose roles don't follow each other.  ``audit`` has a letter for
    each edit (see ``plan_repair``), and ``remaining`` the repaired turns: the key of
    the original, null for an inserted turn, and the new role, null for a kept
    one.  Turns without a conv_id count as one conversation; its id is ``NO_ID``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_plan, _whole_conversations(batches))

    return (_marked(turns).select("conv_id", "turn", "role_number", "fault", "key").repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "key").mapInArrow(
        run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
             "audit string, remaining array<struct<key: binary, role: string>>"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of every turn after the repair."""
    originals = _marked(turns).groupBy("key").agg(F.first(F.struct("role", "text")).alias("original"))
    # Inserted turns have no original; a key of their own spreads them over the tasks.
    own = F.unhex(F.md5(F.concat_ws(" ", "conv_id", "place")))
    placed = plans.select("conv_id", F.posexplode("remaining").alias("place", "turn")).select(
        "conv_id", "place", F.coalesce("turn.key", own).alias("key"), "turn.role")
    return placed.join(originals, "key", "left").select(
        "conv_id", "place", F.coalesce("role", "original.role").alias("role"),
        F.coalesce("original.text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines of each conversation, as they stream by."""
    own, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(*(column.to_pylist() for column in batch.columns)):
            if digest is None or conversation != own:
                done += [(own, digest.hexdigest())] if digest else []
                own, digest = conversation, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _rows(done)
    yield _rows([(own, digest.hexdigest())] if digest else [])


def _rows(digests: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in digests], pa.int64()),
                                       pa.array([d for _, d in digests], pa.string())],
                                      ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation (see ``plan_conversations``)
    and a SHA-256 digest of its repaired turns, one ``role:text`` line each."""
    plans = materialize(plan_conversations(turns))
    lines = repaired_turns(turns, plans).select(
        "conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
               .mapInArrow(_digests, "conv_id long, repaired_sha256 string"))
    return plans.drop("remaining").join(digests, "conv_id", "left").select(
        F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal",
        "cost", "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
