"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation may open with a system turn and then alternates between user and assistant,
ending with the assistant.  The cheapest edits that reach this form are found by dynamic programming
over the turns.  What the rest of a conversation costs is worked out from its last turn backwards and
kept at checkpoints only; walking forward, the costs between two checkpoints are worked out again
while the edits are chosen.  With checkpoints about the square root of the length apart, even a
conversation with very many turns takes little memory.

A digest of the repaired text can only be taken in order, so one task reads all turns of a conversation,
as a stream that Spark sorts: first their kinds from the last turn to the first, then the turns themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skein.context import ship_package

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF = 5                 # added for a turn that stays although its text breaks off
BATCH = 1000                # rows that are handed back at a time

# What has been written so far: nothing, a system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
FAULTS = ("", "blank", "duplicate", "truncated")

TURNS = {"place": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}
REPORT = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
          "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}


def kept_as(role: str, state: int) -> int | None:
    """The state after a turn of ``role`` is kept, or None where it can't stand."""
    if role[:1] == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if role[:1] == "ua"[NEXT[state] == ASSISTANT] else None


@lru_cache(1 << 16)
def costs_before(role: str, fault: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state on, from this turn to the end, given those behind the turn."""
    found = [COSTS[DELETE] + cost for cost in after]
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF * (fault == "truncated")
        for state in range(4):
            kept = kept_as(role, state)
            if kept is not None:
                found[state] = min(found[state], extra + COSTS[KEEP] + after[kept])
            found[state] = min(found[state], extra + COSTS[REROLE] + after[NEXT[state]])
    for state in (USER, ASSISTANT, USER, START, SYSTEM):            # turns may be put in before this one
        found[state] = min(found[state], COSTS[INSERT] + found[NEXT[state]])
    return tuple(found)


class Checkpoints:
    """Costs at every ``gap``-th turn from the end; the gap doubles when there are more of them than it is wide."""

    def __init__(self):
        self.gap, self.kept, self.turns, self.last = 1, [END], 0, END

    def add(self, role: str, fault: str) -> None:
        self.last = costs_before(role[:1], fault, self.last)
        self.turns += 1
        if self.turns % self.gap == 0:
            self.kept.append(self.last)
            if len(self.kept) > 2 * self.gap + 8:
                self.kept, self.gap = self.kept[::2], 2 * self.gap

    def blocks(self) -> Iterator[tuple[int, tuple[int, ...]]]:
        """The number of turns up to the next checkpoint and the costs there, from the first turn on."""
        left = self.turns
        while left:
            size = left % self.gap or self.gap
            left -= size
            yield size, self.kept[left // self.gap]


def edits(turns: Iterator[tuple], checkpoints: Checkpoints) -> Iterator[tuple[str, str | None, tuple | None]]:
    """(edit, role, turn) in the order of the cheapest edits, the first in ASCII order among equals.

    ``turns`` are tuples that start with role and fault.  An inserted turn is None, a deleted one has no role.
    """
    state = START
    for size, behind in checkpoints.blocks():
        block = [next(turns) for _ in range(size)]
        costs = [behind]
        for role, fault, *_ in reversed(block):
            costs.append(costs_before(role[:1], fault, costs[-1]))
        for turn in block:
            here = costs.pop()
            after = costs[-1]
            role, fault = turn[:2]
            while True:
                if here[state] == COSTS[DELETE] + after[state]:
                    yield DELETE, None, turn
                    break
                if here[state] == COSTS[INSERT] + here[NEXT[state]]:
                    state = NEXT[state]
                    yield INSERT, ROLES[state], None
                    continue
                kept = kept_as(role, state)
                if kept is not None and here[state] == CUT_OFF * (fault == "truncated") + COSTS[KEEP] + after[kept]:
                    state = kept
                    yield KEEP, role, turn
                else:
                    state = NEXT[state]
                    yield REROLE, ROLES[state], turn
                break
    while state not in (START, ASSISTANT):
        state = NEXT[state]
        yield INSERT, ROLES[state], None


def _streams(turns: DataFrame) -> DataFrame:
    """Every conversation in one partition: the kinds of its turns backwards, then the turns in order."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # equal turns stand next to each other, so the first of them isn't a repeat
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", F.xxhash64("text"), "seen"))
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("seen") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    placed = rows.repartition("conv_id").select("*", seen.alias("seen")).select("*", place.alias("place"), fault.alias("fault"))
    both = placed.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("forward"))
    return both.select("conv_id", "turn", "role", "fault", F.when(F.col("forward"), F.col("text")).alias("text"), "forward",
                       F.when(F.col("forward"), F.col("place")).otherwise(-F.col("place")).alias("place")
                       ).sortWithinPartitions("conv_id", "forward", "place")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Checkpoints, Iterator[tuple]]]:
    """Id, checkpoints and turns (role, fault, turn number, text) of one conversation after the other."""
    names = "conv_id", "forward", "role", "fault", "turn", "text"
    rows = ((i, forward, turn) for b in batches for i, forward, *turn in zip(*(b.column(c).to_pylist() for c in names)))
    row = next(rows, None)

    def turns(count):
        nonlocal row
        for _ in range(count):
            turn, row = row[2], next(rows, None)
            yield turn

    while row:
        conversation, checkpoints = row[0], Checkpoints()
        while not row[1]:
            checkpoints.add(*row[2][:2])
            row = next(rows)
        yield conversation, checkpoints, turns(checkpoints.turns)


def _per_conversation(turns: DataFrame, make, fields: dict[str, pa.DataType]) -> DataFrame:
    """The rows that ``make`` yields for every conversation, after its id."""
    ship_package(turns.sparkSession)
    kinds = {"string": "string", "int64": "long"}
    schema = ", ".join([f"conv_id {turns.schema['conv_id'].dataType.simpleString()}", *(f"{k} {kinds[str(t)]}" for k, t in fields.items())])

    def run(batches):
        first = next(batches, None)
        if first is None:
            return
        types = pa.schema([("conv_id", first.schema.field("conv_id").type), *fields.items()])
        rows = []
        for conversation, checkpoints, given in _conversations(chain([first], batches)):
            for row in make(checkpoints, given):
                rows.append((conversation, *row))
                if len(rows) == BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    return _streams(turns).mapInArrow(run, schema)


def _repaired(checkpoints: Checkpoints, turns: Iterator[tuple]) -> Iterator[tuple]:
    place = 0
    for edit, role, turn in edits(turns, checkpoints):
        if edit != DELETE:
            yield place, role, turn[3] if turn else "", edit
            place += 1


def _reported(checkpoints: Checkpoints, turns: Iterator[tuple]) -> Iterator[tuple]:
    faults, gaps, illegal, number, before = dict.fromkeys(FAULTS, 0), 0, 0, None, None
    audit, digest, between = [], hashlib.sha256(), ""
    for edit, role, turn in edits(turns, checkpoints):
        audit.append(edit)
        if turn:
            faults[turn[1]] += 1
            illegal += before is not None and before + turn[0][:1] not in ("su", "ua", "au")
            before = turn[0][:1]
            if turn[2] is not None:
                gaps += 0 if number is None else max(0, turn[2] - number - 1)
                number = turn[2]
        if edit != DELETE:
            digest.update(f"{between}{role}:{turn[3] if turn else ''}".encode())
            between = "\n"
    yield (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, checkpoints.last[START], "".join(audit), digest.hexdigest())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I).

    Turns are taken in the order of ``turn`` (nulls first; equal ones by role).  Blank turns and those whose
    role and text occurred before in the conversation are deleted; other turns are kept, get the role
    of user or assistant, or are deleted, and turns without text are inserted, whichever is cheapest.  Null
    roles and texts count as empty.  A conversation of which nothing is left has no rows.
    """
    return _per_conversation(turns, _repaired, TURNS)


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation (null ids are one) with its faults, the cheapest edits and a digest of the result.

    ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and ``audit`` (the edits D, I, K
    and R in order), ``repaired_sha256`` (of the lines ``role:text``).  See ``repair_conversations``.
    """
    return _per_conversation(turns, _reported, REPORT)
