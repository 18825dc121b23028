"""Repair of conversations with missing, repeated, blank, truncated or misattributed turns.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation. The repair takes the cheapest edits that
lead there: keep a turn (0), give it the role that fits (3), delete it (4) or
insert an empty turn (3). Blank and repeated turns must go; a truncated turn
that stays costs 3 more. Of equally cheap repairs, the one counts whose edits,
written as the letters K, R, D and I, come first in the alphabet.

The edits are found by divide and conquer: costs run forward from the start
and backward from the end, one for each of four states, and meet in the
middle; the best state to cross there splits the conversation in two. So a
conversation needs one byte for each turn, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.common import stored

NEVER = 1 << 30
#: States of a sound conversation so far: empty, system turn, user turn, assistant turn. It may end in the first and the last.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The turn that may be inserted, or made of any other, in each state.
FOLLOWS = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A turn as one byte: what its role starts with, plus 4 if it is truncated or 8 if it must go.
INITIALS, TRUNCATED, UNFIT = "sua", 4, 8


@cache
def moves(state: int, turn: int) -> dict[int, tuple[int, str]]:
    """For each state after ``turn``: the cost and the letters of the best edits that lead there from ``state``."""
    best: dict[int, tuple[int, str]] = {}
    for inserted in range(3):
        spent, letters = 3 * inserted, "I" * inserted
        steps = [(state, 4, "D")]
        if turn < UNFIT:
            extra = 3 if turn & TRUNCATED else 0
            steps.append((FOLLOWS[state], 3 + extra, "R"))
            kept = turn & 3
            if kept == FOLLOWS[state] or (kept == SYSTEM and state == EMPTY):
                steps.append((kept, extra, "K"))
        for after, cost, letter in steps:
            best[after] = min(best.get(after, (NEVER, "")), (spent + cost, letters + letter))
        state = FOLLOWS[state]
    return best


@cache
def forward(costs: tuple, turn: int) -> tuple:
    """Costs and ranks of the four states after one more turn.

    The rank orders the edits behind equal costs. Edits up to a turn end with a
    letter for that turn, so none of them begins another one, and ranks follow
    from those before and the letters added. Costs are relative to the lowest.
    """
    best = {}
    for state, (cost, rank) in enumerate(costs):
        if cost < NEVER:
            for after, (more, letters) in moves(state, turn).items():
                best[after] = min(best.get(after, (NEVER, 0, "")), (cost + more, rank, letters))
    order = sorted(best, key=lambda s: best[s][1:])
    least = min(b[0] for b in best.values())
    return tuple((best[s][0] - least, order.index(s)) if s in best else (NEVER, 0) for s in STATES)


@cache
def backward(costs: tuple, turn: int) -> tuple:
    """What it costs to go on from each state in front of ``turn``, given the costs behind it."""
    best = [min((more + costs[after] for after, (more, _) in moves(s, turn).items()), default=NEVER) for s in STATES]
    return tuple(min(b - min(best), NEVER) for b in best)


def crossing(ahead: tuple, behind: tuple) -> int:
    """The state of the cheapest way through; of several, the one whose edits so far come first."""
    return min(STATES, key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))


def edits(turns: bytes) -> Iterator[tuple[int, str, int]]:
    """The best repair: each turn's place, the letters of its edits, and the state before them. Inserts at the end come last."""
    ahead = _only(EMPTY, (0, 0), (NEVER, 0))
    for turn in turns:
        ahead = forward(ahead, turn)
    last = crossing(ahead, (0, 6, 3, 0))
    open_parts = [(0, len(turns), EMPTY, last)]
    while open_parts:
        start, end, first, final = open_parts.pop()
        if end - start == 1:
            yield start, moves(first, turns[start])[final][1], first
        elif end > start:
            middle = (start + end) // 2
            ahead, behind = _only(first, (0, 0), (NEVER, 0)), _only(final, 0, NEVER)
            for turn in memoryview(turns)[start:middle]:
                ahead = forward(ahead, turn)
            for turn in memoryview(turns)[middle:end][::-1]:
                behind = backward(behind, turn)
            state = crossing(ahead, behind)
            open_parts += [(middle, end, state, final), (start, middle, first, state)]
    if last in (SYSTEM, USER):
        yield len(turns), "II" if last == SYSTEM else "I", last


def _only(state: int, there, elsewhere) -> tuple:
    return tuple(there if s == state else elsewhere for s in STATES)


def checked_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its place in the conversation, from 0, and its first fault: blank, duplicate, truncated or null.

    Reads conv_id, turn, role and text. Turns follow by number, null first, equal
    ones by role and text. Null roles and texts count as empty; rows without a
    conv_id belong to no conversation and are left out. A turn is a duplicate if
    role and text were seen before, and truncated unless it ends with ``.``, ``!`` or ``?``.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    text = F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     "))
    return (turns.where("conv_id is not null")
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .withColumn("repeated", F.row_number().over(alike) > 1)
            .withColumn("place", F.row_number().over(in_order) - 1)
            .withColumn("fault", F.when(text == "", "blank").when(F.col("repeated"), "duplicate")
                        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
            .drop("repeated"))


def repaired_turns(checked: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in the order of place and step, with the turns that they leave.

    Takes rows of ``checked_turns``, stored if they are costly. Returns their columns, with role as repaired, and
    edit (K, R, D or I) and step, which numbers a place's edits. Inserted turns have an empty text. Without the rows of
    edit D, these are the repaired conversations.
    """
    initial = F.when(F.col("role") != "", F.instr(F.lit(INITIALS), F.substring("role", 1, 1))).otherwise(0)
    code = initial + F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNotNull(), UNFIT).otherwise(0)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, turns in _conversations(batches):
            rows = []
            for place, letters, state in edits(turns):
                for step, letter in enumerate(letters):
                    state = FOLLOWS[state] if letter in "IR" else state
                    rows.append((conversation, place, step, letter, ROLES[state] if letter in "IR" else None))
                if len(rows) > 5000:
                    yield _batch(rows, schema)
                    rows = []
            if rows:
                yield _batch(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int32()), ("step", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())])
    codes = checked.select("conv_id", "place", code.alias("code")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    found = codes.mapInArrow(each, "conv_id long, place int, step int, edit string, new_role string")
    found = found.withColumn("source", F.when(F.col("edit") != "I", F.col("place")))
    turns = checked.withColumnRenamed("place", "source")
    return found.join(turns, ["conv_id", "source"], "left").select(
        "conv_id", "place", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "fault", F.col("role").alias("old_role"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Each conversation with its turns' codes, from rows in order."""
    current, codes = None, bytearray()
    for batch in batches:
        for conversation, code in zip(batch["conv_id"].to_pylist(), batch["code"].to_pylist()):
            if conversation != current:
                if codes:
                    yield current, bytes(codes)
                current, codes = conversation, bytearray()
            codes.append(code)
    if codes:
        yield current, bytes(codes)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Report:
    """What one conversation's edits add up to; fed with its rows in order, it keeps none of them."""

    def __init__(self):
        self.counts = dict.fromkeys(COUNTS, 0)
        self.audit, self.digest = [], hashlib.sha256()
        self.turn = self.initial = None
        self.empty = True

    def add(self, edit: str, turn: int | None, role: str, text: str, fault: str | None, old_role: str | None) -> None:
        self.audit.append(edit)
        self.counts["cost"] += COSTS[edit] + 3 * (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            if self.initial is not None:
                self.counts["illegal"] += self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
            if turn is not None:
                self.counts["gaps"] += max(turn - self.turn - 1, 0) if self.turn is not None else 0
                self.turn = turn
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self, conversation: int | None) -> tuple:
        return conversation, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def repair_reports(edited: DataFrame) -> DataFrame:
    """Per conversation in ``repaired_turns``: faults found, the repair's cost, its edits and a digest of what it leaves.

    Returns conv_id, gaps (numbers missing between turns), blank, duplicate, truncated, illegal (neighbours whose roles
    don't follow each other), cost, audit (the edits' letters) and repaired_sha256 (of ``role:text``, one a line). The digest needs
    a conversation's turns in order, so one task reads them, one after the other.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report = None, None
        for batch in batches:
            done = []
            for conversation, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation != current:
                    done += [report.row(current)] if report else []
                    current, report = conversation, _Report()
                report.add(*row)
            if done:
                yield _batch(done, schema)
        if report:
            yield _batch([report.row(current)], schema)

    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    rows = edited.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return rows.select("conv_id", "edit", "turn", "role", "text", "fault", "old_role").mapInArrow(
        each, f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``repair_reports`` of all ``conversations`` (column conv_id); those without turns need no repair."""
    reports = repair_reports(repaired_turns(stored(checked_turns(turns))))
    nothing = _Report().row(None)
    empty = dict(zip(reports.columns[1:], nothing[1:]))
    return conversations.select("conv_id").distinct().join(reports, "conv_id", "left").fillna(empty)
