"""Repair of conversations whose turns were lost, repeated, cut short or given a wrong role.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Each conversation gets the
cheapest edits that make it so. A depth-first branch-and-bound search finds
them: it takes partial edits from a stack and drops those that can't beat the
best complete ones, or that an earlier visit to the same place already beat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
DELETE, REROLE, INSERT, CUT_SHORT = 2, 1, 5, 5  # CUT_SHORT: what it costs to leave a truncated turn in
# What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
KEEPS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
BLOCK = 16

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED = [*((name, pa.int64()) for name in COUNTS), ("audit", pa.string()),
            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]


class Turn(NamedTuple):
    """What the search needs to know of a turn: its role's first letter, and whether it must go or was cut short."""

    initial: str
    doomed: bool = False
    truncated: bool = False


def _least(turn: Turn) -> int:
    """What a turn costs at least, whatever surrounds it."""
    if turn.doomed or turn.truncated:
        return DELETE
    return 0 if turn.initial in ("s", "u", "a") else REROLE


def cheapest(turns: list[Turn], start: int, end: int) -> tuple[int, str] | None:
    """Cost and audit of the best edits that lead from state ``start`` to state ``end``; None if there are none.

    Of equally cheap edits, those with the least audit win. An audit names the
    edits in order: K keep, R give another role, D delete, I insert.
    """
    if end < min(start, USER):
        return None
    bound = [0]  # of the turns from each place on
    for turn in reversed(turns):
        bound.append(bound[-1] + _least(turn))
    bound.reverse()
    best: tuple[int, str] | None = None
    seen: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, at, state = stack.pop()
        if best and (cost + bound[at], audit) >= best:
            continue
        if (at, state) in seen and seen[at, state] <= (cost, audit):
            continue
        seen[at, state] = cost, audit
        if at == len(turns) and state == end:
            best = cost, audit
            continue
        follows = ASSISTANT if state == USER else USER
        steps = [(cost + INSERT, audit + "I", at, follows)]
        if at < len(turns):
            turn = turns[at]
            steps.append((cost + DELETE, audit + "D", at + 1, state))
            if not turn.doomed:
                left = cost + CUT_SHORT * turn.truncated
                steps.append((left + REROLE, audit + "R", at + 1, follows))
                if (state, turn.initial) in KEEPS:
                    steps.append((left, audit + "K", at + 1, KEEPS[state, turn.initial]))
        steps = [s for s in steps if end >= min(s[3], USER)]
        stack.extend(sorted(steps, key=lambda s: (s[0] + bound[s[2]], s[1]), reverse=True))
    return best


def edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and audit of the best edits of a whole conversation.

    Turns are searched in blocks, from every state that a block can start in to
    every state that it can end in. Equally cheap audits of the same turns
    never begin with one another, so the best audits of blocks make up the best
    audit of all.
    """
    fronts = {NOTHING: (0, "")}
    for first in range(0, len(turns), BLOCK):
        block = turns[first:first + BLOCK]
        ends = range(4) if first + BLOCK < len(turns) else (NOTHING, ASSISTANT)
        after: dict[int, tuple[int, str]] = {}
        for start, (cost, audit) in fronts.items():
            for end in ends:
                found = cheapest(block, start, end)
                if found:
                    after[end] = min(after.get(end, (cost + found[0] + 1, "")), (cost + found[0], audit + found[1]))
        fronts = after
    return min(fronts.values())


def apply_edits(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns, given as role and text, after the edits that ``audit`` names."""
    out, state, at = [], NOTHING, 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else rows[at]
        at += edit != "I"
        if edit == "D":
            continue
        if edit == "K":
            state = KEEPS[state, role[:1]]
        else:
            state = ASSISTANT if state == USER else USER
            role = "assistant" if state == ASSISTANT else "user"
        out.append({"role": role, "text": text})
    return out


def repaired(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults, edits and repaired turns of one conversation, given as turn number, role and text in order."""
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = text.strip(SPACE)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {number for number, _, _ in rows if number is not None}
    initials = [turn.initial for turn in turns]
    cost, audit = edits(turns)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "turns": apply_edits([row[1:] for row in rows], audit)}


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conversation``, its faults, ``cost`` and ``audit`` of the best edits, and ``turns`` after them.

    Turns are ordered by turn number (nulls first), then role, then text. A
    turn's first fault counts: ``blank``, ``duplicate`` (role and text came
    earlier) or ``truncated`` (no closing mark at its end). ``gaps`` are missing
    turn numbers, ``illegal`` are neighbours whose roles don't follow each
    other. Blank and duplicate turns are always deleted. Null roles and texts
    count as empty, rows without a conversation id form one conversation, an
    empty table gives no rows, and other columns are ignored.

    Rows reach Python in order, so a task holds one conversation at a time and
    never a whole partition.
    """
    rows = df.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                     F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["conversation"].dataType.simpleString()
    schema = (f"conversation {kind}, {', '.join(f'{name} long' for name in COUNTS)}, audit string, "
              "turns array<struct<role:string,text:string>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        result = pa.schema([("conversation", first.schema.field(0).type), *REPAIRED])
        ordered = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        done, size = [], 0
        for key, group in groupby(ordered, itemgetter(0)):
            turns = [row[1:] for row in group]
            done.append({"conversation": key, **repaired(turns)})
            size += len(turns)
            if size > 5_000:
                yield pa.RecordBatch.from_pylist(done, result)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist(done, result)

    return (rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
            .mapInArrow(run, schema))


def repair_digests(repairs: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and edits of every id in the one column of ``conversations``, and a digest of its repaired turns.

    An id without a repair has lost all its turns; its counts are zero.
    """
    ids = conversations.toDF("conv_id").distinct()
    found = repairs.select(
        "conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n"), 256).alias("repaired_sha256"))
    return (ids.join(found, ids["conv_id"].eqNullSafe(found["conversation"]), "left").drop("conversation")
            .fillna(0, list(COUNTS)).fillna("", ["audit"]).withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
