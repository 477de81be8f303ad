"""Conversation repair against every possible edit of small made-up conversations."""

import hashlib
from itertools import product
import random
import re

import pytest

from offerlens.llm import repair

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn int, role string, text string, cost string"


def every_edit(turns):
    """The least (cost, audit), by trying all edits with up to two new turns at each place."""
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    for new in product(inserts, repeat=len(turns) + 1):
        for edits in product("DKua", repeat=len(turns)):
            roles, audit, cost = new[0], "I" * len(new[0]), 5 * len(new[0])
            for turn, edit, after in zip(turns, edits, new[1:]):
                if turn.doomed and edit != "D":
                    break
                roles += {"D": "", "K": turn.initial}.get(edit, edit) + after
                audit += {"D": "D", "K": "K"}.get(edit, "R") + "I" * len(after)
                cost += {"D": 2, "K": 0}.get(edit, 1) + 5 * len(after) + 5 * (turn.truncated and edit != "D")
            else:
                if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


@pytest.mark.parametrize("block", [1, 2, 16])
def test_search_finds_the_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(3)
    for size in [1, 2, 3] * 12:
        turns = [repair.Turn(rng.choice("uuaasx"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(size)]
        assert repair.edits(turns) == every_edit(turns), turns


def test_conversations_are_repaired(spark):
    # Made-up turns with one fault of each kind.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "So?"), (1, 5, "user", "Right."),
            (2, None, None, None), (2, None, "user", "\t \n"), (3, 7, "user", "Why"), (None, 1, "system", "Be kind."),
            *((4, k, "user" if k % 2 == 0 else "assistant", f"{k}.") for k in range(300))]
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(3)
    got = {r.conversation: r for r in repair.repair(df).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 0, 1, 0, 2)
    assert (first.cost, first.audit) == (3, "KKDKR")
    assert [tuple(t) for t in first.turns] == [("user", "Hi."), ("assistant", "Yes."), ("user", "So?"), ("assistant", "Right.")]
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit, got[2].turns) == (0, 2, 4, "DD", [])
    assert (got[3].truncated, got[3].audit) == (1, "D")
    assert got[None].audit == "D"
    assert (got[4].cost, got[4].audit) == (0, "K" * 300)
    assert repair.repair(df.limit(0)).count() == 0


def test_digests_cover_lost_conversations(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes.", "x"), (None, 1, "user", "No.", "x")], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    got = {r.conv_id: r for r in repair.repair_digests(repair.repair(df), ids).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert set(got) == {1, 2, None}
    assert got[1].repaired_sha256 == digest("user:Hi.\nassistant:Yes.")
    assert tuple(got[2]) == (2, 0, 0, 0, 0, 0, 0, "", digest(""))
    assert got[None].cost == 2
