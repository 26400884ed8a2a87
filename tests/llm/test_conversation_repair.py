"""Repairs against a search over all edits of short conversations."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from lumenlake.llm import conversation_repair
from lumenlake.llm.conversation_repair import plan_repairs, repair_report, repaired_messages


def _faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        stripped = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def _repair(rows, faults):
    """Cheapest edits by a search in order of cost, then of the audit; returns (cost, audit, lines)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        speaker = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + conversation_repair.INSERT, audit + "I", i, speaker[0], lines + (speaker + ":",)))
        if i < len(rows):
            (role, text), fault = rows[i], faults[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] and role[0] in follow[last]:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[0], lines + (f"{role}:{text}",)))
                heapq.heappush(queue, (cost + 1 + extra, audit + "R", i + 1, speaker[0], lines + (f"{speaker}:{text}",)))


def _expected(rows):
    faults = _faults(rows)
    cost, audit, lines = _repair(rows, faults)
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(rows, rows[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _conversations(rng):
    """Invented chats with every kind of fault."""
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "So.\n", "Ünïcode"]
    for size in [1, 2, 3, 4, 5, 6, 7, 8] * 25 + [60, 200]:
        roles = rng.choice([("user", "assistant"), ("system", "user", "assistant"), ("user",), ("tool", "", "user", "assistant", "system")])
        yield [(rng.choice(roles), rng.choice(texts) + str(rng.randrange(9)) * rng.randrange(2) + rng.choice(["", ".", "."])) for _ in range(size)]


@pytest.mark.parametrize("bits, insert", [(13, 5), (1, 5), (1, 1)])
def test_repairs_equal_those_of_a_full_search(spark, monkeypatch, bits, insert):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", bits)  # with one bit, pieces of two messages must fit together
    monkeypatch.setattr(conversation_repair, "INSERT", insert)  # at the usual cost, deleting is always cheaper
    talks = list(_conversations(random.Random(12)))
    rows = [(i, turn, role, text, "clash") for i, talk in enumerate(talks) for turn, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string")
    got = {r.conv_id: tuple(r)[2:] for r in repair_report(messages).collect()}
    for i, talk in enumerate(talks):
        assert got[i] == _expected(talk), talk


def test_nulls_gaps_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, "assistant", "Hello."), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."), (2, None, "user", "x" * 100_000), (3, 1, "user", "")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_report(messages).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].cost, got[1].audit) == (3, 1, 1, 4, "DKDK")
    assert (got[None].audit, got[None].cost, got[2].gaps, got[2].audit) == ("KK", 0, 0, "D")
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    repaired = repaired_messages(messages, plan_repairs(messages)[1]).where("conv_id is null or conv_id = 1").collect()
    assert sorted((r.conv_id or 0, r.position, r.edit, r.role, r.text) for r in repaired) == [(0, 0, "K", "user", "Who?"), (0, 1, "K", "assistant", "Me."), (1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Hello.")]


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
