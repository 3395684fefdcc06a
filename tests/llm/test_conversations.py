"""Repair of conversations against an exhaustive search and on odd rows.

All turns here are made up for the tests.
"""

from __future__ import annotations

import heapq
import random
import re

import pytest

from dropsight.llm import conversations as conv

SOUND = re.compile(r"(s?(ua)+)?\Z")
BEGUN = re.compile(r"s?(ua)*u?\Z")
COLUMNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(symbols: str) -> tuple[int, str]:
    """Least cost and, among its edits, the smallest letters, by trying all in order of cost."""
    waiting = [(0, "", 0, "")]
    best, audits = None, []
    while waiting:
        cost, audit, at, roles = heapq.heappop(waiting)
        if best is not None and cost > best:
            break
        if not BEGUN.match(roles):
            continue
        if at == len(symbols) and SOUND.match(roles):
            best = cost
            audits.append(audit)
        if at < len(symbols):
            symbol = symbols[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, roles))
            if symbol != conv.MUST_GO:
                stays = cost + 5 * symbol.isupper()
                heapq.heappush(waiting, (stays, audit + "K", at + 1, roles + symbol.lower()))
                for role in "ua":
                    heapq.heappush(waiting, (stays + 1, audit + "R", at + 1, roles + role))
        if cost + 5 <= 2 * len(symbols):
            for role in "ua":
                heapq.heappush(waiting, (cost + 5, audit + "I", at, roles + role))
    return best, min(audits)


def test_edits_are_cheapest_with_least_letters():
    rng = random.Random(4)
    for _ in range(400):
        symbols = "".join(rng.choice(conv.SYMBOLS) for _ in range(rng.randint(1, 6)))
        edits, _ = conv.edits_of(symbols)
        audit = "".join(text[::2] for text in edits)
        assert (conv.edit_cost(symbols, edits), audit) == cheapest(symbols), symbols


def _result(spark, rows):
    turns = spark.createDataFrame([(*r, "clash") for r in rows], COLUMNS)
    lines, report = conv.repair_conversations(turns)
    digests = {r["conv_id"]: r["audit"] for r in conv.repair_digests(lines).collect()}
    return ({r["conv_id"]: (digests[r["conv_id"]], r.asDict()) for r in report.collect()},
            lines.orderBy("conv_id", "row", "step").collect())


@pytest.fixture
def short_pieces(monkeypatch):
    monkeypatch.setattr(conv, "PIECE", 5)


def test_a_long_conversation_is_repaired_across_its_pieces(spark, short_pieces):
    rng = random.Random(9)
    rows = [(7, turn, rng.choice(["user", "assistant", "system", "tool"]),
             f"Line {turn}" + rng.choice([".", "", "?"])) for turn in range(60)]
    found, _ = _result(spark, rows)
    symbols = "".join((r[2][0] if r[2][0] in "sua" else "o") if r[3][-1] in ".?" else
                      (r[2][0] if r[2][0] in "sua" else "o").upper() for r in rows)
    edits, _ = conv.edits_of(symbols)
    audit, report = found[7]
    assert audit == "".join(text[::2] for text in edits)
    assert report["cost"] == conv.edit_cost(symbols, edits)
    roles = [r[2][0] for r in rows]
    assert report["illegal"] == sum(a + b not in ("su", "ua", "au")
                                    for a, b in zip(roles, roles[1:], strict=False))


def test_odd_turns(spark):
    found, lines = _result(spark, [
        (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes."),
        (2, None, None, None), (2, None, "user", ""),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "No one " * 20_000 + "."),
        (3, 5, "assistant", "Alone.")])
    assert found[1][0] == "KDK"
    assert {k: found[1][1][k] for k in ("gaps", "duplicate", "cost", "illegal")} == {
        "gaps": 2, "duplicate": 1, "cost": 2, "illegal": 1}
    assert found[2][0] == "DD" and found[2][1]["blank"] == 2 and found[2][1]["gaps"] == 0
    assert found[None][0] == "KK" and found[None][1]["cost"] == 0
    assert found[3][0] == "D"
    kept = [(r["conv_id"], r["role"], r["text"][:4]) for r in lines if r["edit"] == "K"]
    assert kept == [(None, "user", "Who?"), (None, "assistant", "No o"),
                    (1, "user", "Hi."), (1, "assistant", "Yes.")]


def test_no_conversations(spark):
    assert _result(spark, []) == ({}, [])
