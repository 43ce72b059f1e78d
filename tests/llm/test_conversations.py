"""Repair of conversations against an exhaustive search over all edits, on made-up turns."""

import hashlib
import heapq
import random

import pytest

from farebox.llm import conversations
from farebox.llm.conversations import cheapest_repair, line_digests, repair_conversations

FULL = {"u": "user", "a": "assistant"}


def best_repair(codes: str) -> tuple[int, str]:
    """Cheapest edits of coded turns, the alphabetically first of equally cheap ones, by plain search."""
    wants = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, turn, last = heapq.heappop(heap)
        if turn == len(codes) and last in ("", "a"):
            return cost, audit
        if (turn, last) in seen:
            continue
        seen.add((turn, last))
        heapq.heappush(heap, (cost + 5, audit + "I", turn, wants[last]))
        if turn < len(codes):
            code = codes[turn]
            heapq.heappush(heap, (cost + 2, audit + "D", turn + 1, last))
            if code.isalpha():
                cut = 5 if code.isupper() else 0
                heapq.heappush(heap, (cost + cut + 1, audit + "R", turn + 1, wants[last]))
                if code.lower() == wants[last] or (code.lower() == "s" and not last):
                    heapq.heappush(heap, (cost + cut, audit + "K", turn + 1, code.lower()))


@pytest.mark.parametrize("lattice_turns", [3, 32])
def test_auction_finds_the_first_of_the_cheapest_repairs(monkeypatch, lattice_turns):
    monkeypatch.setattr(conversations, "LATTICE_TURNS", lattice_turns)
    rng = random.Random(lattice_turns)
    for _ in range(600):
        codes = "".join(rng.choice("suaoSUAO0123uauaua") for _ in range(rng.randint(0, 14)))
        cut = rng.randint(0, len(codes))
        cost, edits = cheapest_repair([codes[:cut], codes[cut:]])
        assert (cost, "".join(edits).translate(str.maketrans("uaUA", "RRII"))) == best_repair(codes), codes


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", " \t"),
        (2, None, "user", "A question?"), (2, None, "user", "An answer."),
        (3, 7, None, None), (4, 1, "system", "Be kind."), (None, 1, "user", "Nobody's."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv long, turn long, role string, text string, place string")
    report, turns = repair_conversations(table, "conv", "turn", "role", "text")
    assert sorted(map(tuple, report.collect())) == [
        (1, 2, 1, 1, 0, 1, 4, "KKDD"), (2, 0, 0, 0, 0, 1, 1, "KR"), (3, 0, 1, 0, 0, 0, 2, "D"), (4, 0, 0, 0, 0, 0, 2, "D")]
    found = [(r["conversation"], r["edit"], r["role"], r["text"]) for r in turns.orderBy("conversation", "position").collect()]
    assert found == [(1, "K", "user", "Hello."), (1, "K", "assistant", "Hi!"), (2, "K", "user", "A question?"),
                     (2, "R", "assistant", "An answer.")]
    empty = repair_conversations(table.limit(0), "conv", "turn", "role", "text")
    assert empty.report.count() == empty.turns.count() == 0


def test_a_long_conversation_is_repaired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 10)
    rng = random.Random(5)
    roles = [rng.choice(["user", "assistant", "user", "assistant", "system", "guest"]) for _ in range(3000)]
    rows = [(9, i, role, f"Sentence {i}" + rng.choice([".", ".", ".", ""])) for i, role in enumerate(roles)]
    report, turns = repair_conversations(spark.createDataFrame(rows, "conv long, turn long, role string, text string"),
                                         "conv", "turn", "role", "text")
    codes = "".join((r[2][0] if r[2] != "guest" else "o").upper() if r[3][-1] != "." else r[2][0].replace("g", "o") for r in rows)
    row = report.first()
    assert (row["cost"], row["audit"]) == best_repair(codes)
    # Replaying the audit over the rows gives the repaired turns.
    want, left = [], iter(rows)
    for edit in row["audit"]:
        called = "assistant" if want and want[-1][0] == "user" else "user"
        turn = next(left) if edit != "I" else None
        if edit != "D":
            want.append((turn[2], turn[3]) if edit == "K" else (called, turn[3] if turn else ""))
    assert [(r["role"], r["text"]) for r in turns.orderBy("position").collect()] == want


def test_digests_of_lines_in_order(spark):
    rows = [(i % 3, i, f"line {i}") for i in range(50)]
    found = line_digests(spark.createDataFrame(rows, "k long, n long, line string").repartition(4), "k", "n", "line").collect()
    assert {r["k"]: r["sha256"] for r in found} == {
        k: hashlib.sha256("\n".join(x for key, _, x in rows if key == k).encode()).hexdigest() for k in range(3)}
