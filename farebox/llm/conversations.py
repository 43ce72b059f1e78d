"""Repair of conversations whose turns are missing, empty, repeated, cut short or out of order.

A sound conversation is empty or has an optional system turn and then user
and assistant turns in alternation.  Keeping, re-roling, deleting and inserting
turns each have a whole-number cost, so the cheapest repair is a shortest path
through a lattice of turns and dialogue states.  An auction finds it
(Bertsekas 1991): every node has a price, a path grows along the cheapest arc
and shrinks where the price was too low.  At the end prices differ by exactly
the cost of an arc wherever the arc lies on a shortest path; following such
arcs by the first letter gives the alphabetically first of all cheapest repairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import save_step
from farebox.operators.ranking import blocked_row_number

WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, CUT_SHORT, REROLE = 2, 5, 5, 1

#: Dialogue states: before the first turn, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a kept turn by its first letter, and after a turn that the state calls for.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
CALLED_FOR = [USER, USER, ASSISTANT, USER]
#: What it costs to end in each state, and the insertions that it takes.
TO_END = (0, 2 * INSERT, INSERT, 0)
LAST_EDITS = ("", "UA", "A", "")

#: Turns that one lattice holds, and turns of a conversation that are joined to their edits at once.
LATTICE_TURNS, PART_TURNS = 4, 1024
#: Edits as the lattice writes them (re-roled: u, a; inserted: U, A), and as an audit names them.
WRITTEN, NAMED = "uaUA", "RRII"


class Lattice:
    """Shortest paths through a few turns, written as codes, to what the turns after them cost.

    A code is the first letter of the role (``o`` for others), in upper case if
    the text is cut short, or a digit if the turn has to go.
    """

    def __init__(self, codes: str, after: tuple[int, ...]) -> None:
        self.codes, self.after = codes, after
        self.end = 4 * len(codes) + 4
        self.price = [0] * (self.end + 1)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Audit letter with what is written, cost and next node of every edit at ``node``, by letter."""
        turn, state = divmod(node, 4)
        if turn == len(self.codes):
            return [("", self.after[state], self.end)]
        code, called = self.codes[turn], CALLED_FOR[state]
        role = "ua"[called - USER]
        edits = [("D", DELETE, node + 4), (role.upper(), INSERT, 4 * turn + called)]
        if code.isalpha():
            extra = CUT_SHORT if code.isupper() else 0
            kept = KEPT.get(code.lower(), {}).get(state)
            if kept is not None:
                edits.append(("K", extra, 4 * turn + 4 + kept))
            edits.append((role, REROLE + extra, 4 * turn + 4 + called))
        return edits

    def cost(self, start: int) -> int:
        """The least cost from ``start`` to the end, which becomes the price of ``start``."""
        price, path = self.price, [start]
        while path[-1] != self.end:
            least, nearest = min((cost + price[to], to) for _, cost, to in self.arcs(path[-1]))
            if price[path[-1]] < least:
                price[path[-1]] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(nearest)
        return price[start]

    def edits(self, node: int) -> tuple[str, int]:
        """The first of the cheapest edits from state ``node``, and the state after the last turn."""
        written, left = [], self.cost(node)
        while node < self.end - 4:
            # The price of a node off the shortest paths may still be too low, so it is settled first.
            letter, cost, node = next(arc for arc in self.arcs(node) if arc[1] + self.cost(arc[2]) == left)
            written.append(letter)
            left -= cost
        return "".join(written), node % 4


@lru_cache(100_000)
def _lattice(codes: str, after: tuple[int, ...]) -> Lattice:
    return Lattice(codes, after)


@lru_cache(100_000)
def _edits(codes: str, after: tuple[int, ...], state: int) -> tuple[int, str, int]:
    return _lattice(codes, after).cost(state), *_lattice(codes, after).edits(state)


def cheapest_repair(parts: Sequence[str]) -> tuple[int, list[str]]:
    """Cost and written edits of the cheapest repair, the edits in as many parts as the codes are given in."""
    pieces = [(n, part[i:i + LATTICE_TURNS]) for n, part in enumerate(parts) for i in range(0, len(part), LATTICE_TURNS)]
    after, total, ends = TO_END, 0, [TO_END]
    for _, codes in reversed(pieces[1:]):
        costs = [_lattice(codes, after).cost(state) for state in range(4)]
        total += min(costs)
        after = tuple(cost - min(costs) for cost in costs)  # only differences matter, so lattices recur
        ends.append(after)
    written, state = [[] for _ in parts], START
    for i, ((n, codes), end) in enumerate(zip(pieces, reversed(ends))):
        cost, edits, state = _edits(codes, end, state)
        total += 0 if i else cost
        written[n].append(edits)
    if parts:
        written[-1].append(LAST_EDITS[state])
    return total, ["".join(w) for w in written]


def illegal_neighbours(parts: Sequence[str]) -> int:
    """Adjacent turns whose roles may not follow each other."""
    roles = "".join(parts).lower().translate(str.maketrans("0123", "suao"))
    return max(0, len(roles) - 1) - sum(roles.count(pair) for pair in ("su", "ua", "au"))


class Repair(NamedTuple):
    """``report``: one row for each conversation; ``turns``: the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> Repair:
    """The cheapest repair of every conversation, the alphabetically first one where several are.

    A conversation's rows are taken by turn number, null ones first, then by
    role and text; null roles and texts count as one space.  The first of these
    faults counts for a row: ``blank`` (nothing but white space),
    ``duplicate`` (role and text seen earlier), ``truncated`` (doesn't end in
    ``.``, ``!`` or ``?``).  The report has their numbers by conversation, the
    turn numbers missing between the first and the last (``gaps``), adjacent
    roles that may not follow each other (``illegal``), the ``cost`` of the
    repair and its ``audit``: D(elete), I(nsert), K(eep) or R(erole) for each step.
    Blank and repeated rows are always deleted.

    ``turns`` has ``conversation``, ``position`` (ascending, with gaps),
    ``edit``, ``role`` and ``text``.  Rows without a conversation id are left
    out, other columns are ignored, and an empty table gives empty results.
    Long conversations are numbered, checked and rewritten in parts by many
    tasks; only one letter for each turn comes together in one place.
    """
    text, role = F.coalesce(text_col, F.lit(" ")), F.coalesce(role_col, F.lit(" "))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
        text.alias("text")).withColumn("order", F.coalesce("turn", F.lit(-(1 << 63)).cast("long")))
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    rows = save_step(blocked_row_number(rows, ["conversation"], "order", "place", 10, ["role", "text"])
                     .withColumn("said", said), "turns")

    stripped = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    first = rows.groupBy("conversation", "said").agg(F.min("place").alias("first"))
    fault = (F.when(stripped == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated"))
    letter = F.left("role", F.lit(1))
    letter = F.when(letter.isin("s", "u", "a"), letter).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(letter, "suao", "0123"))
            .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    part = F.floor((F.col("place") - 1) / PART_TURNS)
    judged = (rows.join(first, ["conversation", "said"]).withColumn("fault", fault)
              .select("conversation", "turn", "place", "fault", code.alias("code"), part.alias("part")))
    judged = save_step(judged, "judged-turns")
    faults = judged.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")])

    def in_order(key: str, value: str) -> F.Column:
        return F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda r: r[value])

    codes = (judged.groupBy("conversation", "part").agg(F.array_join(in_order("place", "code"), "").alias("codes"))
             .groupBy("conversation").agg(in_order("part", "codes").alias("codes")))

    @F.arrow_udf("struct<illegal:long,cost:long,edits:array<string>>")
    def repair(parts: pa.Array) -> pa.Array:
        found = [(illegal_neighbours(p), *cheapest_repair(p)) for p in parts.to_pylist()]
        return pa.array([dict(zip(("illegal", "cost", "edits"), f)) for f in found], pa.struct(
            [("illegal", pa.int64()), ("cost", pa.int64()), ("edits", pa.list_(pa.string()))]))

    repaired = save_step(codes.select("conversation", repair("codes").alias("r")).select("conversation", "r.*"), "repairs")
    report = faults.join(repaired, "conversation").select(
        "conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.translate(F.array_join("edits", ""), WRITTEN, NAMED).alias("audit"))

    # A step's place is that of its turn: the number of steps up to it that aren't insertions.
    steps = (repaired.select("conversation", F.posexplode("edits").alias("part", "edits"))
             .select("conversation", "part", "edits", F.posexplode(F.split("edits", "")).alias("step", "written"))
             .where("written not in ('D', '')"))
    passed = F.length(F.translate(F.left("edits", F.col("step") + 1), "UA", ""))
    inserted = F.col("written").isin("U", "A")
    steps = steps.select(
        "conversation", (F.col("part").cast("long") * (1 << 32) + F.col("step")).alias("position"),
        F.translate("written", WRITTEN, NAMED).alias("edit"),
        F.when(F.lower("written") == "u", "user").when(F.lower("written") == "a", "assistant").alias("new_role"),
        F.when(~inserted, F.col("part") * F.lit(PART_TURNS).cast("long") + passed).alias("place"))
    sound = steps.join(rows.select("conversation", "place", "role", "text"), ["conversation", "place"], "left").select(
        "conversation", "position", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return Repair(report, sound)


def line_digests(lines: DataFrame, key_col: str, order_col: str, line_col: str) -> DataFrame:
    """SHA-256 of each key's lines, in order and joined by line feeds: ``key_col`` and ``sha256``.

    The digest of a text needs its parts one after the other, so a key's lines
    pass one task, but as a sorted stream of which only the digest is kept.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for own, line in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if state is None or own != key:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = own, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            if done:
                yield _digests(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if state is not None:
            yield _digests([(key, state.hexdigest())], kind)

    sorted_lines = lines.repartition(key_col).sortWithinPartitions(key_col, order_col).select(key_col, line_col)
    kind = lines.schema[key_col].dataType.simpleString()
    return sorted_lines.mapInArrow(digest, f"`{key_col}` {kind}, sha256 string")


def _digests(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    keys, digests = zip(*done)
    return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests)], ["key", "sha256"])
