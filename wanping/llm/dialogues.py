"""Repair of conversations to an optional system turn and user-assistant pairs, at the least cost.

A conversation is a lattice: a node says how many rows are used up and which
role came last; an arc keeps, re-roles or deletes the next row or inserts a
turn, at a whole-number cost. Shortest paths come from an auction: a path grows
along the cheapest arc while its last node's price allows it, and otherwise
raises this price and steps back. When it reaches the goal, the prices along it
are true distances, and the arcs that match the price differences exactly lie
on cheapest repairs. Following these arcs in the order of their letters gives
the least of all cheapest repairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wanping.session import ship_package

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
START, SYSTEM, USER, ASSISTANT = range(4)  # what came last
FOLLOWED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def arcs(rows: list[tuple[str, str | None]], node: tuple[int, int]) -> list[tuple[str, int, tuple[int, int] | None]]:
    """Letter, cost and end of each edit possible at a node, by letter; None is the goal, reached without a letter."""
    used, last = node
    then = FOLLOWED[last]
    out: list[tuple[str, int, tuple[int, int] | None]] = []
    if used == len(rows):
        if last in (START, ASSISTANT):
            out.append(("", 0, None))
        return [*out, (INSERT, COSTS[INSERT], (used, then))]
    initial, fault = rows[used]
    out += [(DELETE, COSTS[DELETE], (used + 1, last)), (INSERT, COSTS[INSERT], (used, then))]
    if fault in (BLANK, DUPLICATE):
        return out
    extra = int(fault == TRUNCATED)
    if initial == "s" and last == START:
        out.append((KEEP, extra, (used + 1, SYSTEM)))
    elif initial == NAMES[then][0]:
        out.append((KEEP, extra, (used + 1, then)))
    return [*out, (REROLE, COSTS[REROLE] + extra, (used + 1, then))]


def cheapest_repair(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of rows given as role initial and fault; of several, the ASCII-least.

    The auction is run from the last rows backwards, so a path soon meets a node whose distance is known already. The
    prices before a row start from the least price after it, which no arc undercuts. So the work grows with the rows.
    """
    prices = [[0] * 4 for _ in range(len(rows) + 1)]
    settled = [bytearray(4) for _ in prices]

    def price(node: tuple[int, int] | None) -> int:
        return prices[node[0]][node[1]] if node else 0

    def settle(node: tuple[int, int]) -> None:
        path: list[tuple[int, int] | None] = [node]
        while path[-1] and not settled[path[-1][0]][path[-1][1]]:
            used, last = path[-1]
            cost, after = min(((c + price(to), to) for _, c, to in arcs(rows, path[-1])), key=lambda x: x[0])
            if prices[used][last] < cost:
                prices[used][last] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(after)
        for used, last in path[:-1]:
            settled[used][last] = True

    for used in range(len(rows), -1, -1):
        if used < len(rows):
            prices[used] = [min(prices[used + 1])] * 4
        for last in FOLLOWED:
            settle((used, last))
    node: tuple[int, int] | None = (0, START)
    letters = []
    while node:
        letter, node = next((x, to) for x, cost, to in arcs(rows, node) if price(node) == cost + price(to))
        letters.append(letter)
    return prices[0][START], "".join(letters)


def repaired_turns(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that stands after the edits `audit` to `rows`."""
    last = START
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        last = SYSTEM if letter == KEEP and last == START and role[:1] == "s" else FOLLOWED[last]
        yield letter, role if letter == KEEP else NAMES[last], text


def fault_of(text: Column, seen: Column) -> Column:
    """The first fault of a turn: no visible character, role and text seen earlier, or no mark at its end."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(seen, DUPLICATE)
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))


def _in_order(conversations: DataFrame) -> DataFrame:
    """Every row twice, a conversation's together: first all without text, then all with it."""
    text = F.coalesce("text", F.lit(" "))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                text.alias("text")).repartition("conv_id")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    rows = rows.withColumn("place", place).withColumn("fault", fault_of(F.col("text"), seen))
    twice = F.explode(F.array(F.struct(F.lit(False).alias("full"), F.lit(None).cast("string").alias("text")),
                              F.struct(F.lit(True).alias("full"), F.col("text").alias("text")))).alias("copy")
    return rows.select("conv_id", "turn", "role", "place", "fault", twice).select(
        "conv_id", "copy.full", "turn", "role", "copy.text", "fault", "place").sortWithinPartitions("conv_id", "full", "place")


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict, Iterator[tuple[str, str, str]]]]:
    """Each conversation's id, findings and repaired turns; of all its rows, only initials and faults are held at once."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    for conv_id, own in groupby(rows, key=lambda r: r[0]):
        parts = groupby(own, key=lambda r: r[1])
        kept: list[tuple[str, str | None]] = []
        turns, low, high, illegal = 0, 0, None, 0
        for _, _, turn, role, _, fault, _ in next(parts)[1]:
            if turn is not None and turn != high:
                low, high, turns = low if turns else turn, turn, turns + 1
            illegal += bool(kept) and kept[-1][0] + role[:1] not in ("su", "ua", "au")
            kept.append((role[:1], fault))
        cost, audit = cheapest_repair(kept)
        found = {"gaps": high - low + 1 - turns if turns else 0}
        found |= {kind: sum(f == kind for _, f in kept) for kind in (BLANK, DUPLICATE, TRUNCATED)}
        found |= {"illegal": illegal, "cost": cost, "audit": audit}
        yield conv_id, found, repaired_turns(audit, ((r[3], r[4]) for r in next(parts)[1]))


def _batches(rows: Iterator[dict], size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(some)


def report_repairs(conversations: DataFrame) -> DataFrame:
    """For each conversation its faults, the cheapest repair's cost and edits, and a digest of the repaired turns.

    Rows are read by turn, those without one first, and rows of one turn by role and text. gaps counts missing turn
    numbers, illegal the neighbours other than system-user, user-assistant and assistant-user. A null role or text
    reads as one space: such a role can't be kept and such a text is blank. Rows without conv_id form one conversation.
    Blank and duplicate rows are always deleted. An empty table gives no rows.
    """
    ship_package(conversations.sparkSession)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for conv_id, found, turns in _each(batches):
                digest = sha256()
                for i, (_, role, text) in enumerate(turns):
                    digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
                yield {"conv_id": conv_id} | found | {"repaired_sha256": digest.hexdigest()}
        return _batches(rows())

    return _in_order(conversations).mapInArrow(report, _typed(
        conversations, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                       "repaired_sha256 string"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired conversations, turns numbered anew from 0, with the edit (K, R or I) that gave each turn.

    Odd rows are treated as in `report_repairs`; a conversation that loses all its rows has none here.
    """
    ship_package(conversations.sparkSession)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches({"conv_id": conv_id, "turn": i, "role": role, "text": text, "edit": letter}
                        for conv_id, _, turns in _each(batches) for i, (letter, role, text) in enumerate(turns))

    return _in_order(conversations).mapInArrow(repair, _typed(conversations, "turn long, role string, text string, edit string"))


def _typed(conversations: DataFrame, columns: str) -> str:
    return f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, {columns}"
