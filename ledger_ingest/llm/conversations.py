"""Repair the structure of conversations: an optional system turn, then user and assistant in turn.

Faulty turns are deleted, given another role, or completed by empty turns, at the least
total cost.  The choices form a lattice of (turns read, role last written), searched from
both ends at once: two heaps of partial repairs advance until no cheaper meeting is
possible, all meetings of equal cost are finished, and the first of them in alphabetical
order of its edits is taken.

Long conversations are cut into blocks of turns, which tasks search for every role that a
block may start and end with; the answers of a conversation's blocks then join up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.window import Window

from ledger_ingest.llm.tables import saved
from ledger_ingest.llm.words import WHITE_SPACE

BLOCK_TURNS = 256
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# What has been written so far: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_WRITTEN = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_DUE = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_COMPLETE = (NOTHING, ASSISTANT)
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}

_INK = r"[^ \t-\r]"
_BLOCK = (
    "part long, block long, turns array<struct<role string, text string>>, paths array<struct<first long, last long, cost long, edits string>>, "
    "blank long, duplicate long, truncated long, illegal long, opening string, closing string, low long, high long, numbers long"
)


def _edits(written: int, turn: str) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a turn: name, cost, what is written last afterwards.

    A turn is the first letter of its role, in capitals if its text is cut off, or "x" if it has to go.
    """
    yield DELETE, DELETE_COST, written
    if turn != "x":
        extra, due = TRUNCATED_COST * turn.isupper(), _DUE[written]
        if turn.lower() == due or written == NOTHING and turn.lower() == "s":
            yield KEEP, extra, _WRITTEN[turn.lower()]
        yield REROLE, REROLE_COST + extra, _WRITTEN[due]


@lru_cache(1 << 16)
def cheapest_edits(turns: str, first: int = NOTHING, last: tuple[int, ...] = _COMPLETE) -> tuple[int, str] | None:
    """Least cost, and among equals the first edits by name, that lead from `first` to one of `last`.

    Partial repairs wait in order of cost, then of turns used up: turns kept at no cost
    are therefore settled before those that build on them, from either end.
    """
    ahead, back = {(0, first): (0, "")}, {(len(turns), end): (0, "") for end in last}
    heaps = [[(0, 0, "", first)], [(0, 0, "", end) for end in last]]
    best = min((0 for node in ahead if node in back), default=None)

    def offer(side: int, place: int, written: int, cost: int, edits: str) -> None:
        nonlocal best
        mine, other = (ahead, back) if side == 0 else (back, ahead)
        node = place, written
        if node not in mine or (cost, edits) < mine[node]:
            mine[node] = cost, edits
            heappush(heaps[side], (cost, place if side == 0 else len(turns) - place, edits, written))
            if node in other:
                total = cost + other[node][0]
                best = total if best is None else min(best, total)

    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0] < heaps[0][0])
        cost, used, edits, written = heappop(heaps[side])
        if side == 0:
            if ahead[used, written] == (cost, edits):
                offer(0, used, _WRITTEN[_DUE[written]], cost + INSERT_COST, edits + INSERT)
                for name, price, after in _edits(written, turns[used]) if used < len(turns) else ():
                    offer(0, used + 1, after, cost + price, edits + name)
        elif back[place := len(turns) - used, written] == (cost, edits):
            for before in range(4):
                if _WRITTEN[_DUE[before]] == written:
                    offer(1, place, before, cost + INSERT_COST, INSERT + edits)
                for name, price, after in _edits(before, turns[place - 1]) if place else ():
                    if after == written:
                        offer(1, place - 1, before, cost + price, name + edits)
    crossings = [(ahead[node][0] + back[node][0], ahead[node][1] + back[node][1]) for node in ahead.keys() & back.keys()]
    return min(crossings, default=None)


def apply_edits(turns: list[dict], edits: str, written: int) -> list[tuple[str, str, str]]:
    """The (role, text, edit) of every turn that a repair keeps, changes or adds."""
    repaired, left = [], iter(turns)
    for edit in edits:
        turn = next(left) if edit != INSERT else {"role": None, "text": ""}
        if edit != DELETE:
            letter = turn["role"][0] if edit == KEEP else _DUE[written]
            repaired.append((turn["role"] if edit == KEEP else _ROLES[letter], turn["text"], edit))
            written = _WRITTEN[letter]
    return repaired


def _blocks(turns: DataFrame, most: int) -> DataFrame:
    """Turns in order, cut into blocks of one conversation, with the repairs each block allows."""
    schema = StructType([turns.schema["conv_id"]] + StructType.fromDDL(_BLOCK).fields)

    def summary(rows: list[dict], part: int, block: int, opens: bool, closes: bool) -> dict:
        letters = [row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "o" for row in rows]
        faults = [row["fault"] for row in rows]
        code = "".join("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter for letter, fault in zip(letters, faults, strict=True))
        ends = [(ASSISTANT, _COMPLETE)] if closes else [(end, (end,)) for end in range(4)]
        found = [(first, end, cheapest_edits(code, first, ways)) for first in (range(1) if opens else range(4)) for end, ways in ends]
        numbers = [row["turn"] for row in rows if row["turn"] is not None]
        return {
            "conv_id": rows[0]["conv_id"], "part": part, "block": block, "turns": [{"role": row["role"], "text": row["text"]} for row in rows],
            "paths": [{"first": first, "last": end, "cost": way[0], "edits": way[1]} for first, end, way in found if way],
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in _LEGAL for a, b in pairwise(letters)), "opening": letters[0], "closing": letters[-1],
            "low": min(numbers, default=None), "high": max(numbers, default=None), "numbers": len(set(numbers)),
        }

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, rows, last = TaskContext.get().partitionId(), 0, [], None
        opens = started = False
        for batch in batches:
            ready = []
            for row in batch.to_pylist():
                other = started and row["conv_id"] != last
                if rows and (other or len(rows) == most):
                    ready.append(summary(rows, part, block, opens, other))
                    block, rows, opens = block + 1, [], False
                opens, started, last = opens or other, True, row["conv_id"]
                rows.append(row)
            if ready:
                yield pa.RecordBatch.from_pylist(ready, arrow)
        if rows:
            yield pa.RecordBatch.from_pylist([summary(rows, part, block, opens, False)], arrow)

    arrow = to_arrow_schema(schema)
    return turns.mapInArrow(cut, schema)


def _joined(blocks: list[dict]) -> dict:
    """One repair of a whole conversation from those its blocks allow."""
    ways = {NOTHING: (0, "", None)}
    for block in blocks:
        after: dict[int, tuple] = {}
        for path in block["paths"]:
            if path["first"] in ways:
                cost, edits, before = ways[path["first"]]
                way = cost + path["cost"], edits + path["edits"], (before, block, path)
                if path["last"] not in after or way[:2] < after[path["last"]][:2]:
                    after[path["last"]] = way
        ways = after
    cost, edits, step = min((ways[end] for end in _COMPLETE if end in ways), key=lambda way: way[:2])
    pieces = []
    while step:
        step, block, path = step
        pieces.append({"part": block["part"], "block": block["block"], "first": path["first"], "edits": path["edits"]})
    lows, highs = ([block[name] for block in blocks if block[name] is not None] for name in ("low", "high"))
    shared = sum(a["high"] is not None and a["high"] == b["low"] for a, b in pairwise(blocks))
    return {
        "gaps": max(highs) - min(lows) + 1 - sum(block["numbers"] for block in blocks) + shared if lows else 0,
        **{name: sum(block[name] for block in blocks) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(block["illegal"] for block in blocks) + sum(a["closing"] + b["opening"] not in _LEGAL for a, b in pairwise(blocks)),
        "cost": cost, "audit": edits, "pieces": pieces,
    }


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and cheapest repair, and apply it.

    turns has conv_id, turn (a number), role and text; other columns are ignored.  Turns
    are taken by number, missing numbers first; turns with one number by role and text.
    A null role or text is taken as empty, and an empty role fits nowhere.  A turn's first
    fault counts: blank (no ink), duplicate (same role and text as an earlier turn),
    truncated (does not end in . ! or ?).  The first two have to be deleted.

    Returns two tables.  One has a row per conversation: conv_id, gaps (numbers missing
    between the lowest and the highest), blank, duplicate, truncated, illegal (neighbours
    whose roles may not follow each other), cost and audit, a letter per edit (Keep,
    Rerole, Delete, Insert).  The other has the repaired turns: conv_id, part, block and
    place, which order them, role, text and edit.  Rows without a conv_id are one conversation.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    known = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE.decode())), -1, 1)
    fault = F.when(~F.col("text").rlike(_INK), "blank").when(copy, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    order = ["conv_id", "turn", "role", F.xxhash64("text"), "text"]
    ordered = known.withColumn("fault", fault).repartitionByRange(*order[:4]).sortWithinPartitions(*order)
    blocks = saved(_blocks(ordered, block_turns), "conversation-blocks")

    key = turns.schema["conv_id"]
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType([key] + [StructType().add(name, LongType())[0] for name in numbers])
    schema = schema.add("audit", StringType()).add("pieces", StructType.fromDDL("p array<struct<part long, block long, first long, edits string>>")["p"].dataType)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": row["conv_id"], **_joined(row["blocks"])} for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    small = F.struct("part", "block", *(name for name in blocks.columns if name not in ("conv_id", "part", "block", "turns")))
    repairs = saved(blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(small)).alias("blocks")).mapInArrow(joined, schema), "conversation-repairs")

    repaired = StructType([key] + StructType.fromDDL("part long, block long, place long, role string, text string, edit string").fields)

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lines = apply_edits(row["turns"], row["edits"], row["first"])
                places = [{"place": i, "role": role, "text": text, "edit": edit} for i, (role, text, edit) in enumerate(lines)]
                yield pa.RecordBatch.from_pylist([{name: row[name] for name in ("conv_id", "part", "block")} | place for place in places], to_arrow_schema(repaired))

    pieces = repairs.select(F.inline("pieces"))
    return repairs.drop("pieces"), blocks.select("conv_id", "part", "block", "turns").join(pieces, ["part", "block"]).mapInArrow(applied, repaired)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as `role:text` lines: conv_id, sha256.

    A digest is taken in order, so a conversation is one task's work, but the task holds
    only a batch of its turns at a time.
    """
    schema = StructType([repaired.schema["conv_id"]]).add("sha256", StringType())

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*done, strict=True), (batch["conv_id"].type, pa.string()), strict=True)], schema.names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch["conv_id"].type), pa.array([digest.hexdigest()])], schema.names)

    lines = repaired.select("conv_id", "part", "block", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block", "place")
    return ordered.select("conv_id", "line").mapInArrow(digested, schema)
