"""Repairs the structure of conversations with the cheapest edits.

After repair a conversation is empty, or an optional system turn and then user and assistant
turns in pairs. Each turn is a symbol: its role's initial and its fault. Read from the last turn
back, the least costs to finish from each point of that pattern form a short vector; less its
smallest entry, it takes few values. So the change that any BLOCK symbols make to any vector is
worked out once, by the method of the Four Russians, and a conversation is a few lookups. The
edits are then traced from the first turn on, through blocks that are opened up from their end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.common import map_batches, number_rows

BLOCK = 4  # symbols looked up at once
CHUNK = 4096  # symbols joined at first, so that no task sorts a long conversation's turns

# Costs of edits: keep a turn, give it another role, delete it, insert an empty one.
RENAME, DELETE, INSERT = 1, 2, 5
CUT_OFF = 5  # of a turn that stays although it breaks off

# Points of the pattern: at the start, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the role that edits can put there
AFTER = {"u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}

# A turn's symbol is its place in FAULTS, times 4, and its role's in INITIALS. One more stands for no turn.
INITIALS = "suao"  # o: any other
FAULTS = ("none", "blank", "duplicate", "truncated")
NOTHING = 16


def _kept(symbol: int, point: int) -> int | None:
    """The point after keeping the turn at this one; None if the pattern has no such turn here."""
    role = INITIALS[symbol % 4]
    if role == "s":
        return SYSTEM if point == START else None
    return AFTER[role] if role == NEXT[point] else None


def _inserted(costs: list[int]) -> tuple[int, ...]:
    """The costs when turns may be inserted first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[AFTER[NEXT[p]]]) for p, c in enumerate(costs)]
    return tuple(costs)


FINAL = _inserted([0, 99, 99, 0])  # costs after the last turn


def _choices(symbol: int, point: int, after: tuple[int, ...]) -> dict[str, tuple[int, int]]:
    """The edits of a turn at a point: by initial, their cost to the end and the next point."""
    out = {"D": (DELETE + after[point], point)}
    fault = FAULTS[symbol // 4]
    if fault in ("none", "truncated"):
        stays = CUT_OFF if fault == "truncated" else 0
        if (kept := _kept(symbol, point)) is not None:
            out["K"] = (stays + after[kept], kept)
        renamed = AFTER[NEXT[point]]
        out["R"] = (stays + RENAME + after[renamed], renamed)
    return out


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a turn, from those after it."""
    if symbol == NOTHING:
        return after
    return _inserted([min(cost for cost, _ in _choices(symbol, p, after).values()) for p in range(4)])


class Tables:
    """Every vector that turns can lead to, and what each block of symbols makes of it."""

    def __init__(self) -> None:
        self.vectors, known, steps = [FINAL], {FINAL: 0}, []
        for vector in self.vectors:  # grows on the way
            row = []
            for symbol in range(NOTHING + 1):
                costs = _before(symbol, vector)
                low = min(costs)
                lowered = tuple(c - low for c in costs)
                if lowered not in known:
                    known[lowered] = len(self.vectors)
                    self.vectors.append(lowered)
                row.append((known[lowered], low))
            steps.append(row)
        step = np.array(steps)  # vector, symbol -> vector before it, cost
        self.step = step
        ids, costs = np.arange(len(steps))[:, None], np.zeros((len(steps), 1), np.int64)
        for _ in range(BLOCK):  # symbols are put in front
            costs = (costs[:, None, :] + step[ids][..., 1].transpose(0, 2, 1)).reshape(len(steps), -1)
            ids = step[ids][..., 0].transpose(0, 2, 1).reshape(len(steps), -1)
        self.ids, self.costs = ids.tolist(), costs.tolist()
        self.trace = cache(self._trace)

    def _trace(self, block: int, after: int, point: int) -> tuple[str, int]:
        """The first in order of the cheapest edits from a point through a block, and the point behind it."""
        symbols, vectors = [], [after]
        for k in range(BLOCK):
            symbols.append(block // (NOTHING + 1) ** (BLOCK - 1 - k) % (NOTHING + 1))
        for symbol in reversed(symbols):
            vectors.append(int(self.step[vectors[-1], symbol, 0]))
        edits = ""
        for symbol, behind in zip(symbols, reversed(vectors[:-1]), strict=True):
            while symbol != NOTHING:
                costs = _before(symbol, self.vectors[behind])
                choices = _choices(symbol, point, self.vectors[behind])
                inserted = AFTER[NEXT[point]]
                choices["I"] = (INSERT + costs[inserted], inserted)
                edit = min(e for e, (cost, _) in choices.items() if cost == costs[point])
                edits, point = edits + edit, choices[edit][1]
                if edit != "I":
                    break
        return edits, point

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """The least cost and the edits' initials; of the cheapest edits, the first in order."""
        padded = np.frombuffer(symbols + bytes([NOTHING]) * (-len(symbols) % BLOCK), np.uint8).reshape(-1, BLOCK)
        blocks = (padded @ (NOTHING + 1) ** np.arange(BLOCK - 1, -1, -1)).tolist()
        vector, cost, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            cost += self.costs[vector][block]
            vector = self.ids[vector][block]
        cost += self.vectors[vector][START]
        point, edits = START, []
        for block, after in zip(blocks, reversed(behind), strict=True):
            some, point = self.trace(block, after, point)
            edits.append(some)
        while FINAL[point]:
            edits.append("I")
            point = AFTER[NEXT[point]]
        return cost, "".join(edits)


def edited_roles(edits: str, symbols: bytes) -> list[tuple[int | None, str | None]]:
    """The turns of the repaired conversation: the old one's place, if any, and the new role, if it changes."""
    point, at, out = START, 0, []
    for edit in edits:
        if edit in "IR":
            out.append((at if edit == "R" else None, ROLES[NEXT[point]]))
            point = AFTER[NEXT[point]]
        elif edit == "K":
            out.append((at, None))
            point = _kept(symbols[at], point)
        at += edit != "I"
    return out


def _fault(first: Column) -> Column:
    """The turn's first fault, as its place in FAULTS."""
    text = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    blank = F.coalesce(text == "", F.lit(True))
    return F.when(blank, 1).when(~first, 2).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)


def turn_symbols(turns: DataFrame) -> DataFrame:
    """Numbered turns (conversation, turn, role, text, n) with their symbols."""
    firsts = turns.groupBy("conversation", "role", F.md5("text")).agg(F.min("n").alias("n")).select("n", F.lit(True).alias("first"))
    role = F.lit(3)
    for k, initial in enumerate(INITIALS[:3]):
        role = F.when(F.col("role").startswith(initial), k).otherwise(role)
    fault = _fault(F.coalesce("first", F.lit(False)))
    return turns.join(firsts, "n", "left").select("conversation", "turn", "n", (4 * fault + role).alias("symbol"))


REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
EDITS = "array<struct<n: long, role: string>>"


def repair(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and what mends it, and the repaired turns.

    The first table has a row for each conversation: id_col, gaps (missing turn numbers), the
    numbers of turns by first fault (blank, duplicate, truncated), illegal (neighbours that no
    sound conversation has), cost and audit: the initials of the edits Keep, Rename, Delete and
    Insert. The second has id_col, place, role and text of every turn after repair.

    Turns are taken by number, those without one first; equal numbers by role and text. A NULL
    text is blank, a NULL role is none of the known ones, rows without an id form a
    conversation. An empty table gives two empty ones; other columns play no part. Texts of
    any length stay in their rows: only a byte for each turn is gathered by conversation, as
    the audit itself has to be.
    """
    names = {id_col: "conversation", turn_col: "turn", role_col: "role", text_col: "text"}
    turns = rows.select(*(F.col(c).alias(n) for c, n in names.items()))
    turns = number_rows(turns, "conversation", "turn", "role", "text").checkpoint()
    symbols = turn_symbols(turns).checkpoint()
    in_order = F.array_sort(F.collect_list(F.struct("n", "symbol")))
    chunks = symbols.groupBy("conversation", F.floor(F.col("n") / CHUNK).alias("chunk")).agg(F.min("n").alias("n"), in_order.alias("turns"))
    as_text = F.array_join(F.transform("turns", lambda t: F.char(t["symbol"] + 65)), "")
    chunks = chunks.select("conversation", "n", as_text.alias("symbols"))
    joined = chunks.groupBy("conversation").agg(F.min("n").alias("start"), F.array_sort(F.collect_list(F.struct("n", "symbols"))).alias("chunks"))
    joined = joined.select("conversation", "start", F.array_join("chunks.symbols", "").alias("symbols"))

    def start() -> Callable[[pa.RecordBatch], dict]:
        tables = Tables()
        roles = bytes(ord(INITIALS[s % 4]) for s in range(NOTHING)).ljust(256)
        faults = bytes(s // 4 for s in range(NOTHING)).ljust(256)

        def step(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {k: [] for k in ("blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits")}
            for first, text in zip(batch.column("start").to_pylist(), batch.column("symbols").to_pylist(), strict=True):
                own = bytes(b - 65 for b in text.encode())
                initials, found = own.translate(roles), own.translate(faults)
                for k, fault in enumerate(FAULTS[1:], 1):
                    out[fault].append(found.count(k))
                out["illegal"].append(len(own) - 1 - sum(map(initials.count, (b"su", b"ua", b"au"))))
                cost, audit = tables.repair(own)
                out["cost"].append(cost)
                out["audit"].append(audit)
                out["edits"].append([{"n": None if at is None else first + at, "role": role} for at, role in edited_roles(audit, own)])
            kinds = {"audit": pa.string(), "edits": pa.list_(pa.struct({"n": pa.int64(), "role": pa.string()}))}
            return {"conversation": batch.column("conversation")} | {k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()}

        return step

    id_type = turns.schema["conversation"].dataType.simpleString()
    found = map_batches(joined, start, f"conversation {id_type}, {REPORT}, edits {EDITS}").checkpoint()
    numbers = symbols.where("turn IS NOT NULL").groupBy("conversation", "turn").agg(F.lit(1).alias("one"))
    gaps = numbers.groupBy("conversation").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps")).withColumnRenamed("conversation", "of")
    report = found.join(gaps, F.col("conversation").eqNullSafe(F.col("of")), "left").select(
        F.col("conversation").alias(id_col), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *(F.col(c.split()[0]) for c in REPORT.split(", "))
    )
    edits = found.select("conversation", F.posexplode("edits").alias("place", "edit")).select("conversation", "place", "edit.n", F.col("edit.role").alias("new"))
    stay = edits.where("n IS NOT NULL").join(turns.select("n", "role", "text"), "n").select("conversation", "place", F.coalesce("new", "role").alias("role"), "text")
    added = edits.where("n IS NULL").select("conversation", "place", F.col("new").alias("role"), F.lit("").alias("text"))
    return report, stay.union(added).withColumnRenamed("conversation", id_col)
