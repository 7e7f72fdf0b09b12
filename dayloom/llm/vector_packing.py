"""Packs tokenised documents into as few training sequences as it can, by vector best-fit.

A sequence has room for so many tokens, so many documents and so much attention cost (the sum
of its documents' squared lengths). Documents are placed in order of falling length, each into
the open sequence that has room in every respect and suits it best.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.common import ROWS, releasing
from dayloom.llm.tokens import WordCache, ids_of

LOT_BYTES = 1 << 25  # ids that a task packs together


class Room(NamedTuple):
    """What one sequence can hold. By default only its tokens limit it."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2

    @property
    def longest(self) -> int:
        """Length of the longest piece that fits into an empty sequence."""
        return min(self.tokens, isqrt(self.attention))


def best_fit(lengths: np.ndarray, room: Room, rule: str = "norm", weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> np.ndarray:
    """The sequence of each piece.

    With rule "norm" a piece goes where the weighted norm of the room that is left, as shares
    of a whole sequence, becomes smallest; with "dot" to the largest weighted dot product of
    its needs and the room, which spreads scarce kinds of room. Ties go to the oldest.
    """
    whole, weight = np.array(room, float)[:, None], np.array(weights)[:, None]
    left = np.empty((3, 0), np.int64)  # of the open sequences; `names` holds their numbers
    names = np.empty(0, np.int64)
    out, used, count = np.empty(len(lengths), np.int64), 0, 0
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=room.tokens)
    for i in order:
        need = np.array([[lengths[i]], [1], [lengths[i] ** 2]])
        after = left[:, :used] - need
        fits = np.flatnonzero(after.min(axis=0, initial=0) >= 0)
        if len(fits):
            if rule == "norm":
                at = fits[np.argmin((weight * (after[:, fits] / whole) ** 2).sum(axis=0))]
            else:
                at = fits[np.argmax((weight * (need / whole) * (left[:, fits] / whole)).sum(axis=0))]
        else:
            if used == left.shape[1]:  # forget what is full, then make place
                still = np.flatnonzero((left[0, :used] >= least) & (left[1, :used] > 0))
                grown = np.empty((3, 2 * len(still) + 64), np.int64)
                grown[:, : len(still)] = left[:, still]
                names = np.concatenate((names[still], np.empty(len(still) + 64, np.int64)))
                left, used = grown, len(still)
            at = used
            left[:, at], names[at] = room, count
            used, count = used + 1, count + 1
        left[:, at] -= need[:, 0]
        out[i] = names[at]
    return out


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, room: Room = Room(), rule: str = "norm", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack every document's ids, followed by end_id, into sequences.

    One row for each piece: id_col, piece (from 0), start (ids of the document before it), ids
    (binary, little-endian 32-bit), sequence_id and offset in the sequence. Only documents that
    no empty sequence can hold are cut, into pieces as long as one can hold. A NULL or empty
    text is end_id alone; repeated rows are packed each; other columns play no part.

    Every task packs its own documents, LOT_BYTES of ids at a time, which bounds its memory
    beside the longest text (about ten times its size). Each lot leaves a sequence or two of
    its thousands partly filled.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordCache(tokenizer_path), np.array([end_id], np.int32).tobytes()
        first = TaskContext.get().partitionId() << 32
        lot: list[tuple[int | None, int, int, bytes]] = []
        held = 0

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal first
            lengths = np.array([len(ids) // 4 for _, _, _, ids in lot], np.int64)
            places = best_fit(lengths, room, rule)
            order = np.argsort(places, kind="stable")
            places, before = places[order], np.cumsum(lengths[order]) - lengths[order]
            opens = np.searchsorted(places, places)  # the first piece of each one's sequence
            offsets = before - before[opens]
            for at in range(0, len(lot), ROWS):
                ids, pieces, starts, tokens = zip(*(lot[i] for i in order[at : at + ROWS]), strict=True)
                columns = [
                    pa.array(ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary()),
                    pa.array(places[at : at + ROWS] + first), pa.array(offsets[at : at + ROWS]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "ids", "sequence_id", "offset"])
            first += len(lot)
            lot.clear()

        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = ids_of(words.encode(text.as_py()) + end)
                for piece, start in enumerate(range(0, len(ids), room.longest)):
                    lot.append((key, piece, start, ids[start : start + room.longest].tobytes()))
                    held += len(lot[-1][3])
                    if held >= LOT_BYTES:
                        yield from emit()
                        held = 0
        yield from emit()

    schema = "id long, piece int, start long, ids binary, sequence_id long, offset long"
    return rows.mapInArrow(releasing(pack), schema).withColumnRenamed("id", id_col)
