"""Packs tokenised documents into fixed training windows by the sum-of-squares rule.

Each document goes to the fill level that keeps the sum of squared counts of partly filled
windows smallest, which keeps all levels about equally common, so that a later document of
any length finds a window it completes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.common import releasing
from dayloom.llm.tokens import WordCache, ids_of

MOST_OPEN = 4096  # partly filled windows that a task holds before it joins them

Piece = tuple[int, int, np.ndarray]  # row, start in the document, ids


class WindowPacker:
    """Places documents one by one; closed windows can be taken at any time."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)  # partly filled windows at each level
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.n_open = 0
        self.closed: list[list[Piece]] = []

    def level_for(self, length: int) -> int:
        """The fill level (0: a new window) with the least sum of squares after placing length ids."""
        levels = self.count[: self.size - length + 1]
        after = self.count[length:].copy()
        change = 2 * (after - levels) + 2
        change[-1] = 1 - 2 * levels[-1]  # a window that becomes full is no longer counted
        change[levels == 0] = np.iinfo(np.int64).max
        change[0] = 2 * after[0] + 1
        return int(np.argmin(change))

    def _put(self, level: int, piece: Piece) -> None:
        window = []
        if level:
            window = self.open[level].pop()
            self.count[level] -= 1
            self.n_open -= 1
        window.append(piece)
        self._keep(window, level + len(piece[2]))

    def _keep(self, window: list[Piece], level: int) -> None:
        if level == self.size:
            self.closed.append(window)
        elif level:
            self.open[level].append(window)
            self.count[level] += 1
            self.n_open += 1

    def add(self, row: int, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for at in range(0, whole, self.size):
            self.closed.append([(row, at, ids[at : at + self.size])])
        if whole < len(ids):
            rest = ids[whole:]
            self._put(self.level_for(len(rest)), (row, whole, rest))
        if self.n_open > MOST_OPEN:
            self.join_open()

    def join_open(self) -> None:
        """Fill the fullest windows with cut pieces of the emptiest; one at most stays open."""
        windows = [(level, w) for level in range(self.size, 0, -1) for w in self.open[level]]
        self.open = [[] for _ in range(self.size + 1)]
        self.count[:] = 0
        self.n_open = 0
        first, last = 0, len(windows) - 1
        while first < last:
            level, window = windows[first]
            while level < self.size and first < last:
                given, source = windows[last]
                row, start, ids = source.pop()
                room = self.size - level
                if len(ids) > room:
                    source.append((row, start, ids[:-room]))
                    start, ids = start + len(ids) - room, ids[-room:]
                window.append((row, start, ids))
                level += len(ids)
                windows[last] = (given - len(ids), source)
                if not source:
                    last -= 1
            windows[first] = (level, window)
            if level == self.size:
                self.closed.append(window)
                first += 1
        if first == last:
            self._keep(windows[first][1], windows[first][0])

    def take_closed(self) -> list[list[Piece]]:
        out, self.closed = self.closed, []
        return out

    def finish(self) -> list[list[Piece]]:
        self.join_open()
        return self.take_closed() + [w for level in self.open for w in level]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's ids, followed by end_id, into windows of at most `size` ids.

    One row for each piece: id_col, start (ids of the document before it), ids (binary,
    little-endian 32-bit), doc_tokens, sequence_id and offset in the sequence. Every id lies
    in exactly one piece. A NULL or empty text is end_id alone; repeated rows are packed
    each. Every task packs its own documents and leaves one window at most partly filled.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = WordCache(tokenizer_path), WindowPacker(size)
        end, sequence = np.array([end_id], np.int32).tobytes(), TaskContext.get().partitionId() << 32
        keys: dict[int, tuple[int | None, int]] = {}
        count = 0

        def emit(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out: dict[str, list] = {k: [] for k in ("id", "start", "ids", "doc_tokens", "sequence_id", "offset")}
            for window in windows:
                offset = 0
                for row, start, ids in window:
                    key, total = keys[row]
                    for name, value in zip(out, (key, start, ids.tobytes(), total, sequence, offset), strict=True):
                        out[name].append(value)
                    offset += len(ids)
                sequence += 1
            kinds = {"ids": pa.binary()}
            return pa.RecordBatch.from_pydict({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()})

        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = ids_of(words.encode(text.as_py()) + end)
                keys[count] = (key, len(ids))
                packer.add(count, ids)
                count += 1
                if len(packer.closed) >= 1000:
                    yield emit(packer.take_closed())
                    held = {row for level in packer.open for w in level for row, _, _ in w}
                    keys = {row: keys[row] for row in held}
        yield emit(packer.finish())

    schema = "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(releasing(pack), schema).withColumnRenamed("id", id_col)
