"""Removes passages of 50 bytes or more that an earlier document holds too.

Sorting all suffixes of a corpus would cost far more than its repeats are worth. Every 50-byte
string has a label, the smallest hash of the short strings inside it; equal strings have
equal labels. Only stretches whose label stands in two documents can repeat. These are dealt
by label, so that equal strings meet, into shards of bounded size. Each shard gets a suffix
array by Larsson-Sadakane refinement, common prefixes by Kasai's rule, and the smallest
document of each string; the few shards that hold the same label are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dayloom.llm.common import release_memory, releasing, rolling_hash, row_slices, text_bytes

LENGTH = 50  # bytes of a string that counts as repeated
INNER = 16  # bytes of the short strings inside it
MOST_STARTS = 62  # strings that begin in one stretch; their verdicts fit in the bits of an integer
SHARD_BYTES = 1 << 20
SLICE_BYTES = 1 << 20  # text that is hashed at once
GROUPS = 32  # groups of labels that a task judges one after another; small ones sort faster
FINEST = 1 << 16  # groups of labels at most, where a task has more text

DEALT_LABELS = pa.schema({"part": pa.int32()} | dict.fromkeys(("labels", "places", "rows"), pa.binary()))
SHARED_LABELS = pa.schema({"block": pa.int64(), "marks": pa.binary()})
DEALT_PIECES = pa.schema({"part": pa.int32(), "block": pa.int64()} | dict.fromkeys(("text", "sizes", "groups", "ids", "places", "starts"), pa.binary()))
VERDICTS = pa.schema({"block": pa.int64()} | dict.fromkeys(("places", "starts", "bits"), pa.binary()))


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with one label: start, number of strings, label and row."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    label = rolling_hash(data, INNER)
    label ^= label >> np.uint64(29)
    label *= np.uint64(0xBF58476D1CE4E5B9)
    span, width = 1, LENGTH - INNER + 1
    while 2 * span <= width:
        label = np.minimum(label[:-span], label[span:])
        span *= 2
    if span < width:
        label = np.minimum(label[: span - width], label[width - span :])
    at = np.arange(len(label))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(label)]
    whole = at + LENGTH <= offsets[row + 1]
    new = np.ones(len(label), bool)
    new[1:] = (label[1:] != label[:-1]) | (row[1:] != row[:-1])
    begins = np.flatnonzero(new)
    place = at - np.repeat(begins, np.diff(np.append(begins, len(label))))
    starts = np.flatnonzero((place % MOST_STARTS == 0) & whole)
    before = np.append(0, np.cumsum(whole))
    ends = np.append(np.flatnonzero(place % MOST_STARTS == 0), len(label))
    ends = ends[np.searchsorted(ends, starts, "right")]
    return starts, before[ends] - before[starts], label[starts] >> np.uint64(16), row[starts]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All suffixes of a byte array in order, by Larsson-Sadakane refinement.

    Suffixes are ranked by their first bytes; groups of equal rank are then sorted by the rank
    of what follows, which doubles the bytes compared, until every suffix is alone.
    """
    n = len(text)
    one = np.concatenate((text.astype(np.uint64) + np.uint64(1), np.zeros(6, np.uint64)))  # nine bits a byte: the end sorts before a zero byte
    two = one[:-1] << np.uint64(9) | one[1:]
    three = two[:-1] << np.uint64(9) | one[2:]
    key = (two[:-2] << np.uint64(18) | two[2:])[:n] << np.uint64(27) | three[4:]
    order = np.argsort(key)
    sorted_key = key[order]
    new = np.append(True, sorted_key[1:] != sorted_key[:-1])
    at = np.arange(n)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, at, 0))
    places = np.flatnonzero(~(new & np.append(new[1:], True)))  # places in the order that are still shared
    done = 7
    while len(places):
        open_ = order[places]
        group, follow = rank[open_], rank[np.minimum(open_ + done, n)]
        by = np.argsort(group * (n + 1) + follow)
        open_, group, follow = open_[by], group[by], follow[by]
        order[places] = open_
        new = np.append(True, (group[1:] != group[:-1]) | (follow[1:] != follow[:-1]))
        rank[open_] = places[np.maximum.accumulate(np.where(new, at[: len(new)], 0))]
        places = places[~(new & np.append(new[1:], True))]
        done *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in the order, by Kasai's rule.

    If the characters before two neighbours are equal, their common prefix is one shorter
    than that of the suffixes one place earlier; only the other neighbours are compared.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    at = np.arange(n)
    compare = (at == 0) | (before <= 0) | (text[at - 1] != text[np.maximum(before, 1) - 1])
    i = np.flatnonzero(compare & (before >= 0))
    j, length = before[i], np.zeros(len(i), np.int64)
    ahead = np.concatenate((text, np.zeros(7, np.uint8)))
    ahead = np.lib.stride_tricks.sliding_window_view(ahead, 8).copy().view(np.uint64).ravel()
    for words, step in ((ahead, 8), (text, 1)):
        open_ = np.arange(len(i))
        while len(open_):
            a, b = i[open_] + length[open_], j[open_] + length[open_]
            inside = np.maximum(a, b) + step <= n
            open_ = open_[inside][words[a[inside]] == words[b[inside]]]
            length[open_] += step
    known = np.zeros(n, np.int64)
    known[i] = length
    last = np.maximum.accumulate(np.where(compare, at, 0))
    return np.where(before >= 0, known[last] - (at - last), 0)[order]


def first_documents(pieces: list[bytes], documents: np.ndarray) -> np.ndarray:
    """For each piece the bits of its 50-byte strings that a smaller document holds in any piece.

    Pieces are different byte strings, each with its smallest document.
    """
    shards: list[tuple[np.ndarray, ...]] = []
    sizes = np.array([len(p) for p in pieces])
    shard_of = np.cumsum(sizes) // SHARD_BYTES
    several = len(pieces) and shard_of[-1] > shard_of[0]
    for shard in np.unique(shard_of):
        own = np.flatnonzero(shard_of == shard)
        text = np.frombuffer(b"".join(pieces[i] for i in own), np.uint8)
        piece = np.repeat(own, sizes[own])
        start = np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
        place = np.arange(len(text)) - start
        begins = place + LENGTH <= sizes[piece]
        order = suffix_array(text)
        group = np.cumsum(common_prefixes(text, order) < LENGTH) - 1
        order, group = order[begins[order]], group[begins[order]]
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.minimum.reduceat(documents[piece[order]], heads)
        strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[order[heads]].copy().view(f"S{LENGTH}").ravel() if several else None
        shards.append((strings, least, np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order)))), piece[order], place[order]))
    bits = np.zeros(len(pieces), np.uint64)
    for k, (strings, least, group, piece, place) in enumerate(shards):
        best = least.copy()
        for other, (theirs, smallest, *_) in enumerate(shards):
            if other != k:  # merge by binary search
                found = np.minimum(np.searchsorted(theirs, strings), len(theirs) - 1)
                same = theirs[found] == strings
                best[same] = np.minimum(best[same], smallest[found[same]])
        repeated = best[group] < documents[piece]
        np.bitwise_or.at(bits, piece[repeated], np.uint64(1) << place[repeated].astype(np.uint64))
    return bits


def bits_by_group(pieces: list[bytes], documents: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """As first_documents, where pieces of different groups have no string in common.

    Groups are judged in as many parts as there are shards of text, so that the work grows with
    the text and not with the number of pairs of shards.
    """
    parts = groups % (1 + sum(map(len, pieces)) // SHARD_BYTES * 2)
    bits = np.zeros(len(pieces), np.uint64)
    for part in np.unique(parts):
        own = np.flatnonzero(parts == part)
        bits[own] = first_documents([pieces[i] for i in own], documents[own])
    return bits


def _pack(values: np.ndarray, width: int) -> bytes:
    """The low `width` bytes of integers, all first bytes before all second ones, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1)[:, :width].T.tobytes()


def _unpack(cell: pa.BinaryScalar, width: int, dtype: type) -> np.ndarray:
    planes = np.frombuffer(cell.as_py(), np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    out[:, :width] = planes.T
    return out.view(dtype).ravel()


def _lists(keys: np.ndarray, *columns: tuple[np.ndarray, int]) -> Iterator[tuple]:
    """For every key, the key and its values of each column, packed in so many bytes."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    columns = [(values[order], width) for values, width in columns]
    limits = np.append(np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)).tolist()
    for i, j in zip(limits[:-1], limits[1:], strict=True):
        yield int(keys[i]), *(_pack(values[i:j], width) for values, width in columns)


def _mark(label: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Six bytes that stand for a label in a row. A chance match only costs time."""
    return label ^ row.view(np.uint64) & np.uint64((1 << 48) - 1)


def _shared_labels(rows: DataFrame, parts: int, blocks: int) -> DataFrame:
    """Labels that stand in two documents, packed for each block of documents: block, marks."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1 << 16) for b in batches for i in range(0, len(b), 1 << 16)):
            data, offsets = text_bytes(batch.column("text"))
            found = []
            for a, b in row_slices(offsets, SLICE_BYTES):
                _, _, label, row = stretches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                found.append((label, (row + a).astype(np.uint16)))
            if found:
                label, row = map(np.concatenate, zip(*found, strict=True))
                lists = list(_lists((label % np.uint64(parts)).astype(np.int64), (label, 6), (row, 2)))
                rows_here = _pack(batch.column("row").to_numpy(), 8)
                yield pa.RecordBatch.from_pylist([{"part": p, "labels": x, "places": y, "rows": rows_here} for p, x, y in lists], DEALT_LABELS)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [
            (_unpack(x, 6, np.uint64), _unpack(r, 8, np.int64)[_unpack(p, 2, np.uint16)])
            for b in batches
            for x, p, r in zip(b.column("labels"), b.column("places"), b.column("rows"), strict=True)
        ]
        if found:
            label, row = map(np.concatenate, zip(*found, strict=True))
            del found
            order = np.argsort(label)
            label, row = label[order], row[order]
            heads = np.flatnonzero(np.append(True, label[1:] != label[:-1]))
            shared = np.repeat(np.minimum.reduceat(row, heads) != np.maximum.reduceat(row, heads), np.diff(np.append(heads, len(label))))
            label, row = label[shared], row[shared]
            lists = _lists(row % blocks, (_mark(label, row), 6))
            yield pa.RecordBatch.from_pylist([{"block": b, "marks": x} for b, x in lists], SHARED_LABELS)

    dealt = rows.select("row", "text").mapInArrow(releasing(deal), "part int, labels binary, places binary, rows binary")
    return dealt.repartitionById(parts, "part").mapInArrow(releasing(meet), "block long, marks binary")


def _document_places(docs: pa.Table) -> np.ndarray:
    """The number of each row's document in its block; repeated rows share one."""
    pairs = np.stack([docs.column(c).fill_null(0).to_numpy() for c in ("row", "id")], 1)
    return np.unique(pairs, axis=0, return_inverse=True)[1].ravel().astype(np.int32)


def _verdicts(rows: DataFrame, labels: DataFrame, parts: int, blocks: int) -> DataFrame:
    """Repeated strings, packed for each block of documents: block, places of documents, starts of
    stretches and bits of those of their strings that are repeated."""

    def deal(docs: pa.Table, shared: pa.Table) -> pa.Table:
        release_memory()
        out = []
        marks = [_unpack(x, 6, np.uint64) for x in shared.column("marks")]
        if marks and len(docs):
            wanted, places, at = np.concatenate(marks), _document_places(docs), 0
            block = docs.column("block")[0].as_py()
            for batch in docs.combine_chunks().to_batches():
                data, offsets = text_bytes(batch.column("text"))
                all_ids, all_rows = (batch.column(c).fill_null(0).to_numpy() for c in ("id", "row"))
                for a, b in row_slices(offsets, SLICE_BYTES):
                    part = data[offsets[a] : offsets[b]]
                    begin, count, label, row = stretches(part, offsets[a : b + 1] - offsets[a])
                    row += a
                    keep = np.isin(_mark(label, all_rows[row]), wanted)
                    begin, count, label, row = begin[keep], count[keep], label[keep], row[keep]
                    to = (label % np.uint64(parts)).astype(np.int64)
                    group = (label // np.uint64(parts) % np.uint64(FINEST)).astype(np.uint16)
                    size = count + LENGTH - 1
                    columns = (size, 1), (group, 2), (all_ids[row], 8), (places[at + row], 4), ((begin - (offsets[row] - offsets[a])), 4)
                    order = np.argsort(to, kind="stable")
                    size, begin = size[order], begin[order]
                    text = part[np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)]
                    byte = np.append(0, np.cumsum(size))
                    done = 0
                    for p, sizes, *others in _lists(to, *columns):
                        i, done = done, done + len(sizes)
                        out.append((p, block, text[byte[i] : byte[done]].tobytes(), sizes, *others))
                at += len(batch)
        return pa.table([pa.array([x[k] for x in out], f.type) for k, f in enumerate(DEALT_PIECES)], DEALT_PIECES)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: list[dict[bytes, int]] = [{} for _ in range(GROUPS)]
        found = []
        for batch in batches:
            for r in range(len(batch)):
                text, block = batch.column("text")[r].as_py(), batch.column("block")[r].as_py()
                sizes, group, ids, places, starts = (
                    _unpack(batch.column(c)[r], width, kind)
                    for c, width, kind in (("sizes", 1, np.int64), ("groups", 2, np.uint16), ("ids", 8, np.int64), ("places", 4, np.int32), ("starts", 4, np.int32))
                )
                at = np.append(0, np.cumsum(sizes)).tolist()
                piece = np.array([numbers[g].setdefault(text[i:j], len(numbers[g])) for g, i, j in zip((group % GROUPS).tolist(), at[:-1], at[1:], strict=True)])
                found.append((group, piece, ids, np.full(len(ids), block), places, starts))
        hits = []
        if found:
            group, *columns = map(np.concatenate, zip(*found, strict=True))
            del found
            for g in np.unique(group % GROUPS):
                fine, of, ids, block, places, starts = (x[group % GROUPS == g] for x in (group, *columns))
                pieces = list(numbers[g])
                owner = np.full(len(pieces), np.iinfo(np.int64).max)
                np.minimum.at(owner, of, ids)
                label_group = np.zeros(len(pieces), np.int64)
                label_group[of] = fine // GROUPS
                every = np.array([(1 << (len(p) - LENGTH + 1)) - 1 for p in pieces], np.uint64)
                # All strings of a piece stand in its first document; that one may have some from still earlier ones.
                bits = np.where(ids > owner[of], every[of], bits_by_group(pieces, owner, label_group)[of])
                hit = np.flatnonzero(bits)
                hits.append((block[hit], places[hit], starts[hit], bits[hit]))
        if hits:
            block, places, starts, bits = map(np.concatenate, zip(*hits, strict=True))
            lists = _lists(block, (places, 4), (starts, 4), (bits, 8))
            yield pa.RecordBatch.from_pylist([dict(zip(VERDICTS.names, x, strict=True)) for x in lists], VERDICTS)

    schema = "part int, block long, text binary, sizes binary, groups binary, ids binary, places binary, starts binary"
    dealt = rows.groupBy("block").cogroup(labels.groupBy("block")).applyInArrow(deal, schema)
    return dealt.repartitionById(parts, "part").mapInArrow(releasing(judge), "block long, places binary, starts binary, bits binary")


def covered(size: int, starts: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Limits of the runs of bytes that repeated strings cover, as rows of start and end."""
    stretch, place = np.nonzero(np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    begins = np.zeros(size + 1, np.int64)
    begins[starts[stretch] + place] = 1
    total = np.cumsum(begins)
    total[LENGTH:] -= total[:-LENGTH].copy()
    inside = np.concatenate(([False], total[:size] > 0, [False]))
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


@F.arrow_udf(StringType())
def whole_characters(kept: pa.Array) -> pa.Array:
    """The kept bytes as text, without parts of characters that a removed run has cut."""
    return pa.array([None if k is None else k.decode("utf-8", "ignore") for k in kept.to_pylist()], pa.string())


def row_number(id_col: str, text_col: str) -> Column:
    """Tells apart rows that share an id; equal for repeated rows."""
    return F.xxhash64(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes of every document covered by a 50-byte string that a document of smaller id holds too.

    One row for each row of docs: rest (a struct of its other columns), spans (start and end of
    the covered runs, in UTF-8 bytes) and kept (the other bytes, joined). Rows with equal ids
    don't count as earlier than each other. A NULL id is neither earlier nor later than others.
    A NULL text is empty.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = 2 * tasks
    rest = F.struct(*(c for c in docs.columns if c != text_col)).alias("rest")
    text = F.coalesce(text_col, F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), row_number(id_col, text_col).alias("row"), text, rest)
    rows = rows.withColumn("block", F.pmod("row", F.lit(blocks)))
    labels = _shared_labels(rows.where(F.col("id").isNotNull()), tasks, blocks)
    # Both steps deal the texts by block in the same way, so Spark moves them once.
    found = _verdicts(rows, labels, 2 * tasks, blocks)

    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        release_memory()
        kinds = ("places", 4, np.int32), ("starts", 4, np.int32), ("bits", 8, np.uint64)
        places, starts, bits = (np.concatenate([np.zeros(0, kind), *(_unpack(x, width, kind) for x in found.column(c))]) for c, width, kind in kinds)
        order = np.argsort(places, kind="stable")
        places, starts, bits = places[order], starts[order], bits[order]
        spans, kept = [], []
        own = _document_places(docs)
        limits = np.searchsorted(places, own), np.searchsorted(places, own, "right")
        for text, a, b in zip(docs.column("text").to_pylist(), *limits, strict=True):
            runs = []
            if a < b:
                runs = covered(len(text), starts[a:b], bits[a:b]).tolist()
                ends = [0, *(x for run in runs for x in run), len(text)]
                text = b"".join(text[x:y] for x, y in zip(ends[::2], ends[1::2], strict=True))
            spans.append([{"start": a, "end": b} for a, b in runs])
            kept.append(text)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table({"rest": docs.column("rest"), "spans": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())})

    schema = f"rest {dict(rows.dtypes)['rest']}, spans array<struct<start:int,end:int>>, kept binary"
    return rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, schema)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of docs, their texts without repeated passages."""
    found = repeated_passages(docs, id_col, text_col)
    return found.select(*(whole_characters("kept").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns))
