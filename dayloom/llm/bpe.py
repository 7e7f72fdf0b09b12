"""Byte-level BPE encoding that encodes text chunks shared by documents once, and decoding.

Documents are cut into chunks where a rolling hash of the last bytes has a given form, so
equal passages give equal chunks wherever they stand. Documents are then sorted by their
smallest chunk hash: those that share text meet in one task, which encodes each of their
common chunks once. A cut can fall inside a token, so the text around each join of two
chunks is encoded anew, until its ids agree with those of the chunks on both sides.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from dayloom.llm.common import map_batches, rolling_hash, text_bytes
from dayloom.llm.tokens import WordCache, byte_values

WINDOW = 16  # bytes that decide on a cut
MEAN_CHUNK = 512  # bytes between cuts, on average
KEPT_BYTES = 64 << 20  # encoded chunks that a task remembers
# The end of a word: white space that all libraries know after a character that none takes for it.
WORD_END = re.compile("(?<=[^\\s᠎])[ \n\t\r]")


def cut_points(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Chunk limits of each row, its start and end included, as positions in data."""
    found = np.flatnonzero(rolling_hash(data, WINDOW, np.uint32) < np.uint32(2**32 // MEAN_CHUNK)) + WINDOW
    found = found[found < len(data)]
    found = found[(data[found] & 0xC0) != 0x80]  # not inside a character
    row = np.searchsorted(offsets, found, "right") - 1
    found = found[found - offsets[row] >= WINDOW]  # the hashed bytes belong to the row
    at = np.searchsorted(found, offsets)
    return [np.concatenate(([a], found[i:j][found[i:j] > a], [b])) for a, b, i, j in zip(offsets[:-1], offsets[1:], at[:-1], at[1:], strict=True)]


class Chunk(NamedTuple):
    """An encoded chunk: the ids between its first and last word end, and what a join is repaired with."""

    start: str  # text up to the second word end
    first: bytes  # the ids that the chunk's own encoding has for the first whole word
    ids: bytes
    last: bytes  # those for the last whole word
    end: str  # text from the last word end but one


def last_word_end(text: str, stop: int) -> int:
    """Where the last run of white space before `stop` begins, or -1."""
    at = max(text.rfind(c, 0, stop) for c in " \n\t\r")
    while at > 0 and text[at - 1].isspace():
        at -= 1
    return at


class ChunkEncoder:
    """Encodes texts given as chunks; chunks seen before are not encoded again."""

    def __init__(self, path: str):
        self.words = WordCache(path)
        self.chunks: dict[bytes, Chunk | str] = {}
        self.held = 0

    def _encoded(self, text: str) -> Chunk | str:
        """The encoded chunk, or its text if it has no whole word between two word ends."""
        first = WORD_END.search(text)
        second = first and WORD_END.search(text, first.end())
        last = last_word_end(text, len(text)) if second else -1
        before = last_word_end(text, last) if second else -1
        if not second or last < second.start() or before < first.start() or not (WORD_END.match(text, last) and WORD_END.match(text, before)):
            return text
        ids = self.words.encode(text[first.start() : last])
        n_first, n_last = (len(self.words.encode(text[a:b])) for a, b in ((first.start(), second.start()), (before, last)))
        return Chunk(text[: second.start()], ids[:n_first], ids, ids[len(ids) - n_last :], text[before:])

    def _chunk(self, raw: bytes) -> Chunk | str:
        known = self.chunks.get(raw)
        if known is None:
            known = self._encoded(raw.decode("utf-8"))
            if self.held > KEPT_BYTES:
                self.chunks.clear()
                self.held = 0
            self.chunks[raw] = known
            self.held += 4 * len(raw) + 500
        return known

    def encode(self, chunks: list[bytes]) -> bytes:
        """Ids of the joined chunks, as the tokenizer gives for the whole text.

        The text around a join is encoded anew, with a whole word of the chunk on either side.
        Those words must get the ids that they have in their chunks. If they don't, the text
        encoded anew grows to the whole of the joined chunks.
        """
        out, open_text, left = [], "", b""
        for raw in chunks:
            chunk = self._chunk(raw)
            if isinstance(chunk, str):
                open_text += chunk
                continue
            joined = self.words.encode(open_text + chunk.start)
            stop = len(joined) - len(chunk.first)
            if stop < len(left) or joined[: len(left)] != left or joined[stop:] != chunk.first:
                return self.words.encode(b"".join(chunks).decode("utf-8"))
            out += [joined[len(left) : stop], chunk.ids]
            open_text, left = chunk.end, chunk.last
        rest = self.words.encode(open_text)
        if rest[: len(left)] != left:
            return self.words.encode(b"".join(chunks).decode("utf-8"))
        return b"".join([*out, rest[len(left) :]])


@F.arrow_udf(LongType())
def _sharing_key(texts: pa.Array) -> pa.Array:
    """The smallest chunk hash of each text; equal for most texts that share passages."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes()
    return pa.array([min(xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(p[:-1], p[1:], strict=True)) >> 1 for p in cut_points(data, offsets)], pa.int64())


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: columns id_col and ids (array of int).

    The ids equal those of the tokenizers library with add_special_tokens=False,
    without truncation or padding. A NULL or empty text has no ids. Repeated rows
    stay, each with its ids; other columns of docs are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Ranges of (hash, id) split a hash that very many documents share over several tasks.
    near = rows.withColumn("near", _sharing_key(F.col("text"))).repartitionByRange("near", "id")

    def start():
        encoder = ChunkEncoder(tokenizer_path)

        def step(batch: pa.RecordBatch) -> dict:
            data, offsets = text_bytes(batch.column("text"))
            raw = data.tobytes()
            found = [encoder.encode([raw[a:b] for a, b in zip(p[:-1], p[1:], strict=True)]) for p in cut_points(data, offsets)]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
            return {"id": batch.column("id"), "ids": pa.ListArray.from_arrays(pa.array(ends), ids)}

        return step

    kind = dict(rows.dtypes)["id"]
    return map_batches(near.select("id", "text"), start, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of token ids: columns id_col, ids and text.

    Special tokens are kept; bytes that are no valid UTF-8 become U+FFFD. NULL ids
    give an empty text.
    """
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(ids_col, F.array().cast("array<int>")).alias("ids"))

    def start():
        values = byte_values(tokenizer_path)

        def step(batch: pa.RecordBatch) -> dict:
            ids = batch.column("ids")
            at, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
            texts = [b"".join(map(values.__getitem__, flat[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]
            return {"id": batch.column("id"), "ids": ids, "text": pa.array(texts, pa.string())}

        return step

    kind = dict(rows.dtypes)["id"]
    return map_batches(rows, start, f"id {kind}, ids array<int>, text string").withColumnsRenamed({"id": id_col, "ids": ids_col})
