"""Exact token ids of whole texts from a public tokenizer file, with reuse of repeated words."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

# White space other than these four is rare, and libraries disagree on what it includes.
ODD_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
# No token of these tokenizers spans the end of a word before white space, or of Latin letters
# before a stop. A piece lies between two such places.
PIECE = re.compile(rf"\s*(?:[{LATIN}]+(?=[\s.,;:!?]|$)|\S+)|\s+")
BARE_PIECE = re.compile(rf"[{LATIN}]+(?=[\s.,;:!?]|$)|\S+")
PLAIN_WORD = re.compile(f" ?[{LATIN}]+")


def byte_characters() -> dict[int, str]:
    """The character that byte-level BPE files write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, from U+0100.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


class PieceIds(dict[str, bytes]):
    """Ids of pieces, made on first use; emptied when it holds `capacity` pieces."""

    def __init__(self, make: Callable[[str], bytes], capacity: int):
        super().__init__()
        self.make = make
        self.capacity = capacity

    def __missing__(self, piece: str) -> bytes:
        ids = self.make(piece)
        if len(self) >= self.capacity:
            self.clear()
        self[piece] = ids
        return ids


class WordCache:
    """Encodes texts piece by piece and remembers the ids of pieces.

    The ids equal those of the tokenizer on the whole text, for byte-level BPE files that
    either keep white space or, with small letters, drop it. The cache is emptied when it
    holds `capacity` pieces, so its memory is bounded.
    """

    def __init__(self, path: str, capacity: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.drops_space = self.tokenizer.encode(" \n", add_special_tokens=False).ids == []
        self.pieces = str.split if self.drops_space else PIECE.findall
        self.written = {i: "".join(byte_characters()[b] for b in chr(i).encode()) for i in range(256)}
        self.known = PieceIds(self._ids, capacity)

    def _ids(self, piece: str) -> bytes:
        if PLAIN_WORD.fullmatch(piece):  # one word for the model, which needs no splitting
            ids = [t.id for t in self.model.tokenize((piece.lower() if self.drops_space else piece).translate(self.written))]
        elif self.drops_space and len(parts := BARE_PIECE.findall(piece)) > 1:
            return b"".join([self.known[part] for part in parts])
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        if ODD_SPACE.search(text):
            return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self.drops_space and text.isascii() and "<|" not in text:
            text = text.lower()  # fewer different pieces; special tokens must keep their case
        return b"".join(map(self.known.__getitem__, self.pieces(text)))


def byte_values(path: str) -> list[bytes]:
    """The bytes that each id of a byte-level BPE file stands for."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    byte_of = {c: b for b, c in byte_characters().items()}
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    out = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        out[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return out


def ids_of(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded, np.int32)
