"""Encoding, decoding and packing against the tokenizers library itself."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dayloom.llm import bpe, packing
from dayloom.llm.common import rolling_hash, text_bytes
from dayloom.llm.tokens import WordCache, byte_values, ids_of

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
# Made-up texts with mixed white space, marks, special tokens and repeated passages.
ODD = ["", " ", "\n\n a", "a \n b", "it's  'll  x\t\ty ", "a b\x1cc\x85d", "é é　漢字 ΣΑΣ", "<|endoftext|> <|endoftext|>x", "İ ı ß", "a᠎ b", "x" * 5000, "  " * 3000, "the end of it all, and more. " * 400]


@pytest.fixture(scope="module")
def libraries():
    return {f: (Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f)), WordCache(os.path.join(os.environ["TOKENIZER_DIR"], f))) for f in FILES}


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'sreAB9é̈́!<|>"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_cached_words_give_the_ids_of_the_whole_text(libraries, text):
    for library, cache in libraries.values():
        assert ids_of(cache.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids


def test_decoding_any_ids_equals_the_library(libraries):
    library, values = libraries[FILES[0]][0], byte_values(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    rng = np.random.default_rng(3)
    for n in (0, 1, 5, 400):
        ids = rng.integers(0, len(values), n).tolist()
        assert b"".join(values[i] for i in ids).decode("utf-8", "replace") == library.decode(ids, skip_special_tokens=False)


def test_rolling_hash_depends_on_its_window_only():
    data = np.frombuffer(b"0123456789abcdefghij--0123456789abcdefghij", np.uint8)
    for width in (1, 5, 16):
        found = rolling_hash(data, width)
        assert len(found) == len(data) - width + 1
        assert found[0] == found[22] and found[3] == found[25]
        assert len(set(found[:20].tolist())) == 20


def test_chunks_repaired_at_every_join(libraries, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(bpe, "MEAN_CHUNK", 24)
    library, encoder = libraries[FILES[0]][0], bpe.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    texts = ODD + ["".join(chr(97 + k * k % 23) + " \n"[: k % 7 == 0] for k in range(900))]
    data, offsets = text_bytes(pa.array(texts))
    raw, cuts = data.tobytes(), bpe.cut_points(data, offsets)
    assert max(map(len, cuts)) > 10
    for text, points in zip(texts, cuts, strict=True):
        chunks = [raw[a:b] for a, b in zip(points[:-1], points[1:], strict=True)]
        assert b"".join(chunks).decode() == text
        assert ids_of(encoder.encode(chunks)).tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(isinstance(c, tuple) for c in encoder.chunks.values()) > 5


def test_joins_that_disagree_are_encoded_anew(libraries):
    library, encoder = libraries[FILES[0]][0], bpe.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    text = "one two three fo", "ur five six sev", "en eight nine"
    chunks = [t.encode() for t in text]
    ids = library.encode("".join(text), add_special_tokens=False).ids
    assert ids_of(encoder.encode(chunks)).tolist() == ids
    known = encoder.chunks[chunks[1]]
    for wrong in ({"first": b"\0\0\0\0"}, {"last": b"\0\0\0\0"}):
        encoder.chunks[chunks[1]] = known._replace(ids=b"", **wrong)
        assert ids_of(encoder.encode(chunks)).tolist() == ids


def test_encode_and_decode_round_trip(documents, libraries, tokenizer_dir):
    rows = [*enumerate(ODD), (3, None), (None, "no id"), (3, "a \n b")]
    path = os.path.join(tokenizer_dir, FILES[0])
    got = bpe.decode_ids(bpe.encode_texts(documents(rows), path), path).collect()
    library = libraries[FILES[0]][0]
    expected = sorted((str(i), library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows)
    assert sorted((str(r.doc_id), list(r.ids), r.text) for r in got) == expected
    assert bpe.encode_texts(documents([]), path).count() == 0


def test_every_id_is_packed_once(documents, libraries, tokenizer_dir):
    rng = np.random.default_rng(1)
    words = "one two three four five six".split()
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 900)))) for i in range(300)] + [(300, None), (301, "a b " * 5000)]
    pieces = packing.pack_documents(documents(rows).coalesce(2), os.path.join(tokenizer_dir, FILES[1]), size=512).collect()
    library, of_doc, of_sequence = libraries[FILES[1]][0], defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(of_doc[i], key=lambda p: p.start)
        assert np.concatenate([ids_of(bytes(p.ids)) for p in own]).tolist() == ids
        assert all(p.doc_tokens == len(ids) for p in own)
    fill = []
    for spans in of_sequence.values():
        at = 0
        for offset, n in sorted(spans):
            assert offset == at and n > 0
            at += n
        fill.append(at)
    assert max(fill) <= 512 and sum(x < 512 for x in fill) <= 2  # one for each task
    assert packing.pack_documents(documents([]), os.path.join(tokenizer_dir, FILES[1])).count() == 0


def test_level_choice_equals_trying_every_level():
    rng = np.random.default_rng(5)
    packer = packing.WindowPacker(40)
    for _ in range(400):
        n = int(rng.integers(1, 40))
        before = packer.count.copy()

        def squares(level, n=n, before=before):
            after = before.copy()
            if level:
                after[level] -= 1
            if level + n < 40:
                after[level + n] += 1
            return int((after**2).sum())

        allowed = [h for h in range(40 - n + 1) if h == 0 or before[h]]
        assert squares(packer.level_for(n)) == min(map(squares, allowed))
        packer.add(0, np.zeros(n, np.int32))
