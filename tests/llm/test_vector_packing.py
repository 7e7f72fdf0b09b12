"""Vector best-fit: limits, waste and an exact round trip."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dayloom.llm import queries
from dayloom.llm.vector_packing import Room, best_fit, pack_documents


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_no_limit_is_exceeded(rule):
    lengths = np.random.default_rng(2).integers(1, 60, 800)
    room = Room(100, 6, 2500)
    places = best_fit(np.minimum(lengths, room.longest), room, rule)
    lengths = np.minimum(lengths, room.longest)
    for s in range(places.max() + 1):
        own = lengths[places == s]
        assert len(own) and own.sum() <= 100 and len(own) <= 6 and (own**2).sum() <= 2500


def test_each_piece_goes_where_least_is_left():
    """Against trying every sequence for every piece, with room for tokens alone."""
    lengths = np.random.default_rng(3).integers(1, 100, 500)
    left, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [(r, k) for k, r in enumerate(left) if r >= lengths[i]]
        if not fits:
            left.append(100)
        k = min(fits)[1] if fits else len(left) - 1
        left[k] -= lengths[i]
        expected[i] = k
    got = best_fit(lengths, Room(100, 100, 10**4), weights=(1.0, 0.0, 0.0))
    assert got.tolist() == [expected[i] for i in range(len(lengths))]
    assert len(left) <= lengths.sum() / 100 * 1.02 + 1


def test_pieces_hold_every_id_once(documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = ["", None, "one two three", "word " * 5000, "x" * 3000, "one two three"] + ["some more words"] * 300
    rows = pack_documents(documents(list(enumerate(texts))).repartition(2), path).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, np.int32).tolist()
        pieces[r.doc_id].append((r.piece, r.start, ids))
        filled[r.sequence_id].append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sorted(pieces[i]) == [(k, at, expected[at : at + 2048]) for k, at in enumerate(range(0, len(expected), 2048))]
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(documents([]), path).count() == 0


def test_query(spark, documents, tokenizer_dir, tmp_path):
    documents([(3, "b a"), (4, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.fewest_sequences(spark, str(tmp_path)).collect()}
    ids = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json").encode("b a", add_special_tokens=False).ids + [0]
    crc = spark.range(1).select(F.crc32(F.lit(np.array(ids, np.int32).tobytes()))).first()[0]
    assert (got[3].piece, got[3].start, got[3].length, got[3].ids_crc32) == (0, 0, len(ids), crc) and got[4].length == 1
