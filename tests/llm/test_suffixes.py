"""Repeated passages against comparing all 50-byte strings."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayloom.llm import suffixes as S


def brute(rows):
    """Removed runs of each row, as a set of bytes."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - 49):
            if i is not None:
                first[t[k : k + 50]] = min(i, first.get(t[k : k + 50], i))
    out = []
    for i, t in texts:
        gone = {b for k in range(len(t) - 49) if i is not None and first[t[k : k + 50]] < i for b in range(k, k + 50)}
        out.append((i, t, gone))
    return out


@settings(max_examples=200, deadline=None)
@given(st.binary(min_size=1, max_size=120).map(lambda b: bytes(x % 3 for x in b)))
def test_suffix_array_and_common_prefixes(data):
    text = np.frombuffer(data, np.uint8)
    order = S.suffix_array(text).tolist()
    assert order == sorted(range(len(data)), key=lambda i: data[i:])

    def shared(a, b):
        return next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))

    expected = [0] + [shared(data[a:], data[b:]) for a, b in zip(order[:-1], order[1:], strict=True)]
    assert S.common_prefixes(text, np.array(order)).tolist() == expected


def corpus(seed):
    """Made-up texts with shared passages of many lengths, copies and periodic stretches."""
    rng = np.random.default_rng(seed)
    letters = np.array(list("abcdé fgh\n"))
    passages = ["".join(rng.choice(letters, n)) for n in (20, 48, 49, 50, 51, 80, 300)]
    texts = []
    for _ in range(60):
        parts = ["".join(rng.choice(letters, rng.integers(0, 200))) for _ in range(3)]
        texts.append(passages[rng.integers(7)].join(parts))
    return texts + texts[:4] + ["", "x" * 49, "x" * 50, "x" * 300, "yx" * 200, "x" * 51 + "z"]


@pytest.mark.parametrize("shard", [1 << 20, 2000])
def test_equals_all_strings(documents, monkeypatch, shard):
    monkeypatch.setattr(S, "SHARD_BYTES", shard)
    monkeypatch.setattr(S, "SLICE_BYTES", 3000)
    texts = corpus(shard)
    ids = np.random.default_rng(2).permutation(len(texts)).tolist()
    rows = [*zip(ids, texts, strict=True), (500, None), (None, texts[0]), (ids[1], texts[2]), (ids[3], texts[3])]
    got = [(r.rest.doc_id, {b for s in r.spans for b in range(s.start, s.end)}, len(r.spans), bytes(r.kept)) for r in S.repeated_passages(documents(rows)).collect()]
    expected = []
    for i, text, gone in brute(rows):
        runs = sum(k - 1 not in gone for k in gone)
        expected.append((i, gone, runs, bytes(x for k, x in enumerate(text) if k not in gone)))
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert sum(r[2] > 0 for r in got) > 30


def test_no_documents(documents):
    assert S.repeated_passages(documents([])).count() == 0


def test_groups_of_labels_keep_shards_from_meeting(monkeypatch):
    monkeypatch.setattr(S, "SHARD_BYTES", 1 << 13)
    rng = np.random.default_rng(3)
    pieces = sorted({bytes(row) for row in rng.integers(97, 123, (1200, 100), np.uint8)})
    documents, groups = rng.integers(0, 900, len(pieces)), rng.integers(0, 2048, len(pieces))
    expected = S.first_documents(pieces, documents)
    judged, whole = [], S.first_documents
    monkeypatch.setattr(S, "first_documents", lambda own, ids: judged.append(sum(map(len, own))) or whole(own, ids))
    assert (S.bits_by_group(pieces, documents, groups) == expected).all()
    assert max(judged) <= 2 * S.SHARD_BYTES
