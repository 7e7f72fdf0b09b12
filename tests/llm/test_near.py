"""Near copies against comparing all pairs of texts."""

import time
from collections import Counter

import numpy as np
import pyarrow as pa

from dayloom.llm import near
from dayloom.llm.common import text_bytes
from dayloom.session import SHUFFLE_CLEANUP


def shingles(text):
    w = (text or "").encode().split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)))


def corpus(seed=0):
    """Made-up texts: groups of lightly edited copies, exact copies and unrelated ones."""
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for group in range(25):
        base = rng.choice(words, rng.integers(40, 300)).tolist()
        texts.append(" ".join(base))
        for _ in range(group % 5):
            copy = list(base)
            copy[rng.integers(len(copy))] = "edited"
            if len(copy) > 100:
                del copy[rng.integers(len(copy))]
            texts.append(" ".join(copy))
    return texts + texts[:3]


def test_classes_equal_components_of_all_similar_pairs(documents):
    texts = [*corpus(), None, "", " \n", "two words", "two words", "two others", "same same same same same same"]
    n = [sum(shingles(t).values()) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(texts)):
        for j in range(i):
            same = sum((shingles(texts[i]) & shingles(texts[j])).values())
            if (texts[i] or "") == (texts[j] or "") or (texts[i] or "").strip() and same / (n[i] + n[j] - same) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r.doc_id: r.class_id for r in near.classify(documents(list(enumerate(texts)))).collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    kept = near.keep_one(documents([*enumerate(texts), (0, texts[0])]))
    assert kept.columns == documents([]).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root(i) for i in range(len(texts))})


def test_copies_among_texts_that_share_a_long_passage(documents):
    """Made-up texts: pairs of copies, all around one passage."""
    rng = np.random.default_rng(5)
    passage = " ".join(f"p{i}" for i in range(400))
    texts = []
    for pair in range(300):
        own = [f"t{pair}_{i}" for i in range(60)]
        texts.append(f"{passage} {' '.join(own)}")
        for i in rng.choice(12, 5, replace=False):
            own[5 * i] = "edited"
        texts.append(f"{passage} {' '.join(own)}")
    same = [sum((shingles(texts[0]) & shingles(t)).values()) for t in texts[1:3]]
    assert [s / (2 * 456 - s) >= 0.8 for s in same] == [True, False]
    got = {r.doc_id: r.class_id for r in near.classify(documents(list(enumerate(texts)))).collect()}
    assert got == {i: i // 2 * 2 for i in range(len(texts))}


def test_repeated_and_missing_ids_and_no_rows(documents):
    a, b = corpus(3)[0], corpus(4)[0]
    rows = [(1, a), (1, b), (None, a + " end"), (2, b + " end"), (1, a), (None, "alone")]
    got = near.classify(documents(rows)).collect()
    assert sorted(map(repr, got)) == sorted(f"Row(doc_id={i}, class_id={c})" for i, c in [(1, 1), (1, 1), (1, 1), (2, 1), (None, 1), (None, None)])
    assert {(r.doc_id, r.text) for r in near.keep_one(documents(rows)).collect()} == {(1, a), (1, b), (None, "alone")}
    assert near.classify(documents([])).count() == near.keep_one(documents([])).count() == 0


def test_a_long_chain_is_one_class(spark):
    links = spark.createDataFrame([(bytes([i]), bytes([i + 1])) for i in range(60)], "a binary, b binary")
    nodes = spark.createDataFrame([(bytes([i]), (99 - i, bytes([i]))) for i in range(70)], "key binary, label struct<id:long,key:binary>")
    got = near.connect(nodes, links).collect()
    assert len(got) == 61 and {r.label.id for r in got} == {39}


def test_alignment_respects_order():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1000, 200).tolist()
    assert near.aligned_similarity(a, a) == 1
    assert near.aligned_similarity(a, a[100:] + a[:100]) == 0
    edited = a[:50] + [-1] + a[51:]
    assert near.aligned_similarity(a, edited) == 191 / (196 * 2 - 191)
    assert near.aligned_similarity(a, edited, 0.99) == 0
    assert near.aligned_similarity(a[:3], a[:3]) == 1 and near.aligned_similarity(a[:3], a[:4]) == 0


def test_sketches_of_joined_texts_equal_those_of_single_ones():
    texts = ["", "a b c d e f g a b c d e f g", "x", " é é é é é é é ", "\n", corpus()[0]]
    joined, full = near.order_sketches(*text_bytes(pa.array(texts)))
    assert full.tolist() == [1, 2, 3, 5]
    for row, i in zip(joined, full, strict=True):
        single, _ = near.order_sketches(*text_bytes(pa.array([texts[i]])))
        assert (row == single[0]).all()


def test_copies_among_longer_texts_with_the_same_passage(documents):
    """Made-up texts: one passage alone makes the short ones similar, but not the long ones."""
    passage = " ".join(f"p{i}" for i in range(100))
    texts = [f"{passage} {' '.join(f't{i}_{k}' for k in range(200 if i % 2 else 8))}" for i in range(400)]
    got = {r.doc_id: r.class_id for r in near.classify(documents(list(enumerate(texts)))).collect()}
    assert got == {i: i if i % 2 else 0 for i in range(len(texts))}


def test_shuffled_rows_go_with_each_query(spark, documents):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {n for n in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in n and n.endswith(".data")}

    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "false")
    try:
        assert near.classify(documents(list(enumerate(corpus())))).count() == len(corpus())
        for _ in range(50):  # they are removed in the background
            if shuffles() <= before:
                break
            time.sleep(0.2)
        assert shuffles() <= before
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, setting)
