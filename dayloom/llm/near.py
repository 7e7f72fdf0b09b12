"""Near-copy detection by order MinHash, verified by banded alignment.

A text's five-word windows are labelled by their occurrence. For each of several hash
functions the two smallest windows are kept in the order in which they stand in the text;
texts that agree on one such pair share a bucket. Each is compared word by word with two texts
of its bucket. Where that leaves several classes, as around a passage that many texts share,
their texts are sketched again by their rarest windows, and compared with two texts of each new
bucket. Texts that are linked, directly or through others, form a class. So the work grows with
the number of texts, however many share a bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.common import map_batches, row_slices, text_bytes
from dayloom.session import SHUFFLE_CLEANUP

WIDTH = 5  # words in a window
SIMILARITY = 0.8
SKETCHES = 12
SLICE_BYTES = 1 << 18  # texts sketched at once; this takes about a hundred times their size
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of joined texts, and the number of words before each text."""
    blank = np.concatenate(([True], BLANK[data], [True]))
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    begins = np.flatnonzero(~blank[1:-1] & (blank[:-2] | starts_text[:-1]))
    ends = np.flatnonzero(~blank[1:-1] & (blank[2:] | starts_text[1:])) + 1
    # With P[i] the sum of b[j] * B^j for j < i, a word from i to j is (P[j] - P[i]) * B^-i.
    size, base = 1 << 64, int(ODD)
    n = len(data) + 1
    power, back = (np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, b, np.uint64)))) for b in (np.uint64(base), np.uint64(pow(base, -1, size))))
    values = np.random.default_rng(11).integers(1, size - 1, 256, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data] * power[: len(data)])))
    return _mix((sums[ends] - sums[begins]) * back[begins]), np.searchsorted(begins, offsets)


def window_hashes(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled hashes of each text's windows, and the number of windows before each text.

    A text of fewer than WIDTH words is one window, a text without words has none.
    """
    n = np.diff(at)
    counts = np.where(n >= WIDTH, n - WIDTH + 1, np.minimum(n, 1))
    first = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(n)), counts)
    place = np.arange(first[-1]) - first[text] + at[text]
    padded = np.concatenate((words, np.zeros(WIDTH, np.uint64)))
    out = np.zeros(len(place), np.uint64)
    for k in range(WIDTH):
        inside = place + k < at[text + 1]
        out = out * ODD + np.where(inside, padded[place + k], np.uint64(0))
    out = _mix(out)
    order = np.lexsort((out, text))
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[order][1:] != out[order][:-1]) | (text[order][1:] != text[order][:-1])
    run = np.flatnonzero(fresh)
    label = np.empty(len(out), np.uint64)
    label[order] = np.arange(len(out)) - np.repeat(run, np.diff(np.append(run, len(out))))
    return _mix(out + label * ODD), first


def order_sketches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """SKETCHES values for each text that has words, and which texts those are."""
    windows, first = window_hashes(*word_hashes(data, offsets))
    full = np.flatnonzero(np.diff(first))
    return smallest_in_order(windows, np.append(first[:-1][full], len(windows)), range(SKETCHES)), full


def smallest_in_order(windows: np.ndarray, first: np.ndarray, rounds: range, rarity: np.ndarray | None = None) -> np.ndarray:
    """For each text and hash function a value of its two smallest windows, in text order.

    Every text has windows: text i those from first[i] to first[i + 1]. With `rarity` (below 32)
    windows of a lower one come before all others.
    """
    starts, n = first[:-1], np.diff(first)
    out = np.empty((len(starts), len(rounds)), np.int64)
    if not len(starts):
        return out
    place = (np.arange(len(windows)) - np.repeat(starts, n)).astype(np.uint64)
    low = np.uint64((1 << 26) - 1)  # a window's place takes the low bits of its rank
    most = np.uint64(2**64 - 1)
    for column, k in enumerate(rounds):
        seed = np.uint64(((2 * k + 1) * 0xA0761D6478BD642F) % 2**64)
        rank = _mix(windows * seed)
        if rarity is not None:
            rank = (rank >> np.uint64(5)) | (rarity.astype(np.uint64) << np.uint64(59))
        rank = (rank & ~low) | (place & low)
        one = np.minimum.reduceat(rank, starts)
        at_one = starts + (one & low).astype(np.int64)
        rank[at_one] = most
        two = np.minimum.reduceat(rank, starts)
        at_two = np.where(two == most, at_one, starts + (two & low).astype(np.int64))
        before, after = windows[np.minimum(at_one, at_two)], windows[np.maximum(at_one, at_two)]
        out[:, column] = _mix(before * ODD + after + seed).view(np.int64)
    return out


def aligned_similarity(a: list, b: list, least: float = SIMILARITY) -> float:
    """Share of five-word windows that two word lists have in common in an alignment with the fewest edits.

    Aligned windows count in the middle, as in a Jaccard index. 0 if it can't reach `least`:
    the number of edits that it allows bounds the band of the alignment.
    """
    if min(len(a), len(b)) < WIDTH:
        return float(a == b)
    n, m = len(a) - WIDTH + 1, len(b) - WIDTH + 1
    needed = least * (n + m) / (1 + least)
    if min(n, m) < needed:
        return 0.0
    windows = (Counter(zip(*(x[i:] for i in range(WIDTH)), strict=False)) for x in (a, b))
    if sum((next(windows) & next(windows)).values()) < needed:
        return 0.0
    band = int(n + m - 2 * needed) + 2 * WIDTH
    # For each diagonal the furthest place in `a` that so many edits reach, and the windows aligned so far.
    reach: dict[int, tuple[int, int]] = {1: (0, 0)}
    for edits in range(band + 1):
        for k in range(-edits, edits + 1, 2):
            down, right = reach.get(k + 1, (-1, 0)), reach.get(k - 1, (-2, 0))
            x, same = max(down, (right[0] + 1, right[1]))
            start, y = x, x - k
            if x > len(a) or y > len(b) or x < 0 or y < 0:
                reach.pop(k, None)
                continue
            while x < len(a) and y < len(b) and a[x] == b[y]:
                x += 1
                y += 1
            same += max(0, x - start - WIDTH + 1)
            if x == len(a) and y == len(b):
                found = same / (n + m - same)
                return found if found >= least else 0.0
            reach[k] = (x, same)
    return 0.0


def _filled(nodes: DataFrame) -> DataFrame:
    return nodes.select("key", F.explode("sketch").alias("value"))


def _buckets(nodes: DataFrame) -> DataFrame:
    """Buckets of different texts: value, smallest and largest key, and number of texts."""
    return _filled(nodes).groupBy("value").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("texts")).where("low < high")


def _candidates(nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pairs of different texts to compare first: every text of a bucket with its smallest and largest."""
    pairs = _filled(nodes).join(buckets, "value").select("key", F.explode(F.array("low", "high")).alias("other")).where("key <> other")
    return pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()


def _apart(nodes: DataFrame, buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts of buckets that hold several classes and uncompared pairs: key, class.

    The first comparisons cover all pairs of up to three texts.
    """
    large = _filled(nodes).join(buckets.where("texts > 3").select("value"), "value")
    members = large.join(classes, "key", "left").select("value", "key", F.coalesce("class", "key").alias("class")).checkpoint()
    split = members.groupBy("value").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return members.join(split, "value", "left_semi").select("key", "class").distinct()


def _rare_sketches(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """New sketches of texts that a common passage brought together: key, sketch.

    They rank windows by the number of these texts that hold them, rare ones first, and leave
    out those that a single text holds. So copies agree on what only they share. Texts whose
    lengths differ too much for copies get different values.
    """

    def windows_of() -> Callable[[pa.RecordBatch], dict]:
        def step(batch: pa.RecordBatch) -> dict:
            data, offsets = text_bytes(batch.column("text"))
            sizes, values = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
            for a, b in row_slices(offsets, SLICE_BYTES):
                windows, first = window_hashes(*word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
                sizes.append(np.diff(first))
                values.append(windows.view(np.int64))
            ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
            return {"key": batch.column("key"), "windows": pa.ListArray.from_arrays(ends, np.concatenate(values))}

        return step

    # Stored, since the windows are read twice.
    windows = map_batches(texts.join(apart, "key").select("key", "text"), windows_of, "key binary, windows array<long>").checkpoint()
    each = windows.select("key", F.size("windows").alias("n"), F.posexplode("windows").alias("place", "window"))
    shared = each.groupBy("window").agg(F.count("*").alias("texts")).where("texts > 1")
    rarity = F.least(F.floor(F.log2("texts")), F.lit(31)).cast("long")
    held = each.join(shared, "window").groupBy("key", "n").agg(F.array_sort(F.collect_list(F.struct("place", "window", rarity.alias("rarity")))).alias("held"))
    held = held.select("key", "n", "held.window", "held.rarity")

    def sketch() -> Callable[[pa.RecordBatch], dict]:
        def step(batch: pa.RecordBatch) -> dict:
            lists = batch.column("window")
            values, rarity = (batch.column(c).flatten().to_numpy() for c in ("window", "rarity"))
            first = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            found = smallest_in_order(values.view(np.uint64), first, range(SKETCHES, 3 * SKETCHES), rarity)
            # Two lengths whose ratio is at least SIMILARITY lie in one class of every other sketch, or more.
            length = np.log(batch.column("n").to_numpy()) / -np.log(SIMILARITY)
            classes = (length[:, None] + np.arange(2 * SKETCHES) % 2) // 2
            found = _mix(found.view(np.uint64) + classes.astype(np.uint64) * ODD).view(np.int64)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * 2 * SKETCHES
            return {"key": batch.column("key"), "sketch": pa.ListArray.from_arrays(ends, found.ravel())}

        return step

    return map_batches(held, sketch, "key binary, sketch array<long>").checkpoint()


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs whose texts align well enough."""
    sides = [texts.select(F.col("key").alias(c), F.col("text").alias(f"{c}_text")) for c in "ab"]
    both = reduce(lambda p, t: p.join(t, t.columns[0]), sides, pairs).select("a", "b", "a_text", "b_text")

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            texts = zip(batch.column("a_text"), batch.column("b_text"), strict=True)
            keep = pa.array([aligned_similarity(a.as_py().encode().split(), b.as_py().encode().split()) > 0 for a, b in texts])
            return {c: batch.column(c).filter(keep) for c in "ab"}

        return step

    return map_batches(both, start, "a binary, b binary")


def connect(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest label among all nodes that links connect, for each linked node: key, label.

    nodes: key, label; links: a, b. Each round passes labels over the links and then follows
    labels to the nodes they came from, so that long chains take few rounds.
    """
    both = links.union(links.select("b", "a")).checkpoint()
    ends = both.select(F.col("a").alias("key")).distinct()
    labels = nodes.join(ends, "key", "left_semi").select("key", "label").checkpoint()
    while True:
        sent = both.join(labels, both["b"] == labels["key"]).select(F.col("a").alias("key"), "label")
        least = labels.union(sent).groupBy("key").agg(F.min("label").alias("label")).checkpoint()
        origin = least.select(F.col("key").alias("from"), F.col("label").alias("further"))
        new = least.join(origin, F.col("label.key") == F.col("from"), "left").select("key", F.least("label", "further").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "key").where("label <> old").limit(1).count()
        labels = new
        if not changed:
            return labels


def text_key(column: str) -> Column:
    """The address of a text; a NULL text counts as empty."""
    return F.unhex(F.md5(F.coalesce(column, F.lit(""))))


def id_order(column: str) -> Column:
    """Sorts rows by id, those without one last."""
    return F.struct(F.col(column).isNull().alias("missing"), F.col(column).alias("id"))


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every different text: key, label (smallest id in the class, and its key) and copies.

    Texts of one class are equal, or linked by an aligned similarity of SIMILARITY or more. All
    texts that are NULL or empty count as equal. A text that is linked to no other has its own
    key in its label. Repeated ids do not join different texts. The id in a label is NULL only
    if no row of the class has one.
    """
    docs.sparkSession.conf.set(SHUFFLE_CLEANUP, "true")  # there are dozens of queries, and each shuffles
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            data, offsets = text_bytes(batch.column("text"))
            sizes, values = np.zeros(len(batch) + 1, np.int32), [np.zeros(0, np.int64)]
            for a, b in row_slices(offsets, SLICE_BYTES):
                found, full = order_sketches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                sizes[a + full + 1] = SKETCHES
                values.append(found.ravel())
            return {"id": batch.column("id"), "key": batch.column("key"), "sketch": pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), np.concatenate(values))}

        return step

    sketched = map_batches(rows, start, "id long, key binary, sketch array<long>")
    nodes = sketched.groupBy("key").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.count("*").alias("copies")).checkpoint()
    # Stored, so that Spark can split a bucket that very many texts share.
    buckets = _buckets(nodes).checkpoint()
    pairs = _candidates(nodes, buckets).checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = rows.groupBy("key").agg(F.first("text").alias("text")).join(needed, "key", "left_semi").checkpoint()
    labels = nodes.select("key", F.struct(F.col("id").isNull().alias("missing"), "id", "key").alias("label"), "copies")
    links = _similar(pairs, texts).checkpoint()
    joined = connect(labels, links)
    apart = _apart(nodes, buckets, joined.select("key", F.col("label.key").alias("class"))).checkpoint()
    if not apart.isEmpty():
        rare = _rare_sketches(apart.select("key"), texts)
        classes = [apart.select(F.col("key").alias(c), F.col("class").alias(f"{c}_class")) for c in "ab"]
        pairs = reduce(lambda p, t: p.join(t, t.columns[0]), classes, _candidates(rare, _buckets(rare))).where("a_class <> b_class")
        more = _similar(pairs.select("a", "b").checkpoint(), texts).checkpoint()
        if not more.isEmpty():
            joined = connect(labels, links.union(more))
    return labels.withColumnRenamed("label", "own").join(joined, "key", "left").select("key", F.coalesce("label", "own").alias("label"), "copies")


def classify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every row of docs: id_col and class_id, the smallest id in its class."""
    classes = near_copy_classes(docs, id_col, text_col).select("key", F.col("label.id").alias("class_id")).checkpoint()
    return docs.select(F.col(id_col), text_key(text_col).alias("key")).join(classes, "key").select(id_col, "class_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class with all its columns: a row of the smallest id in the class, or any if none has an id."""
    kept = near_copy_classes(docs, id_col, text_col).where("label.key = key").select("key")
    rows = docs.select(F.struct("*").alias("row"), id_order(id_col).alias("order"), text_key(text_col).alias("key"))
    return rows.groupBy("key").agg(F.min_by("row", "order").alias("row")).join(kept, "key", "left_semi").select("row.*")
