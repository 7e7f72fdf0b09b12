"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Each tree (a language, say) has its rows' digests as leaves; up to FANOUT neighbours share a
parent, whose digest is the SHA-256 of theirs. The digests of the trees are the leaves of one
more tree, whose top is the root. A parent keeps a copy of its hash state before each child.
To see which root a changed row would give, the state at the row's place goes on with the new
digest and the siblings to its right; nothing to its left is hashed again.
"""

from __future__ import annotations

import hashlib
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.common import number_rows

FANOUT = 8
LEVELS = 4  # levels that one task builds
BLOCK = FANOUT**LEVELS  # nodes below one such piece of a tree

NODE = "tree long, pos long, size long, digest string"
PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: for each value its length in bytes, a colon and its text, or - for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Slot(NamedTuple):
    """A child's place below its parent: the parent's hash state before it, and its siblings."""

    state: Any
    left: str
    right: str

    def fold(self, digest: str) -> str:
        """The parent's digest with this one in the child's place."""
        state = self.state.copy()
        state.update((digest + self.right).encode())
        return state.hexdigest()


class Parent(NamedTuple):
    slots: list[Slot]
    digest: str


def parent_of(children: list[str]) -> Parent:
    state, joined, slots = hashlib.sha256(), "".join(children), []
    for k, child in enumerate(children):
        slots.append(Slot(state.copy(), joined[: 64 * k], joined[64 * (k + 1) :]))
        state.update(child.encode())
    return Parent(slots, state.hexdigest())


def tree_levels(digests: list[str], size: int) -> list[list[Parent]]:
    """The parents above a block of nodes, level by level.

    `size` is the number of nodes that the whole tree has at this height; a block of a
    large tree always gets LEVELS levels, even if it holds a single node.
    """
    levels: list[list[Parent]] = []
    while size > 1 and len(levels) < LEVELS:
        levels.append([parent_of(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)])
        digests = [p.digest for p in levels[-1]]
        size = -(-size // FANOUT)
    return levels


def _slots_above(levels: list[list[Parent]], place: int) -> list[Slot]:
    return [parents[place // FANOUT ** (k + 1)].slots[place // FANOUT**k % FANOUT] for k, parents in enumerate(levels)]


def _tops(nodes: DataFrame) -> DataFrame:
    """The nodes that stand LEVELS above these (tree, pos, size, digest), or the tops of their trees."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        tree, pos, size, digest = (block[c][0].as_py() for c in ("tree", "pos", "size", "digest"))
        if levels := tree_levels(block["digest"].to_pylist(), size):
            digest = levels[-1][0].digest
        return pa.table({"tree": [tree], "pos": [pos // BLOCK], "size": [-(-size // BLOCK)], "digest": [digest]})

    return nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK)).applyInArrow(top, NODE).checkpoint()


def _towers(nodes: DataFrame) -> list[DataFrame]:
    """These nodes and, block by block, those above them up to the tops of all trees."""
    out = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        out.append(_tops(out[-1]))
        largest = -(-largest // BLOCK)
    return out


def _with_paths(nodes: DataFrame, above: DataFrame, carried: str) -> DataFrame:
    """Each node with its path to the root: below a node of `above` (tree, pos, path, subroot, root)."""
    has_found = "found" in nodes.columns

    def descend(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        levels = tree_levels(block["digest"].to_pylist(), block["size"][0].as_py())
        higher = [Slot(hashlib.sha256(s["left"].encode()), s["left"], s["right"]) for s in top["path"][0].as_py()]
        lefts, rights, ends, folded = [], [], [0], []
        for place, found in enumerate(block["found"].to_pylist() if has_found else [None] * len(block)):
            slots = _slots_above(levels, place) + higher
            lefts += [s.left for s in slots]
            rights += [s.right for s in slots]
            ends.append(len(lefts))
            if found is not None:
                for slot in slots:
                    found = slot.fold(found)
            folded.append(found)
        sides = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
        out = block.append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sides))
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array(top[name].to_pylist() * len(block), pa.string()))
        return out.append_column("folded_root", pa.array(folded, pa.string()))

    schema = f"{carried}, path {PATH}, subroot string, root string, folded_root string"
    block = F.floor(F.col("pos") / BLOCK)
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "pos")).applyInArrow(descend, schema)


def manifest(rows: DataFrame, id_col: str, tree_col: str, leaf: Column, found: Column | None = None) -> DataFrame:
    """Every row's place in the manifest: id_col, leaf, path, subroot, root and folded_root.

    `leaf` is the digest that the manifest records for a row, `found` the digest of the row
    as it is now (default: the same). folded_root is the root with `found` in the row's place;
    the row is unchanged if it equals root. `path` holds, from the row upwards, the digests to
    the left and right of it that a proof needs. Rows stand in a tree by id, those without one
    first, equal ids by digest; repeated rows are a leaf each. Trees stand by name, that of
    rows without one first. Texts are hashed where they are read and do not move; a task holds
    at most BLOCK leaves. Other columns play no part, and an empty table gives no rows.
    """
    leaves = rows.select(F.col(tree_col).alias("name"), F.col(id_col).alias("id"), leaf.alias("digest"), (leaf if found is None else found).alias("found"))
    leaves = number_rows(leaves, "name", "id", "digest").checkpoint()
    trees = leaves.groupBy("name").agg(F.min("n").alias("start"), F.count("*").alias("size"))
    trees = number_rows(trees, "name").withColumnRenamed("n", "tree").checkpoint()
    joined = leaves.join(trees.withColumnRenamed("name", "of"), F.col("name").eqNullSafe(F.col("of")))
    nodes = joined.select("tree", (F.col("n") - F.col("start")).alias("pos"), "size", "digest", "id", "found").checkpoint()

    towers = _towers(nodes.select("tree", "pos", "size", "digest"))
    subroots = towers[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(trees.count()).cast("long").alias("size"), "digest")
    crown = _towers(subroots)
    above = crown[-1].select("tree", "pos", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for level in reversed(crown[:-1]):
        above = _with_paths(level, above, NODE).select("tree", "pos", "path", F.col("digest").alias("subroot"), "root")
    if len(crown) == 1:
        above = above.withColumn("subroot", F.col("root"))
    above = above.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", "subroot", "root")
    for level in reversed(towers[1:-1]):
        above = _with_paths(level, above, NODE).select("tree", "pos", "path", "subroot", "root")
    id_type = nodes.schema["id"].dataType.simpleString()
    placed = _with_paths(nodes, above, f"{NODE}, id {id_type}, found string")
    return placed.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "path", "subroot", "root", "folded_root")


def siblings(path: Column) -> Column:
    """All digests of a proof, joined: level by level from the row upwards, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")
