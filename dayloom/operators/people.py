"""Joins the devices and accounts of one person: connected components over rows that name both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """The least node that any chain of links leads to, for each linked node but that one: a, b.

    links: a, b. In turns, every node's greater neighbours and then its lesser ones are tied to
    its least neighbour instead, until each node hangs on its root alone. A chain shrinks to a
    fraction in each round. A node with very many neighbours is reduced by partial minima, and
    its links stay rows, which Spark can split.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while state != (state := _state(edges)):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = moved.union(least).distinct().checkpoint()
    return edges


def stitch_people(detail: DataFrame) -> DataFrame:
    """One row per device and user id with its person: the least kind:id among all ids that rows connect."""
    kinds = {"device": "prop_device_id", "user": "prop_user_id"}
    named = [F.when(F.col(c) != "", F.concat(F.lit(f"{kind}:"), c)).alias(kind) for kind, c in kinds.items()]
    pairs = detail.select(*named).distinct().checkpoint()
    roots = component_roots(pairs.where("device IS NOT NULL AND user IS NOT NULL").toDF("a", "b"))
    ids = pairs.select(F.explode(F.array("device", "user")).alias("name")).where("name IS NOT NULL").distinct()
    kind = F.substring_index("name", ":", 1)
    return ids.join(roots, F.col("name") == F.col("a"), "left").select(
        kind.alias("kind"), F.expr("substring(name, instr(name, ':') + 1)").alias("id"), F.coalesce("b", "name").alias("person_id"))
