"""Finds log files that were delivered again under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a delivery adds to a line; all other columns are the line itself.
DELIVERY_COLUMNS = ("oss_key", "oss_create_at", "line_no")


def _shortest(key: str):
    """Least by length, then by code point."""
    return F.min(F.struct(F.length(key).alias("length"), F.col(key).alias("key")))["key"]


def different_lines(lines: DataFrame) -> DataFrame:
    """The different lines of each file: oss_key and line, a hash of 32 bytes, half as long as its text."""
    content = [c for c in lines.columns if c not in DELIVERY_COLUMNS]
    line = F.unhex(F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256))
    return lines.select("oss_key", line.alias("line")).distinct()


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Per oss_key, copy_of: the staying file that holds all its different lines; NULL for a file that stays.

    Of files with the same lines one goes on (the shortest key, then the least), however many there
    are. It is compared only with larger files that hold its rarest line, since any file that
    holds all of its lines holds that one too.
    """
    held = different_lines(lines).checkpoint()
    sums = {f"h{seed}": F.sum(F.xxhash64(F.lit(seed), "line").cast("decimal(38,0)")) for seed in (0, 1)}
    sets = held.groupBy("oss_key").agg(F.count("*").alias("n"), *(c.alias(name) for name, c in sums.items()))
    same = ["n", *sums]
    files = sets.join(sets.groupBy(*same).agg(_shortest("oss_key").alias("file")), same).select("oss_key", "file", "n").checkpoint()

    held = held.join(files.where("oss_key = file"), "oss_key").select("file", "n", "line").checkpoint()
    spread = held.groupBy("line").agg(F.count("*").alias("files"))
    rarest = held.join(spread, "line").groupBy("file", "n").agg(F.min(F.struct("files", "line"))["line"].alias("line"))
    others = held.select(F.col("file").alias("larger"), F.col("n").alias("larger_n"), "line")
    pairs = rarest.join(others, "line").where("larger_n > n").select("file", "n", "larger")
    common = pairs.join(held.select("file", "line"), "file").join(others, ["larger", "line"])
    inside = common.groupBy("file", "larger", "n").agg(F.count("*").alias("common")).where("common = n").checkpoint()

    staying = inside.join(inside.select(F.col("file").alias("larger")), "larger", "left_anti")
    copies = staying.groupBy("file").agg(_shortest("larger").alias("copy_of"))
    itself = F.when(F.col("oss_key") != F.col("file"), F.col("file"))
    return files.join(copies, "file", "left").select("oss_key", F.coalesce("copy_of", itself).alias("copy_of"))
