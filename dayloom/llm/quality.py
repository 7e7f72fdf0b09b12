"""Quality rules as a ledger: every rule is evaluated once and its failures are kept as bits.

The ledger holds measurements and one integer of failure bits for each document. A policy
is a versioned set of rules; applying it, or asking what each of its rules contributes, reads
the bits only and never the texts again.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.common import map_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@dataclass(frozen=True)
class Rule:
    """A named rule: `fails` is true for a document that breaks it; `bit` never changes."""

    bit: int
    name: str
    fails: str  # SQL over the measurements


RULES = (
    Rule(0, "few_words", "n_words < 10"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "short_words", "word_chars < 2 * n_words"),
    Rule(3, "long_words", "word_chars > 20 * n_words"),
    Rule(4, "symbols", "10 * n_symbols > n_words"),
    Rule(5, "repeated_lines", "2 * n_dup_lines > n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the set of rules that a document has to pass."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        bits = {r.name: r.bit for r in rules}
        return reduce(int.__or__, (1 << bits[name] for name in self.rules), 0)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(r.name for r in RULES))


def repeated_window_words(words: list[str], width: int = 5) -> int:
    """Words that lie in a window of `width` words found twice or more, the first one included."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), len("".join(words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_window_words(words), len(lines)


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failure bits of every whole text: id_col, MEASURES and failed_bits.

    A NULL text has no words, like an empty one. Repeated rows stay; other columns of docs
    are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            found = zip(*(measure(t.as_py()) for t in batch.column("text")), strict=True)
            return {"id": batch.column("id")} | {k: pa.array(v, pa.int64()) for k, v in zip(MEASURES, found, strict=True)}

        return step

    schema = f"id {dict(rows.dtypes)['id']}, " + ", ".join(f"{m} long" for m in MEASURES)
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules]
    return map_batches(rows, start, schema).withColumn("failed_bits", reduce(Column.bitwiseOR, bits)).withColumnRenamed("id", id_col)


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """True for ledger rows that break no rule of the policy."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask(rules))) == 0


def ablate(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy contributes: rule, n_failed, and n_only (documents that no
    other rule of the policy rejects, which would stay if the rule were dropped).

    Documents are first counted by their failure bits, of which there are few patterns.
    """
    chosen = [r for r in rules if r.name in policy.rules]
    broken = F.col("failed_bits").bitwiseAND(F.lit(policy.mask(rules)))
    patterns = ledger.groupBy(broken.alias("bits")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in chosen))).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("bits", "n", each)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )
