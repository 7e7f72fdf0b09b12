"""Secret scanning with a ledger of scanned contents.

Every version of every file is addressed by the SHA-256 of its text. The ledger says which
versions of which rules each content has been scanned with, and what they found. An update
scans only pairs that it lacks, and findings are joined back to all paths that hold the
content. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches count if their group `group` has `least` characters or more.

    Change `version` with the pattern: contents scanned by an older version are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # Greedy runs: one that is too short holds no match of this form either.
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}+"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    SecretRule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def find_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Places of a rule's matches, in characters from 0, the end excluded.

    The texts between matches and the matches themselves add up to the place of each match.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    sizes = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.length).alias("before"),
        F.transform(found, F.length).alias("own"),
        F.transform(value, F.length).alias("value"),
    )

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["before"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + x["own"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(
            (start + F.coalesce(x["own"], F.lit(0))).alias("at"),
            F.when(x["value"] >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    none = F.array().cast(SPANS)
    spans = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda x: x["spans"])
    return F.when(F.regexp_like(text, pattern), spans.cast(SPANS)).otherwise(none)


def content_key(text: Column) -> Column:
    """The address of a text; a NULL text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def update_ledger(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The ledger after scanning what it lacks of the contents in `versions`.

    One row for each content of versions or ledger: content, scanned (rule keys) and spans.
    Findings of rule versions that are no longer in `rules` are left out.
    """
    contents = versions.groupBy(content_key(F.col(text_col)).alias("content")).agg(F.first(F.coalesce(text_col, F.lit(""))).alias("text"))
    if ledger is None:
        known = contents.withColumns({"scanned": F.array().cast("array<string>"), "spans": F.array().cast(SPANS)})
    else:
        known = contents.join(ledger.select("content", "scanned", "spans"), "content", "full").withColumns(
            {"scanned": F.coalesce("scanned", F.array().cast("array<string>")), "spans": F.coalesce("spans", F.array().cast(SPANS))}
        )
    seen = {r: F.array_contains("scanned", r.key) for r in rules}
    due = {r: ~seen[r] & F.col("text").isNotNull() for r in rules}
    new = [F.when(due[r], find_spans(F.col("text"), r, i)).otherwise(F.array().cast(SPANS)) for i, r in enumerate(rules)]
    kept = F.flatten(F.array(*(F.when(seen[r], of_kinds(F.col("spans"), (r.kind,))).otherwise(F.array().cast(SPANS)) for r in rules)))
    return known.select(
        "content",
        F.array_compact(F.array(*(F.when(seen[r] | due[r], F.lit(r.key)) for r in rules))).alias("scanned"),
        F.array_sort(F.concat(*([] if ledger is None else [kept]), *new)).alias("spans"),
    )


def findings_by_path(versions: DataFrame, ledger: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of versions in a struct `row`, each with the spans found in its text.

    Give a stored ledger: Spark can then split the rows of a content that very many paths share.
    """
    found = ledger.where(F.size("spans") > 0).select("content", "spans")
    rows = versions.select(F.struct("*").alias("row"), content_key(F.col(text_col)).alias("content"))
    return rows.join(found, "content", "left").select("row", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every sorted span, or run of overlapping spans, replaced by a mark."""

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, start, step, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: reduce(Column.__or__, (s["kind"] == k for k in kinds)))
