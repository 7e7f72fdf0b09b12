"""Parsing of item-list arguments (products, posts) held as JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import col, strip_ws

# Elements of a flat JSON array: a quoted text, or anything else up to a comma.
JSON_TOKEN = r'"(?:[^"\\]|\\.)*"|[^\s,\[\]"]+'


def _trimmed(s: Column) -> Column:
    return F.when(s == "null", s).otherwise(strip_ws(s))


def _parsed(t: Column) -> Column:
    """The parse of trimmed text as JSON; NULL unless it starts with '['."""
    return F.try_parse_json(F.when(t.startswith("["), t))


def _from_staged(s: Column, t: Column, parsed: Column) -> Column:
    empty = s.isNull() | (t == "") | (t == "null") | (t == "[]")
    is_arr = t.startswith("[")
    # Elements are looked at only where a second bracket can open one.
    inner = F.exists(F.try_variant_get(parsed, "$", "array<variant>"), lambda e: F.schema_of_variant(e).rlike("^(ARRAY|OBJECT)"))
    nested = F.when((F.locate("[", t, 2) > 0) | t.contains("{"), inner).otherwise(F.lit(False))
    bad = is_arr & ~empty & (parsed.isNull() | nested)
    plain = F.try_variant_get(parsed, "$", "array<string>")
    # A variant holds 1.50 as 1.5; where such numbers can occur, they are taken from the text.
    tokens = F.regexp_extract_all(t, F.lit(JSON_TOKEN), F.lit(0))
    written = F.zip_with(plain, tokens, lambda v, token: F.when(token.rlike("^-?[0-9]"), token).otherwise(v))
    from_arr = F.when(parsed.isNotNull() & ~nested & t.rlike("[0-9][.eE]"), written).otherwise(plain)
    quoted = s.startswith('"') & s.endswith('"') & (F.length(s) >= 2)
    one = F.when(quoted, F.substring(s, F.lit(2), F.length(s) - 2)).otherwise(s)
    empty_arr = F.array().cast("array<string>")
    items = (
        F.when(empty | bad, empty_arr)
        .when(is_arr, F.array_distinct(from_arr))
        .otherwise(F.array(one))
    )
    return F.struct(items.alias("items"), bad.alias("bad"))


def item_list(c) -> Column:
    """struct(items array<string>, bad boolean) for one JSON-text argument.

    NULL, blank, null and [] give an empty list. Text starting with '[' is a
    JSON array whose elements become text (strings unquoted, numbers as
    written); nested arrays or objects, or an invalid array, make it bad. Any
    other value is one item, less one pair of enclosing quotes. Repeats are
    removed keeping first-seen order.
    """
    t = _trimmed(col(c))
    return _from_staged(col(c), t, _parsed(t))


def with_item_list(df: DataFrame, source: str, name: str) -> DataFrame:
    """Add column `name` = item_list(source), parsing the JSON text once per row.

    The trimmed text and its parse are projected first, so the
    optimizer keeps them as columns instead of re-parsing the text for each
    place the array is used (the list functions run interpreted).
    """
    text, parsed = f"_{name}_text", f"_{name}_parsed"
    staged = df.withColumn(text, _trimmed(F.col(source))).withColumn(parsed, _parsed(F.col(text)))
    return staged.withColumn(name, _from_staged(F.col(source), F.col(text), F.col(parsed))).drop(text, parsed)
