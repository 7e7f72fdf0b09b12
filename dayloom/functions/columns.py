"""Reusable column expressions.

All are compositions of pyspark.sql.functions, so they stay inside whole-stage
codegen; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s ]"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL for NULL, empty or whitespace-only text; the text otherwise."""
    c = col(c)
    return F.when(F.trim(F.regexp_replace(c, WS + "+", " ")) == "", F.lit(None)).otherwise(c)


def strip_ws(c) -> Column:
    """Trim any white space (tabs and newlines included) from both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def present(c) -> Column:
    """True when text is neither NULL nor empty."""
    c = col(c)
    return c.isNotNull() & (c != "")


def non_empty(c) -> Column:
    """The text when neither NULL nor empty, else NULL."""
    c = col(c)
    return F.when(present(c), c)


def visitor_id(user="prop_user_id", device="prop_device_id") -> Column:
    """Logged-in user, else device; NULL when neither is present."""
    return F.coalesce(non_empty(user), non_empty(device))


def platform(url="prop_url", os="prop_os") -> Column:
    """h5 for web pages, then iOS, then Android (android or harmony), else unknown."""
    o = F.lower(col(os))
    return (
        F.when(present(url), F.lit("h5"))
        .when(o == "ios", F.lit("iOS"))
        .when(o.isin("android", "harmony"), F.lit("Android"))
        .otherwise(F.lit("unknown"))
    )


def clean_id(c) -> Column:
    """Trim, strip runs of double quotes at both ends, trim again; empty or 'null' is NULL."""
    v = strip_ws(F.regexp_replace(strip_ws(c), r'^"+|"+$', ""))
    return F.when((v == "") | (v == "null"), F.lit(None)).otherwise(v)


def clean_sku(c) -> Column:
    """Like clean_id, also stripping backslashes; 'null' in any case is NULL."""
    v = strip_ws(F.regexp_replace(strip_ws(c), r'^["\\]+|["\\]+$', ""))
    return F.when((v == "") | (F.lower(v) == "null"), F.lit(None)).otherwise(v)


def url_host(c) -> Column:
    """Lower-cased host between '://' and the next '/', '?', '#' or ':'; NULL if none."""
    h = F.lower(F.regexp_extract(col(c), r"://([^/?#:]*)", 1))
    return F.when(col(c).isNull() | (h == ""), F.lit(None)).otherwise(h)


def ratio(num, den, scale: int = 4) -> Column:
    """num / den rounded half-up to `scale` decimals; 0 when den is 0 or NULL.

    The numerator is narrowed to decimal(28,9) and the denominator to
    decimal(19,0) so the quotient keeps 19 decimals before the single rounding.
    """
    n = col(num).cast("decimal(28,9)")
    d = col(den).cast("decimal(19,0)")
    q = F.round(n / d, scale)
    return F.when(d.isNull() | (d == 0), F.lit(0).cast("decimal(38,9)")).otherwise(q.cast("decimal(38,9)"))


def mature_ratio(num, den, day, offset: int, as_of, scale: int = 4) -> Column:
    """Retention rate: 0 for an empty cohort, NULL while day+offset > as_of-1, else ratio."""
    d = col(den)
    immature = F.date_add(col(day), offset) > F.date_sub(F.lit(as_of), 1)
    return (
        F.when(d.isNull() | (d == 0), F.lit(0).cast("decimal(38,9)"))
        .when(immature, F.lit(None).cast("decimal(38,9)"))
        .otherwise(ratio(num, den, scale))
    )


def item_key(product="product_code", post="post_code") -> Column:
    """'product:<code>' when a product is present, else 'post:<code>', else NULL."""
    return F.coalesce(
        F.when(present(product), F.concat(F.lit("product:"), col(product))),
        F.when(present(post), F.concat(F.lit("post:"), col(post))),
    )


def column_key(star="args_star", magazine="args_magazine", brand="args_brand", blogger="args_blogger") -> Column:
    """First present channel id, uncleaned, prefixed by its kind (the text null counts)."""
    return F.coalesce(
        *[
            F.when(present(c), F.concat(F.lit(p + ":"), col(c)))
            for p, c in (("star", star), ("magazine", magazine), ("brand", brand), ("kol", blogger))
        ]
    )


def epoch_millis_to_utc_wallclock(ms) -> Column:
    """Epoch milliseconds as a zone-less UTC wall clock, independent of the session zone.

    Values beyond year 9999 give NULL instead of an overflow error.
    """
    m = col(ms)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(F.abs(m) < F.lit(253402300799999), F.timestamp_add("MILLISECOND", m, epoch))
