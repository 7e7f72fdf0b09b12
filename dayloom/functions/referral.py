"""Referral (share) code decoding as native column expressions.

A code whose first character is '6' carries a base-62 number (digits, A-Z,
a-z); any other code is base 64, padding optional, URL-safe letters accepted.
The decoded bytes, left-padded with zeros to 8, are read as a signed
big-endian 64-bit integer, XORed with a mask and printed in decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col, strip_ws

# Base-62 digits in value order.
BASE62_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# Longest base-62 body that still fits decimal(38,0).
MAX_BASE62_DIGITS = 21

_TWO_64 = "18446744073709551616"


def _base62_value(body: Column) -> Column:
    """decimal(38,0) value of a valid base-62 body."""
    chars = F.filter(F.split(body, ""), lambda x: x != "")
    zero = F.lit(0).cast("decimal(38,0)")
    return F.aggregate(
        chars,
        zero,
        lambda acc, x: (acc * F.lit(62) + (F.instr(F.lit(BASE62_DIGITS), x) - 1)).cast("decimal(38,0)"),
    )


def _hex_of_decimal(n: Column) -> Column:
    """Upper-case hex digits of a non-negative decimal(38,0) below 2**126."""
    two64 = F.lit(_TWO_64).cast("decimal(38,0)")
    hi = F.call_function("div", n, two64)  # whole division: `/` would round
    lo = (n - hi.cast("decimal(38,0)") * two64).cast("decimal(38,0)")
    lo_hex = F.conv(lo.cast("string"), 10, 16)
    return F.when(hi > 0, F.concat(F.hex(hi), F.lpad(lo_hex, 16, "0"))).otherwise(lo_hex)


def _head_as_signed(hexdigits: Column) -> Column:
    """First 8 bytes (after left-padding to 8) of a byte string given as hex, as a signed long."""
    even = F.when(F.length(hexdigits) % 2 == 1, F.concat(F.lit("0"), hexdigits)).otherwise(hexdigits)
    head = F.when(F.length(even) < 16, F.lpad(even, 16, "0")).otherwise(F.substring(even, 1, 16))
    return F.conv(head, 16, -10).cast("bigint")


def referral_user_id(code, mask: int) -> Column:
    """Decode a share code to the inviting user's id as decimal text; NULL when undecodable."""
    s = strip_ws(col(code))
    is62 = F.substring(s, 1, 1) == "6"
    body62 = F.substring(s, 2, 1 << 20)
    ok62 = body62.rlike("^[0-9A-Za-z]*$") & (F.length(body62) <= MAX_BASE62_DIGITS)
    value62 = _base62_value(F.when(is62 & ok62, body62))
    long62 = _head_as_signed(_hex_of_decimal(value62))

    b64 = F.translate(s, "-_", "+/")
    core = F.regexp_replace(b64, "=+$", "")
    pads = F.length(b64) - F.length(core)
    ok64 = (
        core.rlike("^[A-Za-z0-9+/]*$")
        & (F.length(core) % 4 != 1)
        & (pads <= 2)
        & ((pads == 0) | (F.length(b64) % 4 == 0))
    )
    padded = F.rpad(core, (F.ceil(F.length(core) / 4) * 4).cast("int"), "=")
    long64 = _head_as_signed(F.hex(F.unbase64(F.when(~is62 & ok64, padded))))

    decoded = F.when(is62, F.when(ok62, long62)).otherwise(F.when(ok64, long64))
    return F.when(s.isNull() | (s == ""), F.lit(None).cast("string")).otherwise(
        decoded.bitwiseXOR(F.lit(mask).cast("bigint")).cast("string")
    )
