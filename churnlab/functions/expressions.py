"""Column expressions shared by the operators.

Everything here builds a JVM-side Spark ``Column``; none of it runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed of every keyed draw: a draw for salt s and key k hashes the text '42:<s>:<k>'.
HASH_SEED = 42
# A keyed hash keeps the first 13 hex digits (52 bits) of the md5, so h / 2**52 lies in [0, 1).
HASH_HEX_DIGITS = 13
HASH_SPAN = float(2**52)

# A decimal number as text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Customer keys are four digits, a dash and five capital letters.
CUSTOMER_ID_PATTERN = r"^[0-9]{4}-[A-Z]{5}\z"
CUSTOMER_ID_LENGTH = 10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_hash(salt: str, key: str | Column) -> Column:
    """52-bit integer from md5('42:<salt>:<key>'), identical in Spark and DuckDB.

    Draws made from it depend only on the key, never on partitioning or row order.
    """
    text = F.concat(F.lit(f"{HASH_SEED}:{salt}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, HASH_HEX_DIGITS), 16, 10).cast("bigint")


def uniform(salt: str, key: str | Column) -> Column:
    """Uniform draw in [0, 1) from the keyed hash."""
    return keyed_hash(salt, key) / F.lit(HASH_SPAN)


def join_key(*parts: str | Column) -> Column:
    """Join several key parts with '|' so that they hash as one key."""
    return F.concat_ws("|", *[_col(p).cast("string") for p in parts])


def is_blank(c: str | Column) -> Column:
    """True when text is NULL, empty or made only of ASCII spaces."""
    c = _col(c)
    return c.isNull() | c.rlike("^ *\\z")


def parse_decimal(c: str | Column) -> Column:
    """Text trimmed of spaces and read as a decimal number; NULL when blank or not a number.

    Never raises, also with ANSI mode on.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def normalize_key(c: str | Column) -> Column:
    """Feed keys arrive with stray spaces or in lower case; match them trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def rate_half_up(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """num / den rounded half-up to ``digits`` places from the exact fraction.

    Integer arithmetic avoids the double-rounding of round(num / den, 2): 29 / 200 gives 0.15.
    """
    scale = 10**digits
    n, d = _col(num).cast("long"), _col(den).cast("long")
    return F.when(
        d > 0, F.floor((F.lit(2 * scale) * n + d) / (F.lit(2) * d)) / F.lit(float(scale))
    )


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def plain_number_text(c: str | Column) -> Column:
    """A number as its shortest plain decimal text: no exponent, no trailing zeros."""
    as_dec = _col(c).cast("decimal(38,12)").cast("string")
    trimmed = F.regexp_replace(as_dec, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")
