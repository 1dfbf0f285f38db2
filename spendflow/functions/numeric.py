"""Money parsing and exact cent rounding.

Money is DECIMAL(18,2).  Statistics that must be rounded to two decimals
("halves to even" on the exact value) are computed from integer cents so that
the rounding sees an exact rational: a ratio p/q of integers is divided once in
double precision (correctly rounded, so exact halves stay exact) and then
``rint`` rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip(text: Column) -> Column:
    """Without Unicode white space (tabs and no-break spaces included) at the ends."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def parse_money(text: Column) -> Column:
    """Text to DECIMAL(18,2); empty, null or non-plain text (``1,234.50``, ``n/a``) gives NULL."""
    t = strip(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(MONEY))


def cents(amount: Column) -> Column:
    """DECIMAL(18,2) money to exact integer cents (BIGINT)."""
    return (amount * 100).cast("bigint")


def from_cents(c: Column) -> Column:
    """Integer cents back to DECIMAL(18,2)."""
    return (c.cast("decimal(38,0)") / 100).cast(MONEY)


def round_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """r(scale * num / den): two decimals, halves to even, for integer num and den."""
    return F.rint(F.lit(100.0 * scale) * num.cast("double") / den.cast("double")) / 100.0


def round_cents(c: Column) -> Column:
    """A value in cents (double) to the nearest cent, halves to even, as a money double."""
    return F.rint(c) / 100.0


def no_negative_zero(x: Column) -> Column:
    """Turn -0.0 into 0.0 so equal values hash and compare alike."""
    return x + F.lit(0.0)
