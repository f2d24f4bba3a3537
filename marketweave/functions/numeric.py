"""Numeric cleaning: NaN and infinity to null, half-even rounding, casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  A lone "." is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_NUMBER_TEXT = r"^[0-9]+$"


def finite(col: Column) -> Column:
    """The value, or null when it is NaN or infinite."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def round_half_even(col: Column, places: int) -> Column:
    """Round the double value scaled by 10**places half to even, then unscale.

    0.125 -> 0.12 and 1.015 -> 1.01 at two places (1.015 * 100 is just under
    101.5 in binary), unlike ``round`` and ``bround`` on the decimal value.
    """
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def clean_price(col: Column, places: int = 2) -> Column:
    """Finite values rounded half to even; NaN and infinity become null."""
    return round_half_even(finite(col), places)


def to_volume(col: Column) -> Column:
    """Finite doubles truncated toward zero to a long; others null."""
    return finite(col).try_cast("long")


def parse_decimal(col: Column) -> Column:
    """The number in the trimmed text, or null when it is not decimal text."""
    t = F.trim(col)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_whole_number(col: Column) -> Column:
    """An int when the text is a whole decimal number, else null ('100%' -> null)."""
    return F.when(col.rlike(WHOLE_NUMBER_TEXT), col.try_cast("int"))


def safe_pct_change(current: Column, previous: Column) -> Column:
    """(current / previous - 1) * 100; null on a null operand or zero divisor."""
    return (F.try_divide(current, previous) - F.lit(1.0)) * F.lit(100.0)
