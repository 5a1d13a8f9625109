"""Numeric column helpers: safe text parsing, NaN handling, half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction (or a
# leading-point fraction), optional exponent. Anything else is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_blanks(col: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_decimal(text: Column) -> Column:
    """The number a text holds, or NULL when it is not a plain decimal number.

    Guards the cast with a pattern, since a bare cast accepts forms such as
    '50d' or 'nan' that are not posted limits.
    """
    trimmed = strip_blanks(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def nan_to_null(col: Column) -> Column:
    """NULL in place of NaN, so that missing never compares as a large number."""
    return F.when(~F.isnan(col), col)


def round_half_even(col: Column, decimals: int = 0) -> Column:
    """Round to `decimals` places, halves to even, in the x*10^d, rint, /10^d form."""
    if decimals == 0:
        return F.rint(col)
    scale = float(10**decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def minmax_scale(value: Column, lo: Column, hi: Column) -> Column:
    """(v - lo)/(hi - lo), and 0.0 when the range is empty; NULL stays NULL."""
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        hi > lo, (value - lo) / (hi - lo)
    ).otherwise(F.lit(0.0))


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], keeping NULL as NULL (unlike greatest/least)."""
    return F.when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col)
