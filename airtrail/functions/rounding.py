"""Exact one-decimal percentages of counts.

Shares of visit counts are rounded with integer arithmetic so the result never
depends on floating-point representation: ``100 * part / whole`` is first
scaled to tenths, then rounded by one of two rules and returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _tenths(part: Column, whole: Column) -> tuple[Column, Column]:
    scaled = part.cast("long") * F.lit(1000)
    whole = whole.cast("long")
    remainder = F.pmod(scaled, whole)
    quotient = ((scaled - remainder) / whole).cast("long")
    return quotient, remainder


def share_pct_half_up(part: Column, whole: Column) -> Column:
    """100*part/whole to one decimal, halves away from zero (1 of 16 -> 6.3)."""
    quotient, remainder = _tenths(part, whole)
    rounded = F.when(remainder * 2 >= whole, quotient + 1).otherwise(quotient)
    return F.when(whole > 0, rounded / F.lit(10.0))


def share_pct_half_even(part: Column, whole: Column) -> Column:
    """100*part/whole to one decimal, halves to even (1 of 16 -> 6.2)."""
    quotient, remainder = _tenths(part, whole)
    up = (remainder * 2 > whole) | ((remainder * 2 == whole) & (F.pmod(quotient, F.lit(2)) == 1))
    rounded = F.when(up, quotient + 1).otherwise(quotient)
    return F.when(whole > 0, rounded / F.lit(10.0))
