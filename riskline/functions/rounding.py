"""The three rounding rules scores and amounts go through."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round the decimal value to ``digits`` places, halves away from zero.

    Used for amounts and the placeholder average before scoring.
    """
    return F.round(x, digits)


def round_half_even(x: Column, digits: int = 4) -> Column:
    """Round the scaled double half to even, as a model reply rounds its score."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_score_cents(x: Column) -> Column:
    """``floor(x * 100 + 0.5) / 100``: how a stored score is cut to two decimals.

    This differs from ``round(x, 2)`` on values such as 0.145, whose double is
    just below the half.
    """
    return F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)
