"""Derived model features, defined once for training, requests and streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskline.config import (
    FEATURES,
    HIGH_FREQUENCY_ABOVE,
    NIGHT_HOURS,
    PLACEHOLDER_AVG_FACTOR,
    PLACEHOLDER_COUNT,
)
from riskline.functions.rounding import round_half_away


def amount_to_avg_ratio(amount: Column, avg: Column) -> Column:
    """``amount / (avg + 1)``; null when either is null or the average is -1."""
    return F.when(avg == F.lit(-1.0), F.lit(None).cast("double")).otherwise(
        F.try_divide(amount.cast("double"), avg.cast("double") + F.lit(1.0))
    )


def is_night(hour: Column) -> Column:
    """1 when the hour is 0-5 or 23, else 0; null stays null."""
    return hour.isin(*NIGHT_HOURS).cast("int")


def high_frequency(count: Column) -> Column:
    """1 when more than five transactions in the last hour, else 0."""
    return (count > F.lit(HIGH_FREQUENCY_ABOVE)).cast("int")


def with_derived_features(df, amount="amount", hour="hour", count="tx_per_user_last_1h", avg="avg_amount_last_24h"):
    """Add ratio, night flag and high-frequency flag columns."""
    return (
        df.withColumn("amount_to_avg_ratio", amount_to_avg_ratio(F.col(amount), F.col(avg)))
        .withColumn("is_night", is_night(F.col(hour)))
        .withColumn("high_frequency", high_frequency(F.col(count)))
    )


def feature_array(prefix: str = "") -> Column:
    """The eight features as ``array<double>`` in model order; null if any is null."""
    cols = [F.col(prefix + name).cast("double") for name in FEATURES]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None).cast("array<double>")).otherwise(F.array(*cols))


def placeholder_history(amount: Column) -> tuple[Column, Column, Column]:
    """Stand-in history a stream sends without real history.

    Returns (amount rounded to cents, count 1, average 0.8 * amount rounded to
    cents), rounding halves away from zero.
    """
    return (
        round_half_away(amount, 2),
        F.lit(PLACEHOLDER_COUNT).cast("int"),
        round_half_away(amount * F.lit(PLACEHOLDER_AVG_FACTOR), 2),
    )
