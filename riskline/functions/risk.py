"""Risk scores: the amount rule, the model blend and the anomaly flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskline.config import (
    FLAG_THRESHOLD,
    FOREST_WEIGHT,
    ISOLATION_WEIGHT,
    RULE_BASE_SCORE,
    RULE_TIERS,
)
from riskline.functions.rounding import round_half_even


def is_missing(x: Column) -> Column:
    """True when a double is null or NaN (NaN compares above every number)."""
    return x.isNull() | F.isnan(x)


def rule_score(amount: Column) -> Column:
    """Amount rule: 0.75 above 5000, 0.45 above 2000, else 0.15; null for null/NaN."""
    expr = F.when(is_missing(amount), F.lit(None).cast("double"))
    for bound, score in RULE_TIERS:
        expr = expr.when(amount > F.lit(bound), F.lit(score))
    return expr.otherwise(F.lit(RULE_BASE_SCORE))


def flag(score: Column, threshold: float = FLAG_THRESHOLD) -> Column:
    """``score >= threshold``; null when the score is null."""
    return score >= F.lit(threshold)


def clip_anomaly(raw: Column) -> Column:
    """Isolation part of the risk: ``-raw`` clipped to [0, 1]; null stays null."""
    return F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), -raw))
    )


def blend_risk(rf_probability: Column, isolation_score: Column) -> Column:
    """``0.7 * forest + 0.3 * isolation``, rounded half-even to 4 decimals."""
    return round_half_even(
        F.lit(FOREST_WEIGHT) * rf_probability + F.lit(ISOLATION_WEIGHT) * isolation_score, 4
    )
