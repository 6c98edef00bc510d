"""Risk scoring of feature rows with a bundle, with the amount rule as fallback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.config import FEATURES
from riskline.functions.risk import blend_risk, clip_anomaly, flag, is_missing, rule_score
from riskline.functions.rounding import round_half_even, round_score_cents
from riskline.operators.model import Bundle, forest_scores, scaled_columns


def with_model_parts(spark: SparkSession, df: DataFrame, bundle: Bundle, prefix: str = "_") -> DataFrame:
    """Add ``<prefix>rf`` (forest probability) and ``<prefix>raw`` (isolation score).

    Expects the eight ``FEATURES`` columns. Null or NaN features give nulls;
    without a scaler both are null.
    """
    if bundle.mean is None:
        return df.withColumn(prefix + "rf", F.lit(None).cast("double")).withColumn(prefix + "raw", F.lit(None).cast("double"))
    z = scaled_columns(bundle, [F.col(f) for f in FEATURES])
    s = prefix + "s"
    return (
        df.withColumn(s, forest_scores(spark, bundle, z))
        .withColumn(prefix + "rf", F.col(s + ".rf_probability"))
        .withColumn(prefix + "raw", F.col(s + ".iso_raw"))
        .drop(s)
    )


def model_risk(rf: Column, raw: Column) -> Column:
    """Blended risk (4 decimals, half-even) from forest probability and raw isolation score."""
    return blend_risk(rf, clip_anomaly(raw))


def prediction_columns(rf: Column, raw: Column) -> list[Column]:
    """risk_score, is_anomaly, rf_fraud_probability, isolation_anomaly_score of a model reply."""
    risk = model_risk(rf, raw)
    return [
        risk.alias("risk_score"),
        flag(risk).alias("is_anomaly"),
        round_half_even(rf, 4).alias("rf_fraud_probability"),
        round_half_even(clip_anomaly(raw), 4).alias("isolation_anomaly_score"),
    ]


def stored_score(rf: Column, raw: Column, amount: Column, use_model: bool) -> Column:
    """Two-decimal stored score: the model's when it has one, else the amount rule.

    A null or NaN amount always gives null.
    """
    rule = rule_score(amount)
    if not use_model:
        return rule
    model = round_score_cents(model_risk(rf, raw))
    return F.when(is_missing(amount), F.lit(None).cast("double")).otherwise(F.coalesce(model, rule))
