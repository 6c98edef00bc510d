"""Making the scorer callable from SQL as ``ai_model_predict``.

The rule form is a SQL function whose body Spark inlines into the plan. The
model form is a SQL function that derives the features from the amount and
the event time in SQL and hands them to one registered Arrow UDF, which
scales, walks both forests and blends; the SQL body then rounds to cents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskline.config import FOREST_WEIGHT, HIGH_FREQUENCY_ABOVE, ISOLATION_WEIGHT, NIGHT_HOURS
from riskline.operators.model import Bundle, Forest, forest_probability, isolation_raw

FUNCTION_NAME = "ai_model_predict"
FOREST_UDF_NAME = "riskline_bundle_risk"

# The amount rule: 0.75 above 5000, 0.45 above 2000, else 0.15; null for null or NaN.
RULE_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION_NAME}(amount DOUBLE) RETURNS DOUBLE RETURN
  CASE WHEN amount IS NULL OR isnan(amount) THEN NULL
       WHEN amount > 5000D THEN 0.75D
       WHEN amount > 2000D THEN 0.45D
       ELSE 0.15D END
"""

# Model form: amount and placeholder average rounded to cents, UTC hour and
# weekday (Sunday = 0) of the epoch-ms time, count 1; score rounded to cents.
MODEL_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION_NAME}(amount DOUBLE, ts BIGINT) RETURNS DOUBLE RETURN
  CASE WHEN amount IS NULL OR isnan(amount) OR ts IS NULL THEN NULL
       ELSE floor({FOREST_UDF_NAME}(
              round(amount, 2),
              CAST(CAST(pmod(ts, 86400000L) AS DOUBLE) / 3600000D AS INT),
              CAST(pmod(floor(CAST(ts AS DOUBLE) / 86400000D) + 4, 7) AS INT),
              1,
              round(amount * 0.8D, 2)) * 100D + 0.5D) / 100D END
"""


def register_rule_function(spark: SparkSession) -> None:
    """Register ``ai_model_predict(amount)`` as the amount rule for this session."""
    spark.sql(RULE_FUNCTION_SQL)


def bundle_risk(models: dict, amount, hour, day, count, avg) -> np.ndarray:
    """Blended risk (4 decimals, half-even) of raw request features; NaN where invalid."""
    amount, avg = np.asarray(amount, np.float64), np.asarray(avg, np.float64)
    hour, day, count = (np.asarray(x, np.float64) for x in (hour, day, count))
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(avg == -1, np.nan, amount / (avg + 1.0))
    night = np.isin(hour, NIGHT_HOURS).astype(np.float64)
    night[np.isnan(hour)] = np.nan
    frequent = (count > HIGH_FREQUENCY_ABOVE).astype(np.float64)
    frequent[np.isnan(count)] = np.nan
    x = np.column_stack([amount, hour, day, count, avg, ratio, night, frequent])
    z = (x - models["mean"]) / models["scale"]
    bad = np.isnan(z).any(axis=1)
    out = np.full(len(z), np.nan)
    if (~bad).any():
        good = z[~bad]
        rf = forest_probability(Forest(**models["rf"]), good)
        iso = np.clip(-isolation_raw(Forest(**models["iso"]), good), 0.0, 1.0)
        out[~bad] = np.rint((FOREST_WEIGHT * rf + ISOLATION_WEIGHT * iso) * 1e4) / 1e4
    return out


def register_model_function(spark: SparkSession, bundle: Bundle) -> None:
    """Register ``ai_model_predict(amount, timestamp)`` for this session.

    A complete bundle scores with the model; otherwise the two-argument
    function applies the amount rule.
    """
    if not bundle.complete:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION_NAME}(amount DOUBLE, ts BIGINT) RETURNS DOUBLE RETURN "
            "CASE WHEN amount IS NULL OR isnan(amount) THEN NULL WHEN amount > 5000D THEN 0.75D "
            "WHEN amount > 2000D THEN 0.45D ELSE 0.15D END"
        )
        return
    payload = spark.sparkContext.broadcast(
        {"mean": bundle.mean, "scale": bundle.scale, "rf": vars(bundle.forest), "iso": vars(bundle.isolation)}
    )

    @F.pandas_udf("double")
    def _risk(amount: pd.Series, hour: pd.Series, day: pd.Series, count: pd.Series, avg: pd.Series) -> pd.Series:
        cols = [s.to_numpy(dtype=np.float64, na_value=np.nan) for s in (amount, hour, day, count, avg)]
        risk = bundle_risk(payload.value, *cols)
        return pd.Series(risk).astype(object).where(~np.isnan(risk), None).astype("float64")

    spark.udf.register(FOREST_UDF_NAME, _risk)
    spark.sql(MODEL_FUNCTION_SQL)
