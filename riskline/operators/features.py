"""Model feature rows from labelled training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.config import REQUEST_FIELDS
from riskline.functions.features import feature_array, with_derived_features


def model_features(rows: DataFrame) -> DataFrame:
    """Add ratio, night flag, high-frequency flag and the ``features`` array."""
    return with_derived_features(rows).withColumn("features", feature_array())


def is_usable() -> Column:
    """Whether a row's five input features are all present and its average is not -1."""
    ok = F.lit(True)
    for name in REQUEST_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return ok & F.coalesce(F.col("avg_amount_last_24h") != -1, F.lit(False))


def usable_rows(rows: DataFrame) -> DataFrame:
    """Rows that a model can be trained on or score."""
    return rows.where(is_usable())


def training_input_checks(rows: DataFrame) -> DataFrame:
    """One row of data-quality counts of labelled rows before training."""
    any_null = F.lit(False)
    for name in REQUEST_FIELDS:
        any_null = any_null | F.col(name).isNull()
    bad_avg = F.coalesce(F.col("avg_amount_last_24h") == -1, F.lit(False))
    usable = ~any_null & ~bad_avg
    out_of_range = (
        ~F.col("hour").between(0, 23)
        | ~F.col("day_of_week").between(0, 6)
        | (F.col("tx_per_user_last_1h") < 0)
        | (F.col("amount") < 0)
    )
    # Identical rows are grouped first (a map-side-combined count), so one pass
    # over the groups gives every count, weighted by copies, and the number
    # of distinct rows.
    grouped = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    copies = F.col("_copies")
    weighted = lambda cond: F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("bigint")
    return grouped.agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("rows"),
        weighted(any_null).alias("null_feature_rows"),
        weighted(bad_avg).alias("bad_average_rows"),
        (F.coalesce(F.sum(copies), F.lit(0)) - F.count("*")).cast("bigint").alias("repeated_rows"),
        weighted(usable).alias("usable_rows"),
        weighted(usable & (F.col("is_fraud") == 1)).alias("frauds"),
        weighted(usable & out_of_range).alias("out_of_range_rows"),
    )

