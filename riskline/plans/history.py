"""Jobs that derive and use real per-user history features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.config import DEFAULT_MODEL_NAME, FEATURES
from riskline.functions.calendar import day_of_week, has_date, hour_of_day
from riskline.functions.features import with_derived_features
from riskline.functions.risk import flag, is_missing
from riskline.operators.explain import explained_scores
from riskline.operators.history import user_history
from riskline.operators.lookback import highest_before
from riskline.operators.messages import keep_first
from riskline.operators.scoring import stored_score, with_model_parts
from riskline.plans.bundle import latest_bundle
from riskline.sources.messages import decode_payments, decode_transactions
from riskline.sources.tables import read_table


def history_input(spark: SparkSession, root: str) -> DataFrame:
    """Decoded transactions, one per id (earliest copy), with a user and an event time."""
    decoded = decode_transactions(read_table(spark, root, "txn_messages", spread=True))
    first = keep_first(decoded, "transaction_id")
    return first.where(F.col("user_id").isNotNull() & has_date(F.col("timestamp")))


def user_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Both history features for every transaction, from the same rows."""
    return user_history(history_input(spark, root)).select(
        "transaction_id", "user_id", "timestamp", "tx_per_user_last_1h", "avg_amount_last_24h"
    )


def user_tx_count_1h(spark: SparkSession, root: str) -> DataFrame:
    """The user's transactions in the hour up to and including each transaction."""
    return user_history_features(spark, root).select("transaction_id", "user_id", "timestamp", "tx_per_user_last_1h")


def user_avg_amount_24h(spark: SparkSession, root: str) -> DataFrame:
    """The user's mean amount over the 24 hours before each transaction."""
    return user_history_features(spark, root).select("transaction_id", "user_id", "timestamp", "avg_amount_last_24h")


def live_features(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated transactions with all eight model features from real history."""
    hist = user_history(history_input(spark, root))
    ts = F.col("timestamp")
    return with_derived_features(hist.withColumn("hour", hour_of_day(ts)).withColumn("day_of_week", day_of_week(ts)))


def txn_scoring_with_history_batch(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Score deduplicated transactions with real history and the latest bundle."""
    bundle = latest_bundle(spark, root, model_name)
    rows = live_features(spark, root)
    if bundle.complete:
        rows = with_model_parts(spark, rows, bundle)
    any_missing = F.lit(False)
    for f in FEATURES:
        any_missing = any_missing | is_missing(F.col(f).cast("double"))
    model_ok = F.lit(bundle.complete) & ~any_missing
    rf = F.when(model_ok, F.col("_rf")) if bundle.complete else F.lit(None).cast("double")
    raw = F.when(model_ok, F.col("_raw")) if bundle.complete else F.lit(None).cast("double")
    score = stored_score(rf, raw, F.col("amount"), use_model=bundle.complete)
    return rows.select(
        "transaction_id", "user_id", "timestamp", "tx_per_user_last_1h", "avg_amount_last_24h",
        score.alias("ai_risk_score"),
    ).withColumn("ml_is_anomaly", flag(F.col("ai_risk_score")))


def explain_risk_scores(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """What each feature added to the risk score of every transaction that the latest bundle can score.

    Without a complete bundle there is nothing to explain, and no row.
    """
    bundle = latest_bundle(spark, root, model_name)
    parts = [f"{name}_part" for name in ["base", *FEATURES, "isolation"]]
    if not bundle.complete:
        columns = ["transaction_id string", "risk_score double", *[f"{part} double" for part in parts]]
        return spark.createDataFrame([], ", ".join(columns))
    rows = live_features(spark, root)
    for f in FEATURES:
        rows = rows.where(~is_missing(F.col(f).cast("double")))
    return explained_scores(spark, rows.select("transaction_id", *FEATURES), bundle).select("transaction_id", "risk_score", *parts)


def feature_drift_report(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Live feature means and spreads against the latest bundle's training scaler."""
    bundle = latest_bundle(spark, root, model_name)
    if bundle.mean is None:
        raise ValueError(f"the latest {model_name} bundle has no scaler")
    rows = live_features(spark, root)
    ok = F.lit(True)
    for f in FEATURES:
        ok = ok & ~is_missing(F.col(f).cast("double"))
    stats = rows.where(ok).agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(FEATURES)],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(FEATURES)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f"m{i}").alias("live_mean"),
                F.col(f"s{i}").alias("live_std"),
                F.lit(float(bundle.mean[i])).alias("train_mean"),
                F.lit(float(bundle.scale[i])).alias("train_scale"),
            )
            for i, f in enumerate(FEATURES)
        ]
    )
    return stats.select(F.inline(entries)).withColumn(
        "shift", (F.col("live_mean") - F.col("train_mean")) / F.col("train_scale")
    )


def high_frequency_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose user made more than five transactions in the hour up to them."""
    from riskline.config import HIGH_FREQUENCY_ABOVE

    return user_history_features(spark, root).where(F.col("tx_per_user_last_1h") > HIGH_FREQUENCY_ABOVE).select(
        "transaction_id", "user_id", "timestamp", "tx_per_user_last_1h"
    )


def payment_user_risk(spark: SparkSession, root: str) -> DataFrame:
    """Every payment with the highest risk score its user had in the 24 hours up to it, and whether one was flagged."""
    payments = keep_first(decode_payments(read_table(spark, root, "pay_messages", spread=True)), "id")
    payments = payments.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select("id", "user_id", "timestamp", "amount")
    scored = read_table(spark, root, "scored_txns").where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", "timestamp",
        F.when(~is_missing(F.col("ai_risk_score")), F.col("ai_risk_score")).alias("max_risk_score"),
        F.col("ml_is_anomaly").alias("any_flagged"),
    )
    found = highest_before(payments, scored, ["max_risk_score", "any_flagged"])
    return found.withColumn("any_flagged", F.coalesce("any_flagged", F.lit(False)))
