"""Reports over the scored table: flagged rows, daily and per-user summaries, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.calendar import day_of_week, hour_of_day, utc_date
from riskline.functions.risk import is_missing

SCORED_COLUMNS = ["transaction_id", "user_id", "amount", "timestamp", "is_fraud", "ai_risk_score", "ml_is_anomaly"]


def filter_flagged(scored: DataFrame) -> DataFrame:
    """Rows whose stored flag is true (null flags drop out), with id, amount, score, flag."""
    return scored.where(F.col("ml_is_anomaly")).select("transaction_id", "amount", "ai_risk_score", "ml_is_anomaly")


def top_flagged(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scored flagged rows, ties by amount, id, user and time.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k merged
    once, so the table is never sorted as a whole.
    """
    flagged = scored.where(F.col("ml_is_anomaly"))
    return (
        flagged.orderBy(
            F.col("ai_risk_score").desc_nulls_last(),
            F.col("amount").desc_nulls_last(),
            F.col("transaction_id").asc_nulls_last(),
            F.col("user_id").asc_nulls_last(),
            F.col("timestamp").asc_nulls_last(),
        )
        .limit(k)
        .select("transaction_id", "amount", "ai_risk_score", "ml_is_anomaly")
    )


def _clean_sum(c):
    return F.sum(F.when(~is_missing(c), c))


def daily_risk_summary(scored: DataFrame) -> DataFrame:
    """Per UTC day of event time: rows, flagged, frauds, flagged frauds, mean score, amount."""
    rows = scored.where(F.col("timestamp").isNotNull())
    score = F.col("ai_risk_score")
    return rows.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("ml_is_anomaly")).alias("flagged"),
        F.count_if(F.col("is_fraud")).alias("frauds"),
        F.count_if(F.col("ml_is_anomaly") & F.col("is_fraud")).alias("flagged_frauds"),
        F.avg(F.when(~is_missing(score), score)).alias("mean_score"),
        _clean_sum(F.col("amount")).alias("amount_total"),
    )


def hourly_flag_rate(scored: DataFrame) -> DataFrame:
    """Flag and fraud rates per (UTC weekday, hour) of event time."""
    rows = scored.where(F.col("timestamp").isNotNull())
    ts = F.col("timestamp")
    return (
        rows.groupBy(day_of_week(ts).alias("day_of_week"), hour_of_day(ts).alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("ml_is_anomaly")).alias("flagged"),
            F.count_if(F.col("is_fraud")).alias("frauds"),
        )
        .withColumn("flag_rate", F.col("flagged") / F.col("rows"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("rows"))
    )


def score_calibration(scored: DataFrame) -> DataFrame:
    """Observed fraud rate per distinct stored score."""
    rows = scored.where(F.col("ai_risk_score").isNotNull() & F.col("is_fraud").isNotNull())
    return (
        rows.groupBy("ai_risk_score")
        .agg(F.count("*").alias("rows"), F.count_if(F.col("is_fraud")).alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("rows"))
    )


def keep_highest_score_per_id(scored: DataFrame) -> DataFrame:
    """One row per transaction id, the copy with the highest score; null ids all kept.

    A max over a struct led by the score is an ordinary aggregate, so the copies
    of a hot id are combined map-side before any shuffle.
    """
    cols = [c for c in SCORED_COLUMNS if c != "transaction_id"]
    with_id = scored.where(F.col("transaction_id").isNotNull())
    best = with_id.groupBy("transaction_id").agg(
        F.max(F.struct(F.col("ai_risk_score").alias("_score"), *[F.col(c) for c in cols])).alias("_b")
    ).select("transaction_id", *[F.col("_b." + c).alias(c) for c in cols])
    no_id = scored.where(F.col("transaction_id").isNull()).select(*SCORED_COLUMNS)
    return best.select(*SCORED_COLUMNS).unionByName(no_id)


def user_risk_profile(scored: DataFrame) -> DataFrame:
    """Per user: transactions, flagged, max score, frauds and total amount."""
    rows = keep_highest_score_per_id(scored.where(F.col("user_id").isNotNull()))
    score = F.col("ai_risk_score")
    return rows.groupBy("user_id").agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("ml_is_anomaly")).alias("flagged"),
        F.max(score).alias("max_score"),
        F.count_if(F.col("is_fraud")).alias("frauds"),
        _clean_sum(F.col("amount")).alias("amount_total"),
    )


def score_consistency_violations(scored: DataFrame) -> DataFrame:
    """Rows that break a rule of the scored table, with the first rule broken."""
    s, f, tid = F.col("ai_risk_score"), F.col("ml_is_anomaly"), F.col("transaction_id")
    scaled = s * 100.0
    rule = (
        F.when(s.isNotNull() & (F.isnan(s) | (s < 0) | (s > 1)), F.lit("score_out_of_range"))
        .when(s.isNotNull() & (F.abs(scaled - F.round(scaled, 0)) > 1e-9), F.lit("score_not_cents"))
        .when(s.isNull() != f.isNull(), F.lit("flag_mismatch"))
        .when(s.isNotNull() & (f != (s >= 0.5)), F.lit("flag_mismatch"))
        .when(tid.isNull() & s.isNotNull(), F.lit("missing_id"))
    )
    return scored.select("transaction_id", "ai_risk_score", "ml_is_anomaly", rule.alias("rule")).where(
        F.col("rule").isNotNull()
    )


def duplicate_transactions(scored: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, distinct scores, and whether copies differ.

    Copies differ exactly when the smallest and largest whole-row structs
    differ; Spark's ordering treats nulls and NaN as equal to themselves.
    """
    row = F.struct(*[F.col(c) for c in SCORED_COLUMNS])
    grouped = scored.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.col("ai_risk_score")).alias("distinct_scores"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "transaction_id", "copies", "distinct_scores", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")
    )
