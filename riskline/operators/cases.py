"""Grouping a user's flagged transactions into cases: runs of rows without a long pause.

Rows of one time bucket as wide as the longest pause always belong together.
So only each bucket's first and last time are put in order per user, a few
hundred small rows a year, and no task sorts a heavy user's transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.config import DAY_MS
from riskline.functions.risk import is_missing


def flagged_cases(scored: DataFrame, max_pause_ms: int = DAY_MS) -> DataFrame:
    """One row per user and case: its first and last time, transactions, highest score and total amount.

    A flagged row opens a new case when the user's previous one is more than
    ``max_pause_ms`` older. Copies of a transaction count once per case, with
    the largest amount; a row without an id counts for itself. Null and NaN
    scores and amounts are left out.
    """
    t = F.col("timestamp")
    bucket = F.expr(f"timestamp div {max_pause_ms}") - (t % max_pause_ms < 0).cast("long")
    rows = scored.where(F.col("ml_is_anomaly") & F.col("user_id").isNotNull() & t.isNotNull()).select(
        "user_id", "transaction_id", "timestamp", bucket.alias("_b"),
        *[F.when(~is_missing(F.col(c)), F.col(c)).alias(c) for c in ("ai_risk_score", "amount")],
    )

    spans = rows.groupBy("user_id", "_b").agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    by_time = Window.partitionBy("user_id").orderBy("_b")
    pause = F.try_subtract("_first", F.lag("_last").over(by_time))
    opens = F.when(F.coalesce(pause > max_pause_ms, F.lit(True)), F.col("_first"))
    spans = spans.withColumn("_opens", opens).select(
        "user_id", "_b", "_last", F.last("_opens", ignorenulls=True).over(by_time).alias("case_start")
    )

    # Copies are combined before the join, and again across the buckets of a case.
    copies = rows.groupBy("user_id", "_b", "transaction_id").agg(
        F.count("*").alias("_n"), F.max("ai_risk_score").alias("_score"), F.max("amount").alias("_largest"), F.sum("amount").alias("_sum")
    )
    no_id = F.col("transaction_id").isNull()
    transactions = copies.join(spans, ["user_id", "_b"]).groupBy("user_id", "case_start", "transaction_id").agg(
        F.max("_last").alias("_last"),
        F.max("_score").alias("_score"),
        F.when(no_id, F.sum("_n")).otherwise(1).alias("_n"),
        F.when(no_id, F.sum("_sum")).otherwise(F.max("_largest")).alias("_amount"),
    )
    return transactions.groupBy("user_id", "case_start").agg(
        F.max("_last").alias("case_end"),
        F.sum("_n").alias("transactions"),
        F.max("_score").alias("max_score"),
        F.sum("_amount").alias("amount_total"),
    )
