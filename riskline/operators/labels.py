"""Bringing later fraud decisions into stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_decisions(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """``rows`` with ``is_fraud`` of the newest decision for their transaction id, where there is one.

    Decisions with a missing id, label or time don't count; of several the one
    decided last does, then the one that arrived last. Ids match as exact text.
    """
    whole = updates.where("transaction_id IS NOT NULL AND is_fraud IS NOT NULL AND decided_at IS NOT NULL")
    newest = whole.groupBy("transaction_id").agg(F.max(F.struct("decided_at", "update_id", "is_fraud")).alias("_newest"))
    joined = rows.join(newest, "transaction_id", "left").withColumn("is_fraud", F.coalesce("_newest.is_fraud", "is_fraud"))
    return joined.select(rows.columns)
