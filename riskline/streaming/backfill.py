"""Catching up on messages that a stopped stream never stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators.messages import keep_first
from riskline.operators.model import Bundle
from riskline.session import materialize
from riskline.sources.catalog import append_rows, read_committed_table
from riskline.sources.messages import decode_transactions
from riskline.streaming.jobs import score_transactions


def backfill_missed(spark: SparkSession, messages: DataFrame, name: str, bundle: Bundle | None) -> DataFrame:
    """Score the topic's transactions that the scored table ``name`` lacks, add them, and return them.

    Transactions are told apart by the exact text of their id, and the message
    with the smallest offset counts; messages without an id can't be matched
    and are left out. Stored rows stay as they are. A second run finds nothing
    to add, and one after a failed run adds what is still missing.
    """
    decoded = decode_transactions(messages).where(F.col("transaction_id").isNotNull())
    stored = read_committed_table(spark, name).select("transaction_id")
    # Dropping stored ids first leaves few rows to choose from and to score.
    missing = keep_first(decoded.join(stored, "transaction_id", "left_anti"), "transaction_id")
    scored = materialize(score_transactions(spark, missing, bundle), "missed-transactions")
    append_rows(scored, name)
    return scored
