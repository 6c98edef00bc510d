"""Jobs over the raw scoring and payment topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.calendar import day_of_week, hour_of_day, processing_day_of_week, processing_hour
from riskline.functions.features import placeholder_history
from riskline.operators import messages as ops
from riskline.session import run_folder
from riskline.sources.catalog import append_batch, read_committed
from riskline.sources.messages import decode_payments, decode_transactions, encode_messages
from riskline.sources.tables import read_table
from riskline.sources.topics import Topic, publish

TRANSACTION_FIELDS = ["transaction_id", "user_id", "amount", "timestamp", "is_fraud"]


def _txns(spark: SparkSession, root: str, keep=("msg_offset",)) -> DataFrame:
    return decode_transactions(read_table(spark, root, "txn_messages", spread=True), keep)


def _pays(spark: SparkSession, root: str, keep=("msg_offset",)) -> DataFrame:
    return decode_payments(read_table(spark, root, "pay_messages", spread=True), keep)


def decode_txn_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring-topic message as its five transaction fields."""
    return _txns(spark, root)


def decode_pay_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every payment-topic message as its eight payment fields."""
    return _pays(spark, root)


def dedupe_txn_messages(spark: SparkSession, root: str) -> DataFrame:
    """One decoded transaction per id: the earliest published copy."""
    return ops.keep_first(_txns(spark, root), "transaction_id").select("transaction_id", "msg_offset", *TRANSACTION_FIELDS[1:])


def dedupe_pay_messages(spark: SparkSession, root: str) -> DataFrame:
    """One decoded payment per id: the earliest published copy."""
    cols = ["seq", "timestamp", "amount", "category", "user_id", "currency", "status"]
    return ops.keep_first(_pays(spark, root), "id").select("id", "msg_offset", *cols)


def event_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """UTC hour and weekday (Sunday = 0) of each message's event time."""
    ts = F.col("timestamp")
    return _txns(spark, root).select("msg_offset", hour_of_day(ts).alias("hour"), day_of_week(ts).alias("day_of_week"))


def processing_clock_features(spark: SparkSession, root: str) -> DataFrame:
    """Hour and weekday of the wall clock when each message is processed (UTC).

    Scores built on these change when the topic is replayed; event-time
    features are the reproducible choice.
    """
    return _txns(spark, root).select(
        "msg_offset", processing_hour().alias("hour"), processing_day_of_week().alias("day_of_week")
    )


def placeholder_history_features(spark: SparkSession, root: str) -> DataFrame:
    """The stand-in history a scoring stream sends: count 1, average 0.8 * amount."""
    amount_2dp, count, avg = placeholder_history(F.col("amount"))
    return _txns(spark, root).select(
        "msg_offset",
        amount_2dp.alias("amount_2dp"),
        count.alias("tx_per_user_last_1h"),
        avg.alias("avg_amount_last_24h"),
    )


def quarantine_bad_txn_messages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Messages that cannot be scored as they stand, written to a quarantine table.

    Returns the listed rows as read back from the quarantine table.
    """
    decoded = decode_transactions(read_table(spark, root, "txn_messages", spread=True), object_flag=True)
    bad = ops.quarantine_reasons(decoded)
    target = quarantine or run_folder(spark, "quarantine")
    append_batch(bad, target)
    return read_committed(spark, target)


def message_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC publish day: how late messages arrive after their event."""
    return ops.lateness_by_publish_day(_txns(spark, root, keep=("msg_offset", "published_at")))


def payment_sequence_audit(spark: SparkSession, root: str) -> DataFrame:
    """Producer restarts and missing counter values on the payment topic."""
    return ops.sequence_runs(_pays(spark, root, keep=("msg_offset", "msg_partition")))


def payment_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily payments, failures and cents-exact amount per category and currency."""
    first = ops.keep_first(_pays(spark, root), "id")
    return ops.payment_daily_totals(first)


def approx_distinct_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per UTC event day, exact message counts."""
    return ops.distinct_users_daily(_txns(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of payment amounts per category."""
    return ops.amount_quantiles(_pays(spark, root))


def heavy_user_counts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty users with the most scoring messages."""
    return ops.heavy_users(_txns(spark, root), k)


def encode_txn_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each stored transaction as one JSON message of its five fields."""
    return encode_messages(read_table(spark, root, "scored_txns"), TRANSACTION_FIELDS)


def publish_txn_messages(spark: SparkSession, root: str, target: Topic | None = None) -> DataFrame:
    """Publish stored transactions as keyless JSON messages; return them as read back."""
    messages = encode_messages(read_table(spark, root, "scored_txns"), TRANSACTION_FIELDS)
    target = target or Topic(path=run_folder(spark, "published"))
    publish(messages, target)
    if target.kafka_servers:
        from riskline.sources.topics import read_topic

        return read_topic(spark, target).select(F.col("value").cast("string").alias("value"))
    return spark.read.text(target.path).select("value")


def watermark_drop_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Messages a stream would drop as late under watermark delays from 1 minute to 7 days."""
    return ops.watermark_drops(_txns(spark, root, keep=("msg_offset", "msg_partition", "published_at")))


def lost_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of messages that a stream skipped, per partition of the archived payment topic."""
    return ops.lost_offsets(read_table(spark, root, "pay_archive"))
