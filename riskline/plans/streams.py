"""Streaming jobs run to completion over the topic tables of a data folder.

Each job streams a whole topic table with ``availableNow`` into a fresh table
below the session's scratch folder (``spark.checkpoint.dir``), with its own
checkpoint folder, and returns the committed table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskline.config import DEFAULT_MODEL_NAME
from riskline.plans.bundle import latest_bundle
from riskline.session import run_folder
from riskline.sources.catalog import read_committed, read_committed_table
from riskline.sources.topics import Topic
from riskline.streaming import jobs

NAMESPACE = "riskline_runs"


def fresh_sink(spark: SparkSession, label: str) -> jobs.Sink:
    """A new table and checkpoint folder for one run of a streaming job."""
    tag = uuid.uuid4().hex[:12]
    return jobs.Sink(
        name=f"{NAMESPACE}.{label}_{tag}",
        checkpoint=run_folder(spark, f"{label}-checkpoint"),
        location=run_folder(spark, f"{label}-table"),
    )


def table_pattern(root: str, name: str) -> str:
    """A pattern that only ``<root>/<name>.parquet`` matches.

    Streams take a plain path for a folder; a pattern may match a single file too.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def topic_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> Topic:
    """A topic stored as the file or the folder ``<root>/<name>.parquet``."""
    return Topic(path=table_pattern(root, name), max_files_per_trigger=max_files_per_trigger)


def txn_scoring_stream_rules(spark: SparkSession, root: str) -> DataFrame:
    """The scored table after streaming the whole scoring topic with the amount rule."""
    sink = fresh_sink(spark, "scored_rules")
    jobs.scoring_stream(spark, topic_table(spark, root, "txn_messages"), sink, bundle=None, available_now=True).awaitTermination()
    return read_committed(spark, sink.location)


def txn_scoring_stream_model(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """The scored table after streaming the whole scoring topic with the latest bundle."""
    bundle = latest_bundle(spark, root, model_name)
    sink = fresh_sink(spark, "scored_model")
    jobs.scoring_stream(spark, topic_table(spark, root, "txn_messages"), sink, bundle=bundle, available_now=True).awaitTermination()
    return read_committed(spark, sink.location)


def payment_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The payments table after streaming the whole payment topic."""
    sink = fresh_sink(spark, "payments")
    jobs.ingest_stream(spark, topic_table(spark, root, "pay_messages"), sink, available_now=True).awaitTermination()
    return read_committed(spark, sink.location)


def flag_rate_windows_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event-time window counts after streaming the whole scoring topic."""
    sink = fresh_sink(spark, "flag_windows")
    jobs.flag_rate_windows_stream(spark, topic_table(spark, root, "txn_messages"), sink, available_now=True,
                                  partitions=spark.sparkContext.defaultParallelism).awaitTermination()
    return jobs.current_windows(read_committed(spark, sink.location))


def score_predict_calls_stream(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Request replies after streaming all single requests, bundle loaded once at start."""
    bundle = latest_bundle(spark, root, model_name)
    sink = fresh_sink(spark, "request_replies")
    jobs.request_scoring_stream(spark, table_pattern(root, "predict_calls"), sink, bundle, available_now=True).awaitTermination()
    return read_committed(spark, sink.location)


def user_history_stream(spark: SparkSession, root: str) -> DataFrame:
    """History features of every transaction, from what the topic held when it arrived."""
    sink = fresh_sink(spark, "user_history")
    source = topic_table(spark, root, "txn_messages")
    jobs.history_scoring_stream(spark, source, sink, None, available_now=True, score=False).awaitTermination()
    return read_committed_table(spark, sink.name)


def txn_scoring_with_history_stream(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Transactions scored on the stream with real per-user history and the latest bundle."""
    bundle = latest_bundle(spark, root, model_name)
    sink = fresh_sink(spark, "history_scores")
    source = topic_table(spark, root, "txn_messages")
    jobs.history_scoring_stream(spark, source, sink, bundle, available_now=True).awaitTermination()
    return read_committed_table(spark, sink.name)


def scoring_source_breakdown(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Per UTC event day: messages scored by the model, by the amount rule, and not at all.

    A rising rule share means messages reach the scorer without the features
    the model needs, or the bundle in use is incomplete.
    """
    from pyspark.sql import functions as F

    from riskline.functions.calendar import utc_date
    from riskline.sources.messages import decode_transactions
    from riskline.sources.tables import read_table

    bundle = latest_bundle(spark, root, model_name)
    decoded = decode_transactions(read_table(spark, root, "txn_messages", spread=True), keep=())
    scored = jobs.score_transactions(spark, decoded, bundle, with_source=True)
    return scored.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("score_source") == "model").alias("model_scored"),
        F.count_if(F.col("score_source") == "rule").alias("rule_scored"),
        F.count_if(F.col("score_source").isNull()).alias("unscored"),
    )
