"""Topic sources and sinks.

A topic is read either from Kafka or from a folder of files holding topic
rows (``msg_offset, msg_partition, published_at, value``); both give the same
columns, so every plan downstream is the same. Kafka needs its connector on
the cluster; the folder form works anywhere and is what the tests use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.schemas import TOPIC


@dataclass
class Topic:
    """Where a topic's messages come from.

    Either ``kafka_servers`` and ``topic`` (read from the latest offset on first
    start, tolerating offsets lost to retention), or ``path``: a folder of
    Parquet files in topic layout, optionally narrowed by ``glob``. A file
    micro-batch has one partition per file; ``spread`` redistributes each
    micro-batch over that many partitions so that parsing and scoring use
    every core (Kafka gets the same from ``min_partitions``).
    """

    path: str | None = None
    glob: str | None = None
    kafka_servers: str | None = None
    topic: str | None = None
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    spread: int | None = None
    options: dict = field(default_factory=dict)


def read_topic_stream(spark: SparkSession, src: Topic) -> DataFrame:
    """Stream of topic rows in the common topic layout."""
    if src.kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", src.kafka_servers)
            .option("subscribe", src.topic)
            .option("startingOffsets", "latest")
            .option("failOnDataLoss", "false")
        )
        if src.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", src.max_offsets_per_trigger)
        if src.min_partitions:
            reader = reader.option("minPartitions", src.min_partitions)
        for k, v in src.options.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("published_at"),
            F.col("value"),
        )
    reader = spark.readStream.schema(TOPIC)
    if src.glob:
        reader = reader.option("pathGlobFilter", src.glob)
    if src.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", src.max_files_per_trigger)
    for k, v in src.options.items():
        reader = reader.option(k, v)
    stream = reader.parquet(src.path)
    return stream.repartition(src.spread) if src.spread else stream


def read_topic(spark: SparkSession, src: Topic) -> DataFrame:
    """All messages of a topic as a batch DataFrame, in the same layout."""
    if src.kafka_servers:
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", src.kafka_servers)
            .option("subscribe", src.topic)
            .option("startingOffsets", "earliest")
            .load()
        )
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("published_at"),
            F.col("value"),
        )
    reader = spark.read.schema(TOPIC)
    if src.glob:
        reader = reader.option("pathGlobFilter", src.glob)
    return reader.parquet(src.path)


def publish(messages: DataFrame, target: Topic, acks: str = "1", retries: int = 3) -> None:
    """Write ``value`` rows as keyless messages to a Kafka topic or a folder.

    Kafka sends use ``acks`` and ``retries``; a send that keeps failing stops
    the job. ``delivery.mirror_topic`` reports failures and goes on instead.
    Publishing twice publishes twice.
    """
    if target.kafka_servers:
        (
            messages.select(F.col("value").cast("string").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.kafka_servers)
            .option("topic", target.topic)
            .option("kafka.acks", acks)
            .option("kafka.retries", str(retries))
            .save()
        )
        return
    messages.select("value").write.mode("append").text(target.path)
