"""Command-line entry points for the long-running jobs.

    spark-submit --py-files riskline.zip riskline/cli.py score-stream --topic-path s3://.../topic \\
        --table db.fraud_transactions --location s3://.../tables/fraud \\
        --checkpoint s3://.../checkpoints/fraud --bundle-root s3://.../bundles

    spark-submit --py-files riskline.zip riskline/cli.py ingest-stream --kafka-servers host:9092 \\
        --topic transactions --table db.payments --checkpoint s3://.../checkpoints/payments

    spark-submit --py-files riskline.zip riskline/cli.py history-stream --kafka-servers host:9092 \\
        --topic fraud-transactions --table db.history_scores --checkpoint s3://.../checkpoints/history \\
        --bundle-root s3://.../bundles --delay "6 hours" --state-partitions 400

    python -m riskline.cli train --labelled s3://.../training_rows --bundle-root s3://.../bundles

Streams run until stopped; with ``--available-now`` they drain what is there
and exit. Restarting with the same checkpoint resumes where the last run
committed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from riskline.config import DEFAULT_MODEL_NAME
from riskline.operators.model import Bundle, load_latest_bundle
from riskline.operators.registry import bundle_tables
from riskline.sources.topics import Topic
from riskline.streaming import jobs


def _topic(args) -> Topic:
    return Topic(
        path=args.topic_path,
        glob=args.topic_glob,
        kafka_servers=args.kafka_servers,
        topic=args.topic,
        max_files_per_trigger=args.max_files_per_trigger,
        max_offsets_per_trigger=args.max_offsets_per_trigger,
        min_partitions=args.min_partitions,
        spread=args.spread,
    )


def _bundle(spark: SparkSession, args) -> Bundle | None:
    if args.bundle_root:
        registry, nodes, scaler = bundle_tables(spark, args.bundle_root)
    elif args.model_tables:
        root = args.model_tables.rstrip("/")
        registry, nodes, scaler = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("model_versions", "forest_nodes", "scaler_stats"))
    else:
        return None
    return load_latest_bundle(spark, registry, nodes, scaler, args.model_name)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen stream or the training job."""
    parser = argparse.ArgumentParser(prog="riskline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("score-stream", "ingest-stream", "history-stream"):
        p = sub.add_parser(name)
        p.add_argument("--topic-path")
        p.add_argument("--topic-glob")
        p.add_argument("--kafka-servers")
        p.add_argument("--topic")
        p.add_argument("--max-files-per-trigger", type=int)
        p.add_argument("--max-offsets-per-trigger", type=int)
        p.add_argument("--min-partitions", type=int)
        p.add_argument("--spread", type=int)
        p.add_argument("--table", required=True)
        p.add_argument("--location")
        p.add_argument("--provider", default="parquet")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--trigger", default=jobs.DEFAULT_TRIGGER)
        p.add_argument("--available-now", action="store_true")
        if name in ("score-stream", "history-stream"):
            p.add_argument("--bundle-root")
            p.add_argument("--model-tables")
            p.add_argument("--model-name", default=DEFAULT_MODEL_NAME)
    t = sub.add_parser("train")
    t.add_argument("--labelled", required=True)
    t.add_argument("--bundle-root", required=True)
    t.add_argument("--model-name", default=DEFAULT_MODEL_NAME)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"riskline-{args.command}").getOrCreate()
    if args.command == "train":
        from riskline.plans.models import train_pipeline

        train_pipeline(spark, spark.read.parquet(args.labelled), args.bundle_root, args.model_name).show(truncate=False)
        return
    sink = jobs.Sink(args.table, args.checkpoint, args.location, args.provider)
    if args.command == "score-stream":
        query = jobs.scoring_stream(spark, _topic(args), sink, _bundle(spark, args), args.trigger, args.available_now)
    elif args.command == "history-stream":
        query = jobs.history_scoring_stream(
            spark, _topic(args), sink, _bundle(spark, args), trigger=args.trigger, available_now=args.available_now
        )
    else:
        query = jobs.ingest_stream(spark, _topic(args), sink, args.trigger, args.available_now)
    query.awaitTermination()


if __name__ == "__main__":
    main()
