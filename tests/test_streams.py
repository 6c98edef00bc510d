"""Streaming jobs equal their batch plans, and survive a stop and restart."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskline.plans import bundle as bundle_plans
from riskline.plans import requests as request_plans
from riskline.plans import streams
from riskline.session import run_folder
from riskline.sources.catalog import read_committed
from riskline.sources.messages import decode_payments, decode_transactions
from riskline.sources.tables import read_table
from riskline.sources.topics import Topic
from riskline.streaming import jobs


def multiset(df):
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def latest(spark, sf001):
    return bundle_plans.latest_bundle(spark, sf001)


def test_rule_stream_equals_batch(spark, sf001):
    got = streams.txn_scoring_stream_rules(spark, sf001)
    batch = jobs.score_transactions(spark, decode_transactions(read_table(spark, sf001, "txn_messages"), keep=()), None)
    assert got.count() == read_table(spark, sf001, "txn_messages").count()
    assert multiset(got) == multiset(batch)


def test_model_stream_equals_batch(spark, sf001, latest):
    got = streams.txn_scoring_stream_model(spark, sf001)
    batch = jobs.score_transactions(spark, decode_transactions(read_table(spark, sf001, "txn_messages"), keep=()), latest)
    assert multiset(got) == multiset(batch)
    scores = [r[0] for r in got.select("ai_risk_score").collect() if r[0] is not None]
    assert all(0.0 <= s <= 1.0 for s in scores)


def test_payment_ingest_equals_decode(spark, sf001):
    got = streams.payment_ingest_stream(spark, sf001)
    batch = decode_payments(read_table(spark, sf001, "pay_messages"), keep=())
    assert multiset(got) == multiset(batch)


def test_flag_windows_equal_batch_counts(spark, sf001):
    got = streams.flag_rate_windows_stream(spark, sf001)
    rows = decode_transactions(read_table(spark, sf001, "txn_messages")).where(F.col("timestamp").isNotNull())
    batch = rows.groupBy(F.window(F.timestamp_millis("timestamp"), "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.expr("amount > 5000 AND NOT isnan(amount)")).alias("flagged"),
        F.count_if(F.expr("amount > 2000 AND NOT isnan(amount)")).alias("large"),
        F.count_if(F.col("is_fraud")).alias("frauds"),
    )
    assert multiset(got) == multiset(batch)


def test_request_stream_equals_batch(spark, sf001):
    got = streams.score_predict_calls_stream(spark, sf001)
    batch = request_plans.score_predict_calls(spark, sf001)
    assert multiset(got) == multiset(batch)


def _split_topic(spark, sf001, parts):
    """Write the scoring topic as ``parts`` files ordered by offset; return their paths."""
    folder = run_folder(spark, "topic-parts")
    topic = read_table(spark, sf001, "txn_messages")
    bounds = topic.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        topic.where((F.col("msg_offset") >= lo + i * step) & (F.col("msg_offset") < lo + (i + 1) * step)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stop_and_resume_adds_every_message_once(spark, sf001, latest):
    parts = _split_topic(spark, sf001, 3)
    live = run_folder(spark, "live-topic")
    sink = streams.fresh_sink(spark, "restart")
    src = Topic(path=live, max_files_per_trigger=1)
    # Two files arrive, the stream drains them and stops.
    for i in (0, 1):
        spark.read.parquet(parts[i]).write.mode("append").parquet(live)
    jobs.scoring_stream(spark, src, sink, bundle=latest, available_now=True).awaitTermination()
    first = read_committed(spark, sink.location).count()
    # A third file arrives; the restarted stream picks up only the new one.
    spark.read.parquet(parts[2]).write.mode("append").parquet(live)
    jobs.scoring_stream(spark, src, sink, bundle=latest, available_now=True).awaitTermination()
    # A restart with nothing new adds nothing.
    jobs.scoring_stream(spark, src, sink, bundle=latest, available_now=True).awaitTermination()
    got = read_committed(spark, sink.location)
    total = read_table(spark, sf001, "txn_messages")
    assert 0 < first < total.count()
    assert got.count() == total.count()
    batch = jobs.score_transactions(spark, decode_transactions(total, keep=()), latest)
    assert multiset(got) == multiset(batch)


def test_windows_resume_without_double_counting(spark, sf001):
    parts = _split_topic(spark, sf001, 3)
    live = run_folder(spark, "live-topic")
    sink = streams.fresh_sink(spark, "windows_restart")
    src = Topic(path=live, max_files_per_trigger=1)
    for i in (0, 1):
        spark.read.parquet(parts[i]).write.mode("append").parquet(live)
    jobs.flag_rate_windows_stream(spark, src, sink, available_now=True).awaitTermination()
    spark.read.parquet(parts[2]).write.mode("append").parquet(live)
    jobs.flag_rate_windows_stream(spark, src, sink, available_now=True).awaitTermination()
    got = jobs.current_windows(read_committed(spark, sink.location))
    rows = decode_transactions(read_table(spark, sf001, "txn_messages")).where(F.col("timestamp").isNotNull())
    batch = rows.groupBy(F.window(F.timestamp_millis("timestamp"), "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.expr("amount > 5000 AND NOT isnan(amount)")).alias("flagged"),
        F.count_if(F.expr("amount > 2000 AND NOT isnan(amount)")).alias("large"),
        F.count_if(F.col("is_fraud")).alias("frauds"),
    )
    assert multiset(got) == multiset(batch)


def test_request_stream_resumes(spark, sf001, latest):
    calls = read_table(spark, sf001, "predict_calls")
    live = run_folder(spark, "live-calls")
    half = calls.agg(F.expr("percentile(call_id, 0.5)")).first()[0]
    calls.where(F.col("call_id") <= half).write.parquet(f"{live}/a")
    sink = streams.fresh_sink(spark, "calls_restart")
    jobs.request_scoring_stream(spark, live + "/*", sink, latest, available_now=True).awaitTermination()
    calls.where(F.col("call_id") > half).write.parquet(f"{live}/b")
    jobs.request_scoring_stream(spark, live + "/*", sink, latest, available_now=True).awaitTermination()
    got = read_committed(spark, sink.location)
    assert got.count() == calls.count() == got.select("call_id").distinct().count()
    assert multiset(got) == multiset(request_plans.score_predict_calls(spark, sf001))


def test_scoring_source_breakdown(spark, sf001, latest):
    got = streams.scoring_source_breakdown(spark, sf001).collect()
    total = read_table(spark, sf001, "txn_messages").count()
    assert sum(r["messages"] for r in got) == total
    assert all(r["messages"] == r["model_scored"] + r["rule_scored"] + r["unscored"] for r in got)
    scored = jobs.score_transactions(spark, decode_transactions(read_table(spark, sf001, "txn_messages"), keep=()), latest, with_source=True)
    # Rows without an event time fall back to the rule; rows without an amount are not scored.
    assert scored.where(F.col("timestamp").isNull() & F.col("amount").isNotNull() & ~F.isnan("amount")).where(
        F.col("score_source") != "rule").count() == 0
    assert scored.where((F.col("score_source") == "model") != F.col("ai_risk_score").isNotNull() & F.col("timestamp").isNotNull()
                        & F.col("amount").isNotNull() & ~F.isnan("amount")).count() == 0


def test_windows_into_a_catalog_table_without_location(spark, sf001):
    kept = streams.fresh_sink(spark, "windows_managed")
    sink = jobs.Sink(kept.name, kept.checkpoint)
    jobs.flag_rate_windows_stream(spark, streams.topic_table(spark, sf001, "txn_messages"), sink, available_now=True,
                                  partitions=4).awaitTermination()
    got = jobs.current_windows(spark.table(sink.name)).collect()
    assert sorted(got) == sorted(streams.flag_rate_windows_stream(spark, sf001).collect())
