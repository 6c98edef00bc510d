"""The history stream against the batch features and a plain count."""

from __future__ import annotations

import json

import pytest

from riskline.plans import history, streams
from riskline.session import run_folder
from riskline.sources.catalog import read_committed_table
from riskline.sources.topics import Topic
from riskline.streaming import jobs
from tests.test_streams import _split_topic

HOUR = 3_600_000


def _stream(spark, folder, sink):
    source = Topic(path=folder, max_files_per_trigger=1)
    jobs.history_scoring_stream(spark, source, sink, None, available_now=True, score=False).awaitTermination()
    return read_committed_table(spark, sink.name)


def test_one_batch_equals_the_batch_features(spark, sf001):
    def features(df):
        return {r["transaction_id"]: (r["tx_per_user_last_1h"], repr(r["avg_amount_last_24h"])) for r in df.collect()}

    got, expected = streams.user_history_stream(spark, sf001), history.user_history_features(spark, sf001)
    assert got.count() == expected.count()
    assert features(got) == features(expected)


def test_every_transaction_comes_out_once_over_several_batches(spark, sf001):
    live = run_folder(spark, "live-topic")
    sink = streams.fresh_sink(spark, "history_parts")
    for part in _split_topic(spark, sf001, 3):
        spark.read.parquet(part).coalesce(1).write.mode("append").parquet(live)
        got = _stream(spark, live, sink)
    ids = [r[0] for r in got.select("transaction_id").collect()]
    expected = {r[0] for r in history.user_history_features(spark, sf001).select("transaction_id").collect()}
    assert len(ids) == len(set(ids)) and set(ids) == expected


def test_late_and_repeated_messages(spark):
    # Made-up messages, (id, user, amount, hours since 2024-03-05 00:00 UTC), in three micro-batches.
    start = 1_709_596_800_000
    batches = [
        [("a", "u", 10.0, 1), ("b", "u", 20.0, 1.5), ("x", "v", 5.0, 1)],
        [("c", "u", 60.0, 25), ("b", "u", 20.0, 1.5), ("d", "u", 1.0, 400)],
        # "a" comes again with another day.
        [("e", "u", 40.0, 1.75), ("f", "u", 7.0, 26), ("a", "u", 10.0, 300)],
    ]
    live = run_folder(spark, "made-up-topic")
    sink = streams.fresh_sink(spark, "history_late")
    for number, rows in enumerate(batches):
        messages = [
            (10 * number + i, json.dumps({"transaction_id": t, "user_id": u, "amount": a, "timestamp": int(start + h * HOUR)}).encode())
            for i, (t, u, a, h) in enumerate(rows)
        ]
        df = spark.createDataFrame(messages, "msg_offset long, value binary")
        df.selectExpr("msg_offset", "0 AS msg_partition", "timestamp '2024-03-05' AS published_at", "value").coalesce(1).write.mode(
            "append"
        ).parquet(live)
        out = _stream(spark, live, sink)
    got = {r["transaction_id"]: (r["tx_per_user_last_1h"], r["avg_amount_last_24h"]) for r in out.collect()}
    assert out.count() == len(got) == 7
    assert got.pop("f") == (1, pytest.approx(60.0))  # the hour before excludes its lower bound
    assert got == {
        "a": (1, 10.0), "b": (2, 10.0), "x": (1, 5.0), "c": (1, 15.0), "d": (1, 1.0), "e": (3, 15.0),
    }
