"""Compacting, appending to and catching up on tables that streams write."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from riskline.schemas import SCORED, TOPIC
from riskline.session import run_folder
from riskline.sources import catalog
from riskline.sources.topics import Topic
from riskline.streaming.backfill import backfill_missed
from riskline.streaming.jobs import Sink, scoring_stream


def message(offset, txn, amount=10.0, raw=None):
    # Made-up transactions; the topic writes NaN as a string.
    amount = "NaN" if amount != amount else amount
    value = raw if raw is not None else json.dumps({"transaction_id": txn, "user_id": "u", "amount": amount, "timestamp": 1709300000000 + offset}).encode()
    return (offset, 0, None, value)


@pytest.fixture
def topic(spark):
    """A topic folder, a function that publishes to it, and one that runs the scoring stream over what is new."""
    path = run_folder(spark, "topic")
    tag = uuid.uuid4().hex[:8]
    sink = Sink(f"tables_{tag}.scored", run_folder(spark, "checkpoint"), run_folder(spark, "scored"))

    def publish(*messages):
        spark.createDataFrame(messages, TOPIC).coalesce(1).write.mode("append").parquet(path)

    def run():
        scoring_stream(spark, Topic(path=path, max_files_per_trigger=1), sink, available_now=True).awaitTermination()

    return path, publish, run, sink.name


def ids(spark, name):
    return sorted(str(r[0]) for r in catalog.read_committed_table(spark, name).select("transaction_id").collect())


def test_compaction_keeps_every_row_and_the_stream_goes_on(spark, topic):
    _, publish, run, name = topic
    for i in range(6):
        publish(message(i, f"t{i}", float("nan") if i == 3 else 10.0), message(100 + i, None, raw=b"no json"))
    publish(message(200, "t1"))
    run()
    before = sorted(map(str, catalog.read_committed_table(spark, name).collect()))
    n_before = len(spark.table(name).inputFiles())
    assert catalog.compact_table(spark, name) < n_before
    assert sorted(map(str, spark.table(name).collect())) == before
    for i in range(12):
        publish(message(300 + i, f"later{i}"))
        run()
    assert ids(spark, name) == sorted([f"t{i}" for i in range(6)] + ["t1"] + ["None"] * 6 + [f"later{i}" for i in range(12)])
    catalog.compact_table(spark, name, file_bytes=1)
    assert len(ids(spark, name)) == 25


def test_a_failed_compaction_leaves_the_table_whole(spark, topic, monkeypatch):
    _, publish, run, name = topic
    publish(message(1, "a"))
    run()
    real, calls = catalog.read_committed_table, []

    def grows(session, table):
        calls.append(table)
        rows = real(session, table)
        return rows if len(calls) == 1 else rows.union(rows)

    monkeypatch.setattr(catalog, "read_committed_table", grows)
    with pytest.raises(RuntimeError, match="changed"):
        catalog.compact_table(spark, name)
    monkeypatch.undo()
    assert ids(spark, name) == ["a"]
    publish(message(2, "b"))
    run()
    assert ids(spark, name) == ["a", "b"]


def test_backfill_adds_what_is_missing_once(spark, topic):
    path, publish, run, name = topic
    publish(message(1, "a"), message(2, "a"), message(3, None, raw=b""))
    run()
    publish(message(9, "b", 9000.0), message(4, "b", 3000.0), message(5, "a"), message(6, "A"), message(7, None, raw=b"[1]"))
    messages = spark.read.schema(TOPIC).parquet(path)
    added = backfill_missed(spark, messages, name, None)
    assert added.columns == SCORED.names
    assert sorted((r.transaction_id, r.amount, r.ai_risk_score) for r in added.collect()) == [("A", 10.0, 0.15), ("b", 3000.0, 0.45)]
    assert ids(spark, name) == ["A", "None", "a", "a", "b"]
    assert backfill_missed(spark, messages, name, None).count() == 0
    assert ids(spark, name) == ["A", "None", "a", "a", "b"]


def test_backfill_completes_a_run_that_stopped_half_way(spark, topic, monkeypatch):
    path, publish, run, name = topic
    publish(message(1, "a"))
    run()
    publish(*(message(10 + i, f"m{i}") for i in range(20)))
    messages = spark.read.schema(TOPIC).parquet(path)
    import riskline.streaming.backfill as backfill

    def stops(rows, table):
        catalog.append_rows(rows.where(F.col("transaction_id") < "m15"), table)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(backfill, "append_rows", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            backfill_missed(spark, messages, name, None)
    backfill_missed(spark, messages, name, None)
    assert ids(spark, name) == sorted(["a", *(f"m{i}" for i in range(20))])
