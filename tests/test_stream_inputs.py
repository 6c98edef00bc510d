"""Streams over topics kept as folders, and messages with impossible times."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskline.operators import model
from riskline.plans import history, messages, models, streams
from riskline.session import run_folder
from riskline.sources.tables import read_table


@pytest.fixture(scope="module")
def folder_root(spark, data_root) -> str:
    """The topics as folders of several part files, with two made-up messages from impossible times."""
    source, root = str(data_root / "sf0.001"), run_folder(spark, "folders")
    for name in ("txn_messages", "pay_messages"):
        topic = read_table(spark, source, name)
        odd = [(10**12 + i, f'{{"transaction_id":"t{i}","user_id":"u","amount":1.0,"timestamp":{t}}}')
               for i, t in enumerate((9 * 10**18, -(2**63)))]
        made_up = spark.createDataFrame(odd, "msg_offset long, text string").select(
            "msg_offset", F.lit(0).alias("msg_partition"), F.current_timestamp().alias("published_at"), F.encode("text", "UTF-8").alias("value")
        )
        topic.repartition(3).unionByName(made_up).write.parquet(f"{root}/{name}.parquet")
    return root


def test_folder_topics_stream_whole(spark, folder_root):
    n = read_table(spark, folder_root, "txn_messages").count()
    assert streams.txn_scoring_stream_rules(spark, folder_root).count() == n
    assert streams.payment_ingest_stream(spark, folder_root).count() == read_table(spark, folder_root, "pay_messages").count()


def test_impossible_times_leave_other_rows_alone(spark, folder_root, data_root):
    source = str(data_root / "sf0.001")
    for job in (streams.flag_rate_windows_stream, history.user_history_features):
        assert sorted(map(str, job(spark, folder_root).collect())) == sorted(map(str, job(spark, source).collect()))
    assert messages.payment_daily_totals(spark, folder_root).count() >= messages.payment_daily_totals(spark, source).count()


def test_default_history_stream_gives_every_transaction_once(spark, folder_root):
    got = [r[0] for r in streams.user_history_stream(spark, folder_root).select("transaction_id").collect()]
    expected = [r[0] for r in history.user_history_features(spark, folder_root).select("transaction_id").collect()]
    assert sorted(got) == sorted(expected)


def test_repeated_nodes_load_the_whole_forest(spark, data_root, monkeypatch):
    source = str(data_root / "sf0.001")
    nodes, scaler = read_table(spark, source, "forest_nodes"), read_table(spark, source, "scaler_stats")
    run = nodes.where("forest = 'isolation_forest'").first()["run_id"]
    own = nodes.where(F.col("run_id") == run)
    monkeypatch.setattr(model, "MAX_BUNDLE_NODES", own.count())
    once = model.load_run(spark, own, scaler, run)
    often = model.load_run(spark, own.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5)))).drop("copy"), scaler, run)
    assert (once.isolation.left == often.isolation.left).all()
    monkeypatch.setattr(model, "MAX_BUNDLE_NODES", own.count() - 1)
    with pytest.raises(ValueError):
        model.load_run(spark, own, scaler, run)


def test_first_version_of_a_new_name(spark, data_root):
    after = models.register_model_version(spark, str(data_root / "sf0.001"), "made-up-name")
    assert [r.version for r in after.where("model_name = 'made-up-name'").collect()] == ["1"]
