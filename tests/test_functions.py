"""Goldens for the column functions, the message round trip, and the command line."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskline.functions.calendar import day_of_week, hour_of_day, utc_date
from riskline.functions.features import placeholder_history
from riskline.functions.risk import blend_risk, clip_anomaly, flag, rule_score
from riskline.functions.rounding import round_score_cents
from riskline.sources.messages import decode_transactions, encode_messages
from riskline.sources.tables import read_table


def test_rule_tiers(spark):
    amounts = [-5.0, 0.0, 2000.0, 2000.01, 5000.0, 5000.01, None, float("nan")]
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    got = [(r[0], r[1]) for r in df.select(rule_score(F.col("amount")).alias("s"), flag(rule_score(F.col("amount")))).collect()]
    assert got == [(0.15, False), (0.15, False), (0.15, False), (0.45, False), (0.45, False), (0.75, True), (None, None), (None, None)]


def test_blend_and_rounding(spark):
    # (forest probability, raw isolation score) -> request score, request flag, stored score, stored flag
    cases = [(0.9, -0.7, 0.84, True, 0.84, True), (0.5, -0.5, 0.5, True, 0.5, True),
             (0.45, -0.6, 0.495, False, 0.5, True), (0.0, -1.2, 0.3, False, 0.3, False), (0.0, 0.1, 0.0, False, 0.0, False)]
    df = spark.createDataFrame([c[:2] for c in cases], "rf double, raw double")
    risk = blend_risk(F.col("rf"), clip_anomaly(F.col("raw")))
    out = df.select(risk.alias("r"), flag(risk), round_score_cents(risk).alias("s"), flag(round_score_cents(risk))).collect()
    for row, c in zip(out, cases):
        assert (row[0], row[1], row[2], row[3]) == pytest.approx(c[2:])
    cents = spark.createDataFrame([(0.145,), (0.285,)], "x double").select(round_score_cents(F.col("x"))).collect()
    assert [r[0] for r in cents] == [0.14, 0.28]
    assert spark.range(1).select(clip_anomaly(F.lit(None).cast("double"))).first()[0] is None


def test_calendar(spark):
    df = spark.createDataFrame([(1704596400000,), (0,), (-1,), (None,)], "t long")
    got = df.select(hour_of_day(F.col("t")), day_of_week(F.col("t")), utc_date(F.col("t")).cast("string")).collect()
    assert [tuple(r) for r in got] == [(3, 0, "2024-01-07"), (0, 4, "1970-01-01"), (23, 3, "1969-12-31"), (None, None, None)]


def test_placeholder_history(spark):
    df = spark.createDataFrame([(10.0,), (1.01,), (None,), (float("nan"),)], "a double")
    a, n, avg = placeholder_history(F.col("a"))
    got = df.select(a, n, avg).collect()
    assert [tuple(r) for r in got[:3]] == [(10.0, 1, 8.0), (1.01, 1, 0.81), (None, 1, None)]
    assert math.isnan(got[3][0]) and got[3][1] == 1 and math.isnan(got[3][2])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_round_trip(spark, data_root, folder):
    scored = read_table(spark, str(data_root / folder), "scored_txns")
    cols = ["transaction_id", "user_id", "amount", "timestamp", "is_fraud"]
    encoded = encode_messages(scored, cols)
    back = decode_transactions(encoded.select(F.encode("value", "UTF-8").alias("value")), keep=())

    def bag(df):
        return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*cols).collect())

    assert bag(back) == bag(scored)
    assert encoded.where(F.col("value") == "{}").count() == scored.where(
        F.coalesce(*[F.col(c).cast("string") for c in cols]).isNull()).count()


def test_command_line_score_stream(spark, sf001):
    from riskline import cli
    from riskline.session import run_folder
    from riskline.sources.catalog import read_committed

    location, checkpoint = run_folder(spark, "cli-table"), run_folder(spark, "cli-checkpoint")
    args = ["score-stream", "--topic-path", sf001, "--topic-glob", "txn_messages.parquet", "--table", "cli_runs.scored",
            "--location", location, "--checkpoint", checkpoint, "--model-tables", sf001, "--available-now"]
    cli.main(args)
    cli.main(args)
    assert read_committed(spark, location).count() == read_table(spark, sf001, "txn_messages").count()


def test_command_line_history_stream(spark, sf001):
    from riskline import cli
    from riskline.plans import history
    from riskline.session import run_folder
    from riskline.sources.catalog import read_committed

    location, checkpoint = run_folder(spark, "cli-history"), run_folder(spark, "cli-history-checkpoint")
    cli.main(["history-stream", "--topic-path", sf001, "--topic-glob", "txn_messages.parquet", "--table", "cli_runs.history",
              "--location", location, "--checkpoint", checkpoint, "--model-tables", sf001, "--available-now"])
    got = read_committed(spark, location)
    assert got.count() == history.user_history_features(spark, sf001).count()
    assert got.where("ai_risk_score < 0 OR ai_risk_score > 1").count() == 0
    assert got.where("ml_is_anomaly <> (ai_risk_score >= 0.5)").count() == 0
