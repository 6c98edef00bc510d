"""Highest values before a row, against a plain join over the time range."""

from __future__ import annotations

import random

import pytest

from riskline.operators.lookback import highest_before
from riskline.plans.history import payment_user_risk


def plain(rows, events, look_back):
    out = []
    for i, user, t in rows:
        near = [(s, f) for u, at, s, f in events if u == user and t - look_back <= at <= t]
        scores, flags = [s for s, _ in near if s is not None], [f for _, f in near if f is not None]
        out.append((i, user, t, max(scores, default=None), max(flags, default=None)))
    return sorted(out)


@pytest.mark.parametrize("look_back, bucket", [(60, 10), (60, 20), (1000, 10)])
def test_equals_a_plain_range_join(spark, look_back, bucket):
    rng = random.Random(look_back + bucket)
    users = ["hot"] * 6 + ["a", "b", "A", " a", "é"]
    events = [
        (rng.choice(users), rng.randrange(-500, 500), rng.choice([None, round(rng.random(), 2)]), rng.choice([None, True, False]))
        for _ in range(500)
    ]
    events += events[:50]
    rows = [(f"p{i}", rng.choice([*users, "unknown"]), rng.randrange(-600, 700)) for i in range(300)] + [("first", "hot", -(2**63))]
    got = highest_before(
        spark.createDataFrame(rows, "id string, user_id string, timestamp long").repartition(3),
        spark.createDataFrame(events, "user_id string, timestamp long, score double, flagged boolean").repartition(3),
        ["score", "flagged"], look_back_ms=look_back, bucket_ms=bucket,
    )
    assert got.columns == ["id", "user_id", "timestamp", "score", "flagged"]
    assert sorted(map(tuple, got.collect())) == plain(rows, events, look_back)


def test_no_task_holds_a_whole_user(spark):
    rows = spark.range(1000).selectExpr("cast(id as string) id", "'hot' user_id", "id * 60000 timestamp")
    plan = highest_before(rows, rows.selectExpr("user_id", "timestamp", "1 score"), ["score"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_payments_with_their_users_risk(spark, sf001):
    got = {r.id: r for r in payment_user_risk(spark, sf001).collect()}
    from riskline.operators.messages import keep_first
    from riskline.sources.messages import decode_payments
    from riskline.sources.tables import read_table

    keep_first(decode_payments(read_table(spark, sf001, "pay_messages")), "id").createOrReplaceTempView("payments")
    read_table(spark, sf001, "scored_txns").createOrReplaceTempView("scored")
    expected = spark.sql("""
        SELECT p.id, max(CASE WHEN NOT isnan(s.ai_risk_score) THEN s.ai_risk_score END) AS score, coalesce(bool_or(s.ml_is_anomaly), false) AS flagged
        FROM payments p LEFT JOIN scored s ON p.user_id = s.user_id AND s.timestamp BETWEEN p.timestamp - 86400000 AND p.timestamp
        WHERE p.user_id IS NOT NULL AND p.timestamp IS NOT NULL GROUP BY p.id""").collect()
    assert {r.id: (r.score, r.flagged) for r in expected} == {i: (r.max_risk_score, r.any_flagged) for i, r in got.items()}
    assert any(r.any_flagged for r in got.values())
