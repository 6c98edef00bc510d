"""Weekly backtests: which rows train and which test, weeks without rows, and a single label."""

from __future__ import annotations

import random
from datetime import date

from riskline.plans.backtest import backtest_by_week, weekly_model_backtest
from riskline.session import materialize

COLUMNS = "day long, amount double, hour int, day_of_week int, tx_per_user_last_1h int, avg_amount_last_24h double, is_fraud int"


def made_up_rows(days, high_is_fraud=True):
    """Sixty rows a day, ten of them with a high amount."""
    rng = random.Random(5)
    return [
        (day, rng.uniform(900, 999) if i % 6 == 0 else rng.uniform(1, 99), rng.randrange(24), day % 7, 1, 50.0, int((i % 6 == 0) == high_is_fraud))
        for day in days for i in range(60)
    ]


def backtest(spark, rows):
    return [tuple(r) for r in backtest_by_week(spark, materialize(spark.createDataFrame(rows, COLUMNS), "rows"), trees=5).collect()]


def test_weeks_are_judged_by_the_past_alone(spark):
    # In the last week fraud looks the other way round, which nothing before it shows.
    rows = made_up_rows([10, 12, 16, 17, 23]) + made_up_rows([40], high_is_fraud=False)
    second, last = backtest(spark, rows)
    assert second[:5] == (date(1970, 1, 18), 180, 30, 120, 20) and last[:5] == (date(1970, 2, 8), 300, 50, 60, 50)
    assert second[-1] > 0.8 and last[-1] < 0.1


def test_one_label_or_no_rows(spark):
    rows = [(*r[:-1], 0) for r in made_up_rows([0])] + made_up_rows([7])
    assert backtest(spark, rows) == [(date(1970, 1, 8), 60, 0, 60, 10, None, None, None)]
    assert backtest(spark, []) == []


def test_real_traffic(spark, sf001):
    rows = weekly_model_backtest(spark, sf001, trees=20).orderBy("week_start").collect()
    assert len(rows) >= 4
    for before, after in zip(rows, rows[1:]):
        assert (after.week_start - before.week_start).days % 7 == 0
        assert (after.train_rows, after.train_frauds) == (before.train_rows + before.test_rows, before.train_frauds + before.test_frauds)
    for r in rows:
        share = r.test_frauds / r.test_rows
        assert r.test_rows < 1000 or r.f1 > 2 * share / (1 + share)
