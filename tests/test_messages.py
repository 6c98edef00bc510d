"""Topic jobs against DuckDB SQL over the same decoded messages."""

from __future__ import annotations

import math

import duckdb
import pytest

from riskline.plans import messages
from riskline.sources.messages import decode_payments, decode_transactions
from riskline.sources.tables import read_table
from tests.oracle import normalized


def _con(spark, root):
    con = duckdb.connect()
    txn = decode_transactions(read_table(spark, root, "txn_messages"), keep=("msg_offset", "msg_partition", "published_at")).toArrow()
    pay = decode_payments(read_table(spark, root, "pay_messages"), keep=("msg_offset", "msg_partition", "published_at")).toArrow()
    con.register("txn", txn)
    con.register("pay", pay)
    return con


def _check(con, df, sql):
    cur = con.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    assert normalized(df.collect()) == normalized(cur.fetchall())


FOLDERS = ["sf0.01", "odd"]

DEDUPE_TXN = """
SELECT transaction_id, min(msg_offset) AS msg_offset, arg_min(user_id, msg_offset) AS user_id,
       arg_min(amount, msg_offset) AS amount, arg_min(timestamp, msg_offset) AS timestamp,
       arg_min(is_fraud, msg_offset) AS is_fraud
FROM txn WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""

LATENESS = """
SELECT CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS publish_date, count(*) AS messages,
  count(*) FILTER (WHERE epoch_ms(published_at) - timestamp > 60000) AS late_1m,
  count(*) FILTER (WHERE epoch_ms(published_at) - timestamp > 3600000) AS late_1h,
  count(*) FILTER (WHERE epoch_ms(published_at) - timestamp > 86400000) AS late_1d,
  max(epoch_ms(published_at) - timestamp) AS max_lateness_ms
FROM txn WHERE timestamp IS NOT NULL GROUP BY 1
"""

SEQUENCE = """
WITH r AS (SELECT msg_partition, msg_offset, seq,
             lag(seq) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS prev FROM pay WHERE seq IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR (seq = 0 AND prev <> 0) THEN 1 ELSE 0 END)
             OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS run FROM r)
SELECT msg_partition, min(msg_offset) AS run_start_offset, count(*) AS messages, count(DISTINCT seq) AS distinct_seq,
       max(seq) AS max_seq, max(seq) + 1 - count(DISTINCT seq) AS missing_seq
FROM s GROUP BY msg_partition, run
"""

PAY_TOTALS = """
WITH first AS (SELECT id, arg_min(timestamp, msg_offset) AS timestamp, arg_min(amount, msg_offset) AS amount,
                      arg_min(category, msg_offset) AS category, arg_min(currency, msg_offset) AS currency,
                      arg_min(status, msg_offset) AS status
               FROM pay WHERE id IS NOT NULL GROUP BY id)
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER) AS day, category, currency,
       count(*) AS payments, count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(sum(CASE WHEN NOT isnan(amount) THEN CAST(amount AS DECIMAL(20, 2)) END) AS DOUBLE) AS amount_total
FROM first WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

CALENDAR = """
SELECT msg_offset, CAST(((timestamp % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour,
       CAST(((floor(timestamp / 86400000) + 4) % 7 + 7) % 7 AS INTEGER) AS day_of_week FROM txn
"""

HEAVY = """
SELECT user_id, count(*) AS estimate FROM txn WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY estimate DESC, user_id LIMIT 20
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_jobs_match_sql(spark, data_root, folder):
    root = str(data_root / folder)
    con = _con(spark, root)
    _check(con, messages.dedupe_txn_messages(spark, root), DEDUPE_TXN)
    _check(con, messages.message_lateness_report(spark, root), LATENESS)
    _check(con, messages.payment_sequence_audit(spark, root), SEQUENCE)
    _check(con, messages.payment_daily_totals(spark, root), PAY_TOTALS)
    _check(con, messages.event_calendar_features(spark, root), CALENDAR)
    _check(con, messages.heavy_user_counts(spark, root), HEAVY)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_jobs_within_bounds(spark, data_root, folder):
    root = str(data_root / folder)
    con = _con(spark, root)
    exact = dict(con.execute(
        "SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER), count(DISTINCT user_id) "
        "FROM txn WHERE user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1").fetchall())
    got = {r["day"]: r["users"] for r in messages.approx_distinct_users_daily(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert sum(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact) >= 0.95 * len(exact)
    amounts = {}
    for cat, amt in con.execute("SELECT category, amount FROM pay WHERE amount IS NOT NULL AND NOT isnan(amount)").fetchall():
        amounts.setdefault(cat, []).append(amt)
    for r in messages.approx_amount_quantiles(spark, root).collect():
        values = sorted(amounts[r["category"]])
        n = len(values)
        assert r["payments"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values) - 1
            target = q * n
            assert v in values and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


def test_quarantine_reasons(spark, data_root):
    import json

    import pyarrow.parquet as pq

    root = str(data_root / "odd")
    got = {r["msg_offset"]: r["reason"] for r in messages.quarantine_bad_txn_messages(spark, root).collect()}
    decoded = {r["msg_offset"]: r for r in decode_transactions(read_table(spark, root, "txn_messages")).collect()}
    expected = {}
    for m in pq.read_table(f"{root}/txn_messages.parquet", columns=["msg_offset", "value"]).to_pylist():
        try:
            is_obj = isinstance(json.loads(m["value"].decode("utf-8", errors="replace")), dict)
        except ValueError:
            is_obj = False
        d = decoded[m["msg_offset"]]
        reason = ("not_object" if not is_obj else "missing_id" if d["transaction_id"] is None
                  else "missing_user" if d["user_id"] is None
                  else "bad_amount" if d["amount"] is None or math.isnan(d["amount"])
                  else "missing_time" if d["timestamp"] is None else None)
        if reason:
            expected[m["msg_offset"]] = reason
    assert got == expected


WATERMARK_SQL = """
WITH r AS (SELECT epoch_ms(published_at) AS p, msg_partition, msg_offset, timestamp AS t FROM txn WHERE timestamp IS NOT NULL),
m AS (SELECT t, max(t) OVER (ORDER BY p, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
d AS (SELECT unnest([60000, 600000, 3600000, 21600000, 86400000, 604800000]) AS delay_ms)
SELECT d.delay_ms::BIGINT AS delay_ms, count(*) AS messages, count(*) FILTER (WHERE prior - t > d.delay_ms) AS dropped,
       count(*) FILTER (WHERE prior - t > d.delay_ms) / count(*) AS dropped_share
FROM d, m GROUP BY d.delay_ms
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_watermark_drops_match_sql(spark, data_root, folder):
    root = str(data_root / folder)
    _check(_con(spark, root), messages.watermark_drop_estimate(spark, root), WATERMARK_SQL)


def test_high_frequency_alerts(spark, sf001):
    from riskline.plans import history

    alerts = {r["transaction_id"] for r in history.high_frequency_alerts(spark, sf001).collect()}
    expected = {r["transaction_id"] for r in history.user_history_features(spark, sf001).collect() if r["tx_per_user_last_1h"] > 5}
    assert alerts == expected
