"""Per-user history features: goldens, and a direct range-window check on real rows."""

from __future__ import annotations

import math

import duckdb
import pytest

from riskline.operators.history import user_history
from riskline.plans import history


def test_history_golden(spark):
    # One made-up user: times (ms) and amounts chosen to hit every window edge.
    rows = [("a", "u", 0, 10.0), ("b", "u", 3_599_999, 20.0), ("c", "u", 3_600_000, 60.0), ("d", "u", 86_400_001, 5.0),
            ("e", "v", 5, float("nan")), ("f", "v", 6, None), ("g", "v", 6, 4.0)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, timestamp long, amount double")
    got = {r["transaction_id"]: (r["tx_per_user_last_1h"], r["avg_amount_last_24h"]) for r in user_history(df, bucket_ms=1_000_000).collect()}
    assert got["a"] == (1, 10.0) and got["b"] == (2, 10.0) and got["c"] == (2, 15.0) and got["d"] == (1, 40.0)
    assert got["e"][0] == 1 and math.isnan(got["e"][1])
    # Ties count each other for the hour count; the average looks strictly earlier.
    assert got["f"] == (3, None) and got["g"] == (3, 4.0)


BRUTE_FORCE_SQL = """
SELECT transaction_id,
       count(*) OVER (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW) AS n,
       coalesce(avg(CASE WHEN NOT isnan(amount) THEN amount END)
                OVER (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING), amount) AS a
FROM rows
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("bucket_ms", [60_000, 3_600_000, 86_400_000])
def test_history_matches_range_windows(spark, data_root, folder, bucket_ms):
    root = str(data_root / folder)
    base = history.history_input(spark, root)
    rows = base.select("transaction_id", "user_id", "timestamp", "amount").toArrow()
    con = duckdb.connect()
    con.register("rows", rows)
    expected = {r[0]: (r[1], r[2]) for r in con.execute(BRUTE_FORCE_SQL).fetchall()}
    got = {r["transaction_id"]: (r["tx_per_user_last_1h"], r["avg_amount_last_24h"])
           for r in user_history(base, bucket_ms=bucket_ms).collect()}
    assert got.keys() == expected.keys()
    for k, (n, a) in expected.items():
        gn, ga = got[k]
        assert gn == n, k
        if a is None or ga is None:
            assert a is None and ga is None, k
        elif math.isnan(a):
            assert math.isnan(ga), k
        else:
            assert ga == pytest.approx(a, rel=1e-12, abs=1e-9), k
