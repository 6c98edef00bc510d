"""Lost offsets and later fraud decisions against plain Python."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from riskline.operators.labels import with_decisions
from riskline.operators.messages import lost_offsets
from riskline.sources.tables import read_table


@pytest.mark.parametrize("folder, bucket", [("sf0.01", 1 << 20), ("sf0.01", 50), ("odd", 7)])
def test_lost_offsets(spark, data_root, folder, bucket):
    archive = read_table(spark, str(data_root / folder), "pay_archive")
    stored = {}
    for r in archive.select("msg_partition", "msg_offset", "published_at").collect():
        stored.setdefault(r.msg_partition, {})[r.msg_offset] = r.published_at
    expected = {
        (p, a + 1, b - 1, b - a - 1, times[a], times[b])
        for p, times in stored.items() for a, b in zip(sorted(times), sorted(times)[1:]) if b - a > 1
    }
    got = [tuple(r) for r in lost_offsets(archive, bucket).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_newest_decision_counts(spark):
    day = lambda n: datetime.datetime(2024, 3, n)
    # Made-up decisions: a tie in time, one out of order, missing fields, odd ids.
    updates = [
        (1, "a", True, day(2)), (2, "a", False, day(2)), (3, "b", True, day(5)), (4, "b", False, day(3)), (5, "c", None, day(9)),
        (6, "c", True, None), (7, None, True, day(1)), (8, "D", True, day(1)), (9, "unknown", True, day(1)),
    ]
    rows = [("a", 1.0, True), ("a", 1.0, None), ("b", 2.0, False), ("c", 3.0, False), ("d", 4.0, None), (None, None, None), (None, None, None)]
    table = spark.createDataFrame(rows, "transaction_id string, amount double, is_fraud boolean")
    decided = spark.createDataFrame(updates, "update_id long, transaction_id string, is_fraud boolean, decided_at timestamp")
    once = with_decisions(table, decided)
    expected = [("a", 1.0, False), ("a", 1.0, False), ("b", 2.0, True), ("c", 3.0, False), ("d", 4.0, None), (None, None, None), (None, None, None)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, with_decisions(once, decided.orderBy(F.desc("update_id"))).collect()), key=str) == sorted(expected, key=str)
