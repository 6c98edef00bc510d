"""Request coercion against a plain-Python reading of the same rules, on every body."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq
import pytest

from riskline.operators.requests import explode_instances, normalize_requests
from riskline.plans import requests as plans

NUM = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEFAULTS = {"amount": 0.0, "hour": 12, "day_of_week": 0, "tx_per_user_last_1h": 1}
FIELDS = ["amount", "hour", "day_of_week", "tx_per_user_last_1h", "avg_amount_last_24h"]


def _coerce(value, integer):
    if isinstance(value, bool) or value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, (int, float)):
        if not math.isfinite(float(value)):
            return None
        return int(value) if integer else float(value)
    if isinstance(value, str):
        if integer:
            return int(value.strip()) if INT.match(value) else None
        if NUM.match(value):
            x = float(value.strip())
            return x if math.isfinite(x) else None
    return None


def brute_force(body: str, empty_is_error: bool = True):
    """(cause, features) for one request body."""
    try:
        data = json.loads(body)
    except (ValueError, TypeError):
        return "not_object", None
    if not isinstance(data, dict):
        return "not_object", None
    if empty_is_error and not data:
        return "empty", None
    if any(k in data and data[k] is None for k in FIELDS):
        return "null_value", None
    out = {}
    for k in FIELDS:
        if k in data:
            v = _coerce(data[k], k in ("hour", "day_of_week", "tx_per_user_last_1h"))
            if v is None:
                return "bad_value", None
            out[k] = v
    for k, d in DEFAULTS.items():
        out.setdefault(k, d)
    out.setdefault("avg_amount_last_24h", out["amount"])
    if out["avg_amount_last_24h"] == -1:
        return "negative_one_average", None
    return "ok", out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_matches_brute_force(spark, data_root, folder):
    root = str(data_root / folder)
    bodies = pq.read_table(f"{root}/predict_calls.parquet").to_pylist()
    expected = {}
    for r in bodies:
        cause, feats = brute_force(r["body"])
        expected[r["call_id"]] = (cause == "ok", tuple(feats[k] for k in FIELDS) if feats else (None,) * 5)
    got = {
        r["call_id"]: (r["is_valid"], tuple(r[k] for k in FIELDS))
        for r in plans.normalize_predict_requests(spark, root).collect()
    }
    assert got == expected
    causes = {}
    for r in bodies:
        c = brute_force(r["body"])[0]
        causes[c] = causes.get(c, 0) + 1
    summary = {r["cause"]: r["calls"] for r in plans.predict_call_error_summary(spark, root).collect()}
    assert summary == causes


def test_request_goldens(spark):
    # Bodies made up for the test: defaults, coercions and each rejection cause.

    cases = {
        1: ('{"amount": 100, "hour": 14}', ("ok", (100.0, 14, 0, 1, 100.0))),
        2: ('{"amount": "12.5", "hour": 14.7, "day_of_week": " 3 "}', ("ok", (12.5, 14, 3, 1, 12.5))),
        3: ('{"hour": "14.7"}', ("bad_value", None)),
        4: ('{"amount": null}', ("null_value", None)),
        5: ("{}", ("empty", None)),
        6: ("[1, 2]", ("not_object", None)),
        7: ('{"amount": 5, "avg_amount_last_24h": -1}', ("negative_one_average", None)),
        8: ('{"amount": "abc"}', ("bad_value", None)),
        9: ('{"amount": true}', ("bad_value", None)),
        10: ('{"hour": 27, "channel": "pos"}', ("ok", (0.0, 27, 0, 1, 0.0))),
        11: ('{"amount": 1', ("not_object", None)),
    }
    df = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "call_id long, body string")
    rows = normalize_requests(df).collect()
    for r in rows:
        cause, feats = cases[r["call_id"]][1]
        assert r["cause"] == cause, (r["call_id"], r["cause"])
        assert brute_force(cases[r["call_id"]][0])[0] == cause
        if feats:
            assert tuple(r[k] for k in FIELDS) == feats
        else:
            assert all(r[k] is None for k in FIELDS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_unnesting_and_instance_errors(spark, data_root, folder):
    root = str(data_root / folder)
    bodies = {r["call_id"]: r["body"] for r in pq.read_table(f"{root}/batch_calls.parquet").to_pylist()}
    expected_rows, expected_errors = {}, {}
    for call_id, body in bodies.items():
        try:
            data = json.loads(body)
        except (ValueError, TypeError):
            data = None
        items = data.get("instances") if isinstance(data, dict) else None
        if not isinstance(items, list) or not items:
            expected_rows[(call_id, None)] = None
            expected_errors[(call_id, None)] = True
            continue
        for i, item in enumerate(items):
            expected_rows[(call_id, i)] = item
            cause = brute_force(json.dumps(item), empty_is_error=False)[0]
            expected_errors[(call_id, i)] = cause != "ok"
    got = plans.explode_batch_instances(spark, root).collect()
    assert {(r["call_id"], r["position"]): (json.loads(r["instance"]) if r["instance"] is not None else None) for r in got} == expected_rows
    assert all(r["is_error"] == (r["position"] is None) for r in got)
    scored = plans.score_batch_calls(spark, root).collect()
    assert {(r["call_id"], r["position"]): r["error"] is not None for r in scored} == expected_errors
    for r in scored:
        if r["position"] is None:
            assert r["risk_score"] is None and r["is_anomaly"] is None
        elif r["error"] is not None:
            assert r["risk_score"] == 0.0 and r["is_anomaly"] is False
        else:
            assert 0.0 <= r["risk_score"] <= 1.0 and r["is_anomaly"] == (r["risk_score"] >= 0.5)
    replies = {r["call_id"]: r for r in plans.batch_call_replies(spark, root).collect()}
    summary = {r["call_id"]: r for r in plans.batch_call_summary(spark, root).collect()}
    for call_id in bodies:
        rows = sorted((r for r in scored if r["call_id"] == call_id and r["position"] is not None), key=lambda r: r["position"])
        reply = replies[call_id]
        if reply["call_error"]:
            assert reply["predictions"] is None and summary[call_id]["instances"] == 0 and summary[call_id]["call_error"]
        else:
            assert [(p["risk_score"], p["is_anomaly"], p["error"]) for p in reply["predictions"]] == [
                (r["risk_score"], r["is_anomaly"], r["error"]) for r in rows]
            assert summary[call_id]["instances"] == len(rows)
            assert summary[call_id]["failed"] == sum(r["error"] is not None for r in rows)
            assert summary[call_id]["flagged"] == sum(bool(r["is_anomaly"]) for r in rows)


def test_repeated_keys_and_trailing_text(spark):

    # Made-up request bodies.
    bodies = ['{"amount":1,"amount":2}', '{"amount":5} xyz', "{ }", '{"amount":5}']
    calls = spark.createDataFrame(list(enumerate(bodies)), "call_id int, body string")
    got = [(r["amount"], r["cause"]) for r in normalize_requests(calls).orderBy("call_id").collect()]
    assert got == [(2.0, "ok"), (None, "not_object"), (None, "empty"), (5.0, "ok")]

    batches = ['{"instances":[{"amount":1},{"amount":1,"amount":2},null,{"hour":3}]}', '{"instances":[{"amount":1}]} xyz']
    calls = spark.createDataFrame(list(enumerate(batches)), "call_id int, body string")
    rows = explode_instances(calls).orderBy("call_id", "position")
    assert [tuple(r) for r in rows.collect()] == [
        (0, 0, '{"amount":1}', False), (0, 1, '{"amount":1,"amount":2}', False), (0, 2, "null", False),
        (0, 3, '{"hour":3}', False), (1, None, None, True),
    ]
    typed = normalize_requests(rows.where("NOT is_error"), "instance", keep=("position",)).orderBy("position")
    assert [r["amount"] for r in typed.collect()] == [1.0, 2.0, None, 0.0]


def test_text_after_the_object_makes_a_request_invalid(spark):
    bodies = ['{"amount":5}', '{"amount":5},{"x":1}]', '{"amount":NaN}', '{"amount":5}]']
    rows = normalize_requests(spark.createDataFrame(list(enumerate(bodies)), "call_id long, body string")).orderBy("call_id").collect()
    assert [r.is_valid for r in rows] == [True, False, False, False]


def test_a_string_that_spells_an_object_stays_a_string(spark):
    body = r'{"instances":[{"amount":1,"amount":2},"{\"amount\":5}",7]}'
    rows = explode_instances(spark.createDataFrame([(1, body)], "call_id long, body string")).orderBy("position").collect()
    assert [r.instance for r in rows] == ['{"amount":1,"amount":2}', r'"{\"amount\":5}"', "7"]
