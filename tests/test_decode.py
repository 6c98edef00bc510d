"""Message decoding against a plain-Python decoder, on every message of the tables."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from riskline.sources.messages import decode_payments, decode_transactions
from riskline.sources.tables import read_table

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


class Num(str):
    """A JSON number token, kept as its text."""


def _no_number(text: str):
    raise ValueError(f"{text} isn't JSON")


def _load(raw: bytes):
    text = raw.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_int=lambda s: Num(s), parse_float=lambda s: Num("f" + s),
                         parse_constant=_no_number)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _string(v):
    if isinstance(v, Num):
        return v[1:] if v.startswith("f") else str(v)
    return v if isinstance(v, str) else None


def _double(v):
    if isinstance(v, Num):
        return float(v[1:] if v.startswith("f") else v)
    if v == "NaN":
        return float("nan")
    return None


def _long(v):
    if isinstance(v, Num) and not v.startswith("f"):
        n = int(v)
        return n if LONG_MIN <= n <= LONG_MAX else None
    return None


def _bool(v):
    return v if isinstance(v, bool) else None


TXN = {"transaction_id": _string, "user_id": _string, "amount": _double, "timestamp": _long, "is_fraud": _bool}
PAY = {"id": _string, "seq": _long, "timestamp": _long, "amount": _double, "category": _string,
       "user_id": _string, "currency": _string, "status": _string}


def brute_force(raw: bytes, fields: dict) -> tuple:
    obj = _load(raw)
    if obj is None:
        return tuple(None for _ in fields)
    return tuple(conv(obj.get(name)) if name in obj else None for name, conv in fields.items())


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,fields,decode", [("txn_messages", TXN, decode_transactions), ("pay_messages", PAY, decode_payments)])
def test_decode_matches_plain_python(spark, data_root, folder, table, fields, decode):
    root = str(data_root / folder)
    raw = {r["msg_offset"]: r["value"] for r in pq.read_table(f"{root}/{table}.parquet", columns=["msg_offset", "value"]).to_pylist()}
    got = {r[0]: tuple(r[1:]) for r in decode(read_table(spark, root, table)).collect()}
    assert got.keys() == raw.keys()
    bad = [(k, got[k], brute_force(v, fields)) for k, v in raw.items()
           if not all(_same(a, b) for a, b in zip(got[k], brute_force(v, fields)))]
    assert not bad, bad[:5]


def test_only_one_whole_object_counts(spark):
    # Made-up malformed messages beside two good ones.
    texts = {
        '{"transaction_id":"t","amount":2.5}': (True, "t", 2.5),
        ' {"transaction_id":"t","transaction_id":"u"}\n': (True, "u", None),
        '{"transaction_id":"t","amount":"Infinity"}': (True, "t", None),
        '{"transaction_id":"t","amount":"-INF"}': (True, "t", None),
        "{}": (True, None, None),
        '{"transaction_id":"t"} xyz': (False, None, None),
        '{"transaction_id":"t"}{"transaction_id":"u"}': (False, None, None),
        '{"transaction_id":"t"},{"transaction_id":"u"}': (False, None, None),
        '{"transaction_id":"t"}]': (False, None, None),
        '{"transaction_id":"t"},{"x":1}]': (False, None, None),
        '{"transaction_id":"t","amount":NaN}': (False, None, None),
        "{'transaction_id':'t'}": (False, None, None),
        '[{"transaction_id":"t"}]': (False, None, None),
        "null": (False, None, None),
        "": (False, None, None),
    }
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "msg_offset long, value binary")
    got = decode_transactions(df, object_flag=True).orderBy("msg_offset").collect()
    assert [(r["_object"], r["transaction_id"], r["amount"]) for r in got] == list(texts.values())


@pytest.mark.parametrize("value", [
    "true", '{"a":1}', "[1,2]", "null", "7.50", "1e3", "-0", "12345678901234567890123456789012345678901234567890.5", '"7.50"', '"true"', '""', '"é"',
])
def test_ids_keep_strings_and_the_text_of_numbers(spark, value):
    text = f'{{"transaction_id": {value}, "user_id":1.0, "amount": 2, "note": {{"amount": 3, "b": 1, "b": 2}}}}'
    row = decode_transactions(spark.createDataFrame([(1, text.encode())], "msg_offset long, value binary")).first()
    assert (row.transaction_id, row.user_id, row.amount) == (_string(_load(text.encode())["transaction_id"]), "1.0", 2.0)


def test_filters_do_not_repeat_the_parse(spark, sf001):
    from riskline.plans import messages

    for job in (messages.quarantine_bad_txn_messages, messages.message_lateness_report):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") <= 1
