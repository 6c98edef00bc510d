"""Sending to a topic that refuses some messages."""

from __future__ import annotations

from collections import Counter

from riskline.session import run_folder
from riskline.sources.delivery import mirror_topic


def test_every_message_has_its_outcome_and_the_job_goes_on(spark):
    # Made-up messages: empty, with line breaks and odd bytes, repeated.
    values = [b"", b"a\nb", b"\xff\x00", b"same", b"same", b"never", b"raises", b"third time"]
    messages = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value binary").repartition(3)

    def connect():
        def send(offset, value, attempt):
            if value == b"raises":
                raise ConnectionError("refused")
            return value != b"never" and (value != b"third time" or attempt == 2)

        return send

    failures, copy = run_folder(spark, "failures"), run_folder(spark, "copy")
    got = {r.msg_offset: (r.attempts, r.delivered) for r in mirror_topic(messages, connect, failures, copy).collect()}
    assert got == {0: (1, True), 1: (1, True), 2: (1, True), 3: (1, True), 4: (1, True), 5: (4, False), 6: (4, False), 7: (3, True)}
    assert Counter(bytes(r.value) for r in spark.read.parquet(copy).collect()) == Counter(values) - Counter([b"never", b"raises"])
    assert {(r.msg_offset, bytes(r.value)) for r in spark.read.parquet(failures).collect()} == {(5, b"never"), (6, b"raises")}
