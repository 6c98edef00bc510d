"""Sending messages one by one, with an outcome for each and no stop on failures."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.session import materialize

#: Sends a message (its offset, its value, the number of earlier attempts); false or an exception means refused.
Send = Callable[[int, bytes, int], bool]


def try_sending(messages: DataFrame, connect: Callable[[], Send], retries: int = 3) -> DataFrame:
    """Send every message and return (msg_offset, value, attempts, delivered).

    Each task connects once. A refused message is tried again up to
    ``retries`` times and then counts as failed, and the task goes on with the
    next one. The outcomes are written down, so reading them sends nothing
    again; only a task that is lost half-way repeats its sends.
    """

    def accepted(send: Send, offset: int, value: bytes, attempt: int) -> bool:
        try:
            return bool(send(offset, value, attempt))
        except Exception:  # whatever a client raises, the other messages still go out
            return False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = None
        for batch in batches:
            send = send or connect()
            attempts, delivered = [], []
            for offset, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                done = next((n for n in range(retries + 1) if accepted(send, offset, value, n)), None)
                attempts.append(retries + 1 if done is None else done + 1)
                delivered.append(done is not None)
            new = [pa.array(attempts, pa.int32()), pa.array(delivered, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], ["msg_offset", "value", "attempts", "delivered"])

    outcomes = messages.select("msg_offset", "value").mapInArrow(run, "msg_offset long, value binary, attempts int, delivered boolean")
    return materialize(outcomes, "delivery")


def mirror_topic(messages: DataFrame, connect: Callable[[], Send], failures: str, copy: str | None = None, retries: int = 3) -> DataFrame:
    """Copy a topic's messages, byte for byte and without keys; returns (msg_offset, attempts, delivered).

    Messages that failed are appended with their value to the table at
    ``failures``. With ``copy``, the values of delivered messages are also
    appended to the topic kept in that folder, once each.
    """
    outcomes = try_sending(messages, connect, retries)
    if copy:
        outcomes.where("delivered").select("value").write.mode("append").parquet(copy)
    outcomes.where("NOT delivered").select("msg_offset", "value", "attempts", F.current_timestamp().alias("failed_at")).write.mode(
        "append"
    ).parquet(failures)
    return outcomes.select("msg_offset", "attempts", "delivered")
