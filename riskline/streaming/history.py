"""Per-user history features for the transactions of one micro-batch.

The table that a stream writes is also its memory: earlier transactions of
the last 24 hours are read back from it, so no user's history is held in
streaming state and no transaction is too late to be scored.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.config import DAY_MS
from riskline.functions.calendar import has_date, utc_date
from riskline.operators.history import user_history
from riskline.operators.messages import keep_first

#: Stored rows are matched to a batch by user and quarter of a day, which
#: spreads a heavy user's rows over several tasks.
QUARTER_MS = DAY_MS // 4
COLUMNS = ["transaction_id", "user_id", "timestamp", "amount"]
#: The index of stored ids is kept in so many parts by a hash of the id; a batch reads the parts it needs.
ID_PARTS = 64


def first_seen(batch: DataFrame) -> DataFrame:
    """The batch's transactions, one row per id, with ``event_day``.

    Rows without id, user or a time that has a date are left out, as in the
    batch features.
    """
    first = keep_first(batch.select("msg_offset", *COLUMNS), "transaction_id")
    return first.where(F.col("user_id").isNotNull() & has_date(F.col("timestamp"))).select(
        *COLUMNS, utc_date(F.col("timestamp")).alias("event_day")
    )


def not_indexed(rows: DataFrame, index: DataFrame) -> DataFrame:
    """The ``rows`` whose id isn't in the index of stored ids, with their ``id_part``."""
    placed = rows.withColumn("id_part", F.pmod(F.xxhash64("transaction_id"), F.lit(ID_PARTS)).cast("int"))
    parts = [r[0] for r in placed.select("id_part").distinct().collect()]
    return placed.join(index.where(F.col("id_part").isin(parts)), ["transaction_id", "id_part"], "left_anti")


def with_stored_history(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """History features of the ``rows`` that ``stored`` doesn't have yet.

    ``rows`` comes from ``first_seen``, and ``stored`` holds the transactions
    of earlier batches with their ``event_day``. A transaction's features
    count what has arrived by now, its own batch included, so without late
    arrivals they equal the batch features. Rows that a batch stored before it
    failed are recognised by id and event day. Only the days of ``rows`` and
    the days before them are read.
    """
    days = {r[0] for r in rows.select("event_day").distinct().collect()}
    before = {day - datetime.timedelta(days=1) for day in days if day > datetime.date.min}
    near = stored.where(F.col("event_day").isin(sorted(days | before)))
    new = rows.join(near.select("transaction_id", "event_day"), ["transaction_id", "event_day"], "left_anti")
    quarter = F.floor(F.col("timestamp") / F.lit(QUARTER_MS))
    wanted = rows.select("user_id", F.explode(F.sequence(quarter - 4, quarter)).alias("quarter")).distinct()
    known = near.select(*COLUMNS, quarter.alias("quarter")).join(wanted, ["user_id", "quarter"], "left_semi")
    both = new.select(*COLUMNS, F.lit(True).alias("is_new")).unionByName(known.select(*COLUMNS, F.lit(False).alias("is_new")))
    return user_history(both).where("is_new").drop("is_new").withColumn("event_day", utc_date(F.col("timestamp")))
