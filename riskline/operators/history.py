"""Per-user history features over event time, exact and skew-proof.

For a transaction of user u at time t:

* ``tx_per_user_last_1h``: rows of u with time in (t - 1 h, t], ties included;
* ``avg_amount_last_24h``: mean clean amount of u's rows with time in
  [t - 24 h, t - 1 ms]; the row's own amount when there are none.

Every transaction adds to its user's totals at its own time and is taken off
again when it leaves the window, an hour or a day later. So both features are
running totals at the transaction's own time, and its row is shuffled once. A
running total partitioned by user would put a heavy user's whole history in
one task. Instead it is split by (user, time bucket): inside a bucket it runs
over a few minutes of one user's rows; what earlier buckets left comes from a
table of bucket totals, which has no more than three short rows for each
transaction. Amounts are summed as decimals, so taking them off leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.config import DAY_MS, HOUR_MS
from riskline.functions.risk import is_missing

AMOUNT_DECIMAL = "decimal(38,8)"


# Width of the time buckets that split a user's rows across tasks. One minute
# keeps a user holding a third of a month of 100 TB under 1 GB per task,
# while a sparse user's rows fall in separate buckets either way.
BUCKET_MS = 60_000


def user_history(
    txns: DataFrame,
    bucket_ms: int = BUCKET_MS,
    count_window_ms: int = HOUR_MS,
    avg_window_ms: int = DAY_MS,
    key: str = "user_id",
    ts: str = "timestamp",
) -> DataFrame:
    """Add ``tx_per_user_last_1h`` (bigint) and ``avg_amount_last_24h`` (double).

    ``txns`` has non-null ``key`` and ``ts``. Repeated rows count as often as
    they come.
    """
    t = F.col(ts)
    amount = F.when(~is_missing(F.col("amount")), F.col("amount").try_cast(AMOUNT_DECIMAL))
    one = F.when(amount.isNotNull(), 1).otherwise(0)
    summed = F.coalesce(amount, F.lit(0).cast(AMOUNT_DECIMAL))
    nothing = F.lit(0).cast(AMOUNT_DECIMAL)

    def change(at, rows, amounts, total, row=F.lit(None).cast(txns.schema.simpleString())):
        return F.struct(
            at.alias("_t"), F.lit(rows).cast("long").alias("_n"), amounts.cast("long").alias("_c"), total.cast(AMOUNT_DECIMAL).alias("_s"),
            row.alias("_row"),
        )

    changes = txns.select(F.col(key).alias("_k"), F.inline(F.array(
        change(t, 1, one, summed, F.struct(*[F.col(f"`{c}`") for c in txns.columns])),
        change(t + count_window_ms, -1, F.lit(0), nothing),
        change(t + avg_window_ms, 0, -one, -summed),
    ))).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_ms)))

    # The hour's rows include those of the same time, the day's amounts are strictly earlier:
    # an amount that is a day old comes off just after that time.
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t")
    up_to, before = (in_bucket.rangeBetween(Window.unboundedPreceding, end) for end in (0, -1))
    inside = changes.select(
        "_k", "_b", "_row", F.sum("_n").over(up_to).alias("_n"), F.sum("_c").over(before).alias("_c"), F.sum("_s").over(before).alias("_s")
    ).where(F.col("_row").isNotNull())

    # Only buckets with transactions of their own need to know what earlier ones left.
    totals = changes.groupBy("_k", "_b").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_c", "_s")], F.max(F.col("_row").isNotNull()).alias("_own")
    )
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    left = totals.select("_k", "_b", "_own", *[F.sum(c).over(earlier).alias(f"{c}_left") for c in ("_n", "_c", "_s")]).where("_own")

    def total(name):
        return F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"{name}_left"), F.lit(0))

    average = F.when(total("_c") > 0, total("_s").cast("double") / total("_c")).otherwise(F.col("_row.amount"))
    return inside.join(left, ["_k", "_b"]).select(
        "_row.*", total("_n").cast("bigint").alias("tx_per_user_last_1h"), average.alias("avg_amount_last_24h")
    )
