"""Operators on decoded topic messages: dedupe, quarantine, audits, summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.calendar import utc_date
from riskline.functions.risk import is_missing
from riskline.operators.prefix import running_sums_before


def keep_first(df: DataFrame, key: str, order: str = "msg_offset") -> DataFrame:
    """One row per non-null ``key``: the one with the smallest ``order``.

    ``min`` over a struct led by ``order`` is a plain aggregate with map-side
    partial aggregation: a key repeated many times is reduced in each map task
    before the shuffle, so a hot key never gathers in one task.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first"))
    )
    return best.select(key, *[F.col("_first." + c).alias(c) for c in [order] + rest])


def quarantine_reasons(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be scored as they stand, with the first reason.

    ``decoded`` comes from ``decode_transactions(..., object_flag=True)``.
    Reasons in order: not a JSON object, no transaction id, no user, amount
    null or NaN, no event time.
    """
    reason = (
        F.when(~F.col("_object"), F.lit("not_object"))
        .when(F.col("transaction_id").isNull(), F.lit("missing_id"))
        .when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(is_missing(F.col("amount")), F.lit("bad_amount"))
        .when(F.col("timestamp").isNull(), F.lit("missing_time"))
    )
    return decoded.select("msg_offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def lateness_by_publish_day(decoded: DataFrame) -> DataFrame:
    """Per UTC publish day: messages and how many arrive 1 min, 1 h, 1 day late."""
    rows = decoded.where(F.col("timestamp").isNotNull())
    published_ms = F.unix_millis(F.col("published_at"))
    late = published_ms - F.col("timestamp")
    return rows.groupBy(utc_date(published_ms).alias("publish_date")).agg(
        F.count("*").alias("messages"),
        F.count_if(late > 60_000).alias("late_1m"),
        F.count_if(late > 3_600_000).alias("late_1h"),
        F.count_if(late > 86_400_000).alias("late_1d"),
        F.max(late).alias("max_lateness_ms"),
    )


def sequence_runs(decoded: DataFrame, offsets_per_bucket: int = 1 << 20) -> DataFrame:
    """Producer runs of the payment counter and the numbers missing from each.

    Rows with a counter are taken in offset order per topic partition; a run
    starts at the first row and wherever the counter is 0 after a non-zero.
    A topic partition can hold most of the topic, so the order is cut into
    offset buckets: the previous row inside a bucket comes from a window over
    the bucket, the previous row of a bucket's first row from a small table
    of each bucket's last counter, and the run number is a bucket-parallel
    running count of run starts.
    """
    rows = decoded.where(F.col("seq").isNotNull()).select("msg_partition", "msg_offset", "seq").withColumn(
        "_b", F.floor(F.col("msg_offset") / F.lit(offsets_per_bucket))
    )
    in_bucket = Window.partitionBy("msg_partition", "_b").orderBy("msg_offset")
    rows = rows.withColumn("_prev", F.lag("seq").over(in_bucket))
    last = rows.groupBy("msg_partition", "_b").agg(F.max_by("seq", "msg_offset").alias("_last"))
    last = last.withColumn(
        "_prev_bucket_last", F.lag("_last").over(Window.partitionBy("msg_partition").orderBy("_b"))
    ).select("msg_partition", "_b", "_prev_bucket_last")
    rows = rows.join(last, ["msg_partition", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    starts = rows.withColumn(
        "_start",
        (prev.isNull() | ((F.col("seq") == 0) & (prev != 0))).cast("long"),
    )
    numbered = running_sums_before(
        starts, F.col("_b"), [F.col("msg_offset")], {"_starts": F.col("_start")}, group=["msg_partition"]
    ).withColumn("_run", F.col("_starts_before") + F.col("_start"))
    runs = numbered.groupBy("msg_partition", "_run").agg(
        F.min("msg_offset").alias("run_start_offset"),
        F.count("*").alias("messages"),
        F.count_distinct("seq").alias("distinct_seq"),
        F.max("seq").alias("max_seq"),
    )
    return runs.select(
        "msg_partition",
        "run_start_offset",
        "messages",
        "distinct_seq",
        "max_seq",
        (F.col("max_seq") + 1 - F.col("distinct_seq")).alias("missing_seq"),
    )


def lost_offsets(messages: DataFrame, offsets_per_bucket: int = 1 << 20) -> DataFrame:
    """Unbroken ranges of offsets missing between a topic partition's first and last message.

    With the publish times of the messages around each range. A partition can
    hold most of the topic, so the message before is sought inside buckets of
    offsets, and for a bucket's first message in a small table of last ones.
    Repeated messages leave no gap.
    """
    here = F.struct("msg_offset", "published_at")
    rows = messages.select("msg_partition", "msg_offset", "published_at", F.floor(F.col("msg_offset") / offsets_per_bucket).alias("_b"))
    inside = rows.withColumn("_before", F.lag(here).over(Window.partitionBy("msg_partition", "_b").orderBy("msg_offset")))
    last = rows.groupBy("msg_partition", "_b").agg(F.max(here).alias("_last"))
    last = last.select("msg_partition", "_b", F.lag("_last").over(Window.partitionBy("msg_partition").orderBy("_b")).alias("_last"))
    both = inside.join(last, ["msg_partition", "_b"]).withColumn("_before", F.coalesce("_before", "_last"))
    before = F.col("_before.msg_offset")
    return both.where(F.col("msg_offset") - before > 1).select(
        "msg_partition", (before + 1).alias("first_lost"), (F.col("msg_offset") - 1).alias("last_lost"),
        (F.col("msg_offset") - before - 1).alias("lost_messages"),
        F.col("_before.published_at").alias("published_before"), F.col("published_at").alias("published_after"),
    )


def payment_daily_totals(payments: DataFrame) -> DataFrame:
    """Per (UTC day, category, currency): payments, failures, amount summed in cents."""
    rows = payments.where(F.col("timestamp").isNotNull())
    cents = F.when(~is_missing(F.col("amount")), F.col("amount").try_cast("decimal(20,2)"))
    return rows.groupBy(utc_date(F.col("timestamp")).alias("day"), "category", "currency").agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.sum(cents).cast("double").alias("amount_total"),
    )


def distinct_users_daily(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC event day: estimated distinct users (HyperLogLog++) and exact messages."""
    rows = decoded.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.count("*").alias("messages"),
    )


def amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: payments and approximate p50, p90, p99 of clean amounts.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    present in the data, with rank error at most ``1 / accuracy`` of the rows.
    """
    rows = payments.where(~is_missing(F.col("amount")))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("category").agg(F.count("*").alias("payments"), q.alias("_q")).select(
        "category", "payments", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_users(decoded: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most messages, with their message counts.

    Counting is a partial aggregation (a hot user is summed in each map task),
    and the top ``k`` is a per-partition top-k merged once; the counts are
    exact, which meets any error bound an estimate would have to meet.
    """
    counts = decoded.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("estimate"))
    return counts.orderBy(F.desc("estimate"), F.asc("user_id")).limit(k)


# Watermark delays to evaluate: 1 minute, 10 minutes, 1 hour, 6 hours, 1 day, 7 days.
WATERMARK_DELAYS_MS = [60_000, 600_000, 3_600_000, 21_600_000, 86_400_000, 604_800_000]


def watermark_drops(decoded: DataFrame, delays_ms: list[int] = WATERMARK_DELAYS_MS, bucket_ms: int = 1_000) -> DataFrame:
    """For each watermark delay, how many messages a stream would drop as late.

    Messages are taken in publish order (time, partition, offset). A message is
    dropped under delay d when its event time is more than d behind the
    largest event time published before it. That running maximum is computed
    bucket-parallel: inside one second of publish time by a window, across
    seconds from a small table of per-second maxima.
    """
    pub = F.unix_millis(F.col("published_at"))
    rows = decoded.where(F.col("timestamp").isNotNull()).select(
        pub.alias("_p"), "msg_partition", "msg_offset", F.col("timestamp").alias("_t"),
        F.floor(pub / F.lit(bucket_ms)).alias("_b"),
    )
    inside = Window.partitionBy("_b").orderBy("_p", "msg_partition", "msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_max_in", F.max("_t").over(inside))
    per_bucket = rows.groupBy("_b").agg(F.max("_t").alias("_bmax"))
    # One row per second of publish time: a bounded table.
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_b", F.max("_bmax").over(earlier).alias("_max_before"))
    joined = rows.join(offsets, "_b")
    behind = F.greatest(F.col("_max_in"), F.col("_max_before")) - F.col("_t")
    counts = joined.agg(
        F.count("*").alias("messages"),
        *[F.count_if(behind > d).alias(f"d{i}") for i, d in enumerate(delays_ms)],
    )
    entries = F.array(*[
        F.struct(F.lit(d).cast("long").alias("delay_ms"), F.col("messages"), F.col(f"d{i}").alias("dropped"))
        for i, d in enumerate(delays_ms)
    ])
    return counts.select(F.inline(entries)).withColumn(
        "dropped_share", F.when(F.col("messages") > 0, F.col("dropped") / F.col("messages"))
    )
