"""The highest values of a key's events within a fixed time before each of other rows.

A running total can be subtracted from another, a maximum can't. So time is cut
into buckets, and a row's look-back is put together from three maxima: of the
oldest bucket from where the look-back begins, of the whole buckets between,
and of the row's own bucket up to the row. The first and the last are running
maxima inside a bucket, the one between runs over one row per bucket, and no
task holds more of a key than one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.config import DAY_MS

EARLIEST = -(2**63)
BUCKET_MS = 60_000


def highest_before(rows: DataFrame, events: DataFrame, values: list[str], key: str = "user_id", ts: str = "timestamp",
                   row_id: str = "id", look_back_ms: int = DAY_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add the maximum of each of ``values`` over the key's events in [t - look_back_ms, t].

    ``rows`` has one row per ``row_id`` and its time t in ``ts``; both tables
    have a non-null ``key`` and ``ts``. Null values don't count; a row without
    an event that has one gets null. ``look_back_ms`` is a multiple of
    ``bucket_ms``. Repeated events change nothing.
    """
    if look_back_ms % bucket_ms or look_back_ms <= bucket_ms:
        raise ValueError("the look-back is a multiple of the bucket width")
    names = [f"_v{i}" for i in range(len(values))]
    kinds = [events.schema[v].dataType.simpleString() for v in values]
    row_kind = rows.schema.simpleString()
    begin = F.coalesce(F.try_subtract(F.col(ts), F.lit(look_back_ms)), F.lit(EARLIEST))

    def point(at, row):
        return F.struct(at.alias("_t"), row.alias("_row"))

    asked = rows.select(
        F.col(key).alias("_k"), F.col(row_id).alias("_id"),
        F.inline(F.array(point(F.col(ts), F.struct(*rows.columns)), point(begin, F.lit(None).cast(row_kind)))),
        *[F.lit(None).cast(kind).alias(name) for kind, name in zip(kinds, names)],
    )
    given = events.select(
        F.col(key).alias("_k"), F.lit(None).cast(rows.schema[row_id].dataType).alias("_id"), F.col(ts).alias("_t"),
        F.lit(None).cast(row_kind).alias("_row"), *[F.col(v).alias(name) for v, name in zip(values, names)],
    )
    bucket = F.floor(F.col("_t") / F.lit(bucket_ms))
    both = asked.unionByName(given).withColumn("_b", bucket)

    by_time = Window.partitionBy("_k", "_b").orderBy("_t")
    up_to = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_on = Window.partitionBy("_k", "_b").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = both.select(
        "_k", "_b", "_id", "_row",
        *[F.when(F.col("_row").isNotNull(), F.max(n).over(up_to)).otherwise(F.max(n).over(from_on)).alias(n) for n in names],
    ).where(F.col("_id").isNotNull())

    whole = both.groupBy("_k", "_b").agg(*[F.max(n).alias(n) for n in names])
    between = Window.partitionBy("_k").orderBy("_b").rangeBetween(1 - look_back_ms // bucket_ms, -1)
    between = whole.select("_k", "_b", *[F.max(n).over(between).alias(f"_m{n}") for n in names])
    joined = ends.join(between, ["_k", "_b"])
    found = joined.groupBy("_id").agg(
        F.max("_row").alias("_row"),
        *[F.max(F.when(F.col("_row").isNull(), F.col(n)).otherwise(F.greatest(n, f"_m{n}"))).alias(n) for n in names],
    )
    return found.select("_row.*", *[F.col(n).alias(v) for n, v in zip(names, values)])
