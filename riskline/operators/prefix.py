"""Running sums in a global order without moving everything to one task.

A plain ``Window.orderBy(...)`` with no partition sends every row to a single
task. Here rows are first cut into buckets that are monotone in the order;
bucket totals form a small table whose running sum gives each bucket's offset,
and the running sum inside a bucket is a window partitioned by the bucket. The
sum of both is the running sum over all rows, computed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums_before(
    df: DataFrame,
    bucket: Column,
    order: list[Column],
    sums: dict[str, Column],
    group: list[str] | None = None,
) -> DataFrame:
    """Add ``<name>_before``: the sum of ``sums[name]`` over all earlier rows.

    Earlier means a smaller ``bucket``, or the same bucket and an earlier
    position in ``order``, within the same ``group`` (all rows when no group).
    ``bucket`` must be monotone in ``order`` and should have many values, so
    that no bucket holds a large share of the rows.
    """
    group = list(group or [])
    names = list(sums)
    tmp = df.withColumn("_bucket", bucket)
    for name, expr in sums.items():
        tmp = tmp.withColumn("_w_" + name, expr)

    totals = tmp.groupBy(*group, "_bucket").agg(*[F.sum("_w_" + n).alias("_t_" + n) for n in names])
    before_bucket = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group,
        "_bucket",
        *[F.coalesce(F.sum("_t_" + n).over(before_bucket), F.lit(0)).alias("_o_" + n) for n in names],
    )

    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = tmp.select(
        "*", *[F.coalesce(F.sum("_w_" + n).over(inside), F.lit(0)).alias("_l_" + n) for n in names]
    )
    out = local.join(offsets, on=[*group, "_bucket"], how="inner")
    for n in names:
        out = out.withColumn(n + "_before", F.col("_o_" + n) + F.col("_l_" + n))
    drop = ["_bucket"] + [p + n for n in names for p in ("_w_", "_l_", "_o_")]
    return out.drop(*drop)


def hash_bucket(h: Column, bits: int = 20) -> Column:
    """Top ``bits`` bits of a 64-bit hash as a non-negative bucket number.

    Monotone in the hash taken as an unsigned number.
    """
    return F.shiftrightunsigned(h, 64 - bits)


def unsigned_order(h: Column) -> Column:
    """A signed long that sorts like ``h`` read as unsigned (flip the sign bit)."""
    return h.bitwiseXOR(F.lit(-0x8000000000000000))
