"""Exact and approximate quantiles of a column, computed without one big group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.operators.prefix import running_sums_before


def value_bucket(v: Column, lo: float, hi: float, buckets: int = 1 << 20) -> Column:
    """Monotone bucket of a value within [lo, hi]; values outside go to the end buckets."""
    width = (hi - lo) / buckets
    clipped = F.least(F.greatest(v, F.lit(lo)), F.lit(hi))
    return F.floor((clipped - F.lit(lo)) / F.lit(width)).cast("long")


def exact_quantile(values: DataFrame, col: str, q: float, lo: float, hi: float) -> DataFrame:
    """The ``q`` quantile with linear interpolation at position ``q * (n - 1)``, and ``n``.

    Values collapse to distinct values with counts; a bucket-parallel running
    count then locates the two order statistics around the position. ``lo`` and
    ``hi`` only spread the buckets; values outside them stay exact. ``values``
    is read twice (the count, then the ranking), so pass a stored table.
    """
    v = F.col(col)
    distinct = values.where(v.isNotNull() & ~F.isnan(v)).groupBy(v.alias("_v")).agg(F.count("*").alias("_c"))
    ranked = running_sums_before(distinct, value_bucket(F.col("_v"), lo, hi), [F.col("_v")], {"_c": F.col("_c")})
    n = values.where(v.isNotNull() & ~F.isnan(v)).count()
    ranked = ranked.withColumn("n", F.lit(n).cast("long"))
    pos = F.lit(q) * (F.col("n") - 1)
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
    covers = lambda r: (F.col("_c_before") <= r) & (r < F.col("_c_before") + F.col("_c"))
    picked = ranked.agg(
        F.max(F.when(covers(lo_rank), F.col("_v"))).alias("_lo"),
        F.max(F.when(covers(hi_rank), F.col("_v"))).alias("_hi"),
        F.max(pos - lo_rank).alias("_frac"),
        F.max("n").alias("n"),
    )
    return picked.select(
        (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("quantile"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
