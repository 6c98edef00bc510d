"""Preparing labelled rows for training: order, split, scaler and class weights.

Reproducible randomness comes from hashing the seed with a row's content, not
from ``rand()``, whose stream depends on partitioning. Identical copies of a
row are collapsed to one row with a count first (a grouped count, combined
map-side), so a row repeated very many times never becomes one hot task; the
copies are expanded again only at the end.

Global positions (a shuffle index, the first k rows of a class) come from
bucket-parallel running sums over the hash order, never from a window over
the whole table.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.config import FEATURES, SEED, TEST_SIZE
from riskline.operators.prefix import hash_bucket, running_sums_before, unsigned_order

HASH_BUCKET_BITS = 20


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct row, with ``_copies`` = how many times it occurs."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))


def seeded_hash(rows: DataFrame, seed: int) -> Column:
    """A 64-bit hash of the seed and every column (nulls included)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns if not c.startswith("_")])


def positions(distinct: DataFrame, seed: int, group: list[str] | None = None) -> DataFrame:
    """Add ``_before``: copies of rows earlier in seeded hash order (within ``group``)."""
    h = seeded_hash(distinct, seed)
    keyed = distinct.withColumn("_h", h)
    order = [unsigned_order(F.col("_h"))] + [F.col(c) for c in distinct.columns if not c.startswith("_")]
    out = running_sums_before(keyed, hash_bucket(F.col("_h"), HASH_BUCKET_BITS), order, {"_pos": F.col("_copies")}, group)
    return out.withColumnRenamed("_pos_before", "_before").drop("_h")


def seeded_shuffle(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Every row once (copies as separate rows) with ``shuffle_index`` 0..n-1.

    The order is the seeded hash order, the same for any partitioning.
    """
    placed = positions(collapse_copies(rows), seed)
    expanded = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("_copies").cast("int") - 1)).alias("_k"))
    return expanded.select((F.col("_before") + F.col("_k")).cast("bigint").alias("shuffle_index"), *rows.columns)


def split_sizes(rows: DataFrame, label: str, test_size: float = TEST_SIZE) -> DataFrame:
    """Per label: rows and test rows; each floor or ceil of its share, summing to ceil(test_size * n).

    Labels first get the floor of their share; the remaining test rows go one
    each to the labels with the largest fractional parts. The table has one
    row per label value, so the windows here are small.
    """
    share = Fraction(test_size).limit_denominator(1_000_000)
    num, den = share.numerator, share.denominator
    counts = rows.groupBy(label).agg(F.count("*").alias("n_label"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Exact integer arithmetic: n * num = den * floor + remainder.
    scaled = F.col("n_label") * F.lit(num)
    with_floor = counts.select(
        "*",
        F.floor(scaled / F.lit(den)).alias("_floor"),
        F.pmod(scaled, F.lit(den)).alias("_rem"),
        F.sum("n_label").over(everything).alias("_n"),
    )
    total = F.floor((F.col("_n") * F.lit(num) + F.lit(den - 1)) / F.lit(den))
    with_total = with_floor.select(
        "*",
        total.alias("_total"),
        F.sum("_floor").over(everything).alias("_floors"),
        F.row_number().over(Window.orderBy(F.desc("_rem"), F.col(label).asc_nulls_first())).alias("_rank"),
    )
    extra = (F.col("_rank") <= (F.col("_total") - F.col("_floors"))).cast("long")
    return with_total.select(label, "n_label", (F.col("_floor") + extra).cast("long").alias("n_test"))


def stratified_split(rows: DataFrame, label: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Every row with ``split`` 'test' or 'train'; per label exactly ``n_test`` test rows.

    Within a label the first ``n_test`` copies in seeded hash order are test.
    Counts per hash bucket tell in which bucket each label's last test row
    lies. Rows of all other buckets get their part from their hash alone, and
    only that one bucket's rows are ranked, so the table isn't shuffled.
    """
    sizes = split_sizes(rows, label, test_size).select(F.col(label).alias("_label"), "n_test")
    keyed = rows.withColumn("_b", hash_bucket(seeded_hash(rows, seed), HASH_BUCKET_BITS))
    counts = keyed.groupBy(label, "_b").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    reached = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    wanted = F.col("n_test") - F.col("_before")
    # One row per label value.
    cuts = reached.join(sizes, F.col(label).eqNullSafe(F.col("_label"))).where((wanted > 0) & (wanted <= F.col("_n"))).select(
        label, "_b", wanted.alias("_left")
    ).collect()

    def per_label(number: int) -> Column:
        return reduce(lambda otherwise, cut: F.when(F.col(label).eqNullSafe(F.lit(cut[0])), cut[number]).otherwise(otherwise), cuts, F.lit(-1))

    placed = keyed.withColumn("_cut", per_label(1))
    sure = placed.where("_b <> _cut").select(*rows.columns, F.when(F.col("_b") < F.col("_cut"), "test").otherwise("train").alias("split"))

    # Equal rows count as one with its copies, however many share the bucket.
    distinct = collapse_copies(placed.where("_b = _cut").select(*rows.columns)).withColumn("_h", unsigned_order(seeded_hash(rows, seed)))
    order = Window.partitionBy(label).orderBy("_h", *rows.columns).rowsBetween(Window.unboundedPreceding, -1)
    left = per_label(2) - F.coalesce(F.sum("_copies").over(order), F.lit(0))
    ranked = distinct.withColumn("_test", F.least(F.greatest(left, F.lit(0)), F.col("_copies")))
    copy = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    close = ranked.select("*", copy).select(*rows.columns, F.when(F.col("_copy") <= F.col("_test"), "test").otherwise("train").alias("split"))
    return sure.unionByName(close)


def fit_scaler(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature position: name, mean and population standard deviation (1 when 0).

    Rows with any null feature are left out. One aggregation pass.
    """
    ok = F.lit(True)
    for f in features:
        ok = ok & F.col(f).isNotNull()
    stats = rows.where(ok).agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
            )
            for i, f in enumerate(features)
        ]
    )
    return stats.select(F.inline(entries))


def balanced_weights(rows: DataFrame, label: str) -> DataFrame:
    """Per label value: rows and weight ``n / (k * rows)``, k = labels present."""
    counts = rows.groupBy(label).agg(F.count("*").alias("rows"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select(
        label,
        "rows",
        (F.sum("rows").over(everything) / (F.count("*").over(everything) * F.col("rows"))).alias("weight"),
    )
