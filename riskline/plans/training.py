"""Jobs that prepare and check labelled training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.config import FEATURES, SEED, TEST_SIZE
from riskline.operators import training as ops
from riskline.operators.features import model_features, training_input_checks
from riskline.sources.tables import read_table

INPUT_COLUMNS = ["row_id", "amount", "hour", "day_of_week", "tx_per_user_last_1h", "avg_amount_last_24h", "is_fraud"]


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "training_rows", spread=True).select(*INPUT_COLUMNS)


def derive_model_features(spark: SparkSession, root: str) -> DataFrame:
    """Ratio, night and high-frequency flags, and the eight-feature array per row."""
    return model_features(_rows(spark, root)).select(
        "row_id", "amount_to_avg_ratio", "is_night", "high_frequency", "features", "is_fraud"
    )


DERIVE_MODEL_FEATURES_SQL = """
WITH d AS (
  SELECT row_id, amount, hour, day_of_week, tx_per_user_last_1h, avg_amount_last_24h, is_fraud,
         CASE WHEN avg_amount_last_24h = -1 THEN NULL ELSE amount / (avg_amount_last_24h + 1) END AS amount_to_avg_ratio,
         CAST(hour IN (0, 1, 2, 3, 4, 5, 23) AS INTEGER) AS is_night,
         CAST(tx_per_user_last_1h > 5 AS INTEGER) AS high_frequency
  FROM training_rows)
SELECT row_id, amount_to_avg_ratio, is_night, high_frequency,
  CASE WHEN amount IS NULL OR hour IS NULL OR day_of_week IS NULL OR tx_per_user_last_1h IS NULL
         OR avg_amount_last_24h IS NULL OR amount_to_avg_ratio IS NULL THEN NULL
       ELSE [amount, hour, day_of_week, tx_per_user_last_1h, avg_amount_last_24h, amount_to_avg_ratio,
             is_night, high_frequency]::DOUBLE[] END AS features,
  is_fraud
FROM d
"""


def training_input_validation(spark: SparkSession, root: str) -> DataFrame:
    """Null features, bad averages, repeated rows, usable rows and frauds before training."""
    return training_input_checks(_rows(spark, root))


TRAINING_INPUT_VALIDATION_SQL = """
WITH f AS (
  SELECT *, (amount IS NULL OR hour IS NULL OR day_of_week IS NULL OR tx_per_user_last_1h IS NULL
             OR avg_amount_last_24h IS NULL) AS any_null,
         coalesce(avg_amount_last_24h = -1, false) AS bad_avg FROM training_rows)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE any_null) AS null_feature_rows,
       count(*) FILTER (WHERE bad_avg) AS bad_average_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM training_rows)) AS repeated_rows,
       count(*) FILTER (WHERE NOT any_null AND NOT bad_avg) AS usable_rows,
       count(*) FILTER (WHERE NOT any_null AND NOT bad_avg AND is_fraud = 1) AS frauds,
       count(*) FILTER (WHERE NOT any_null AND NOT bad_avg AND (hour NOT BETWEEN 0 AND 23
            OR day_of_week NOT BETWEEN 0 AND 6 OR tx_per_user_last_1h < 0 OR amount < 0)) AS out_of_range_rows
FROM f
"""


def fit_feature_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population standard deviation of each model feature."""
    return ops.fit_scaler(model_features(_rows(spark, root)))


FIT_FEATURE_SCALER_SQL = """
WITH d AS (
  SELECT amount, hour, day_of_week, tx_per_user_last_1h, avg_amount_last_24h,
         CASE WHEN avg_amount_last_24h = -1 THEN NULL ELSE amount / (avg_amount_last_24h + 1) END AS ratio,
         CAST(hour IN (0, 1, 2, 3, 4, 5, 23) AS INTEGER) AS night, CAST(tx_per_user_last_1h > 5 AS INTEGER) AS hf
  FROM training_rows),
u AS (SELECT * FROM d WHERE amount IS NOT NULL AND hour IS NOT NULL AND day_of_week IS NOT NULL
      AND tx_per_user_last_1h IS NOT NULL AND avg_amount_last_24h IS NOT NULL AND ratio IS NOT NULL),
s AS (
  SELECT 0 AS position, 'amount' AS feature, avg(amount) AS mean, stddev_pop(amount) AS sd FROM u
  UNION ALL SELECT 1, 'hour', avg(hour), stddev_pop(hour) FROM u
  UNION ALL SELECT 2, 'day_of_week', avg(day_of_week), stddev_pop(day_of_week) FROM u
  UNION ALL SELECT 3, 'tx_per_user_last_1h', avg(tx_per_user_last_1h), stddev_pop(tx_per_user_last_1h) FROM u
  UNION ALL SELECT 4, 'avg_amount_last_24h', avg(avg_amount_last_24h), stddev_pop(avg_amount_last_24h) FROM u
  UNION ALL SELECT 5, 'amount_to_avg_ratio', avg(ratio), stddev_pop(ratio) FROM u
  UNION ALL SELECT 6, 'is_night', avg(night), stddev_pop(night) FROM u
  UNION ALL SELECT 7, 'high_frequency', avg(hf), stddev_pop(hf) FROM u)
SELECT position, feature, mean, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale FROM s
"""


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Row weights that give fraud and normal rows equal total weight."""
    return ops.balanced_weights(_rows(spark, root), "is_fraud")


BALANCED_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT is_fraud, count(*) AS rows FROM training_rows GROUP BY is_fraud)
SELECT is_fraud, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
"""


def seeded_shuffle(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Labelled rows in a reproducible random order with a fresh index."""
    return ops.seeded_shuffle(_rows(spark, root), seed)


def stratified_train_test_split(spark: SparkSession, root: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Each labelled row with its split, 80/20 within each label."""
    return ops.stratified_split(_rows(spark, root), "is_fraud", test_size, seed).select("row_id", "is_fraud", "split")


def split_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split and label after the stratified split."""
    split = ops.stratified_split(_rows(spark, root), "is_fraud")
    return split.groupBy("split", "is_fraud").agg(F.count("*").alias("rows"))


# Test rows per label: the floor of 20%, plus one for the labels with the
# largest remainders until the total is ceil(20% of all rows).
_SPLIT_SIZES = """
WITH c AS (SELECT is_fraud, count(*) AS n FROM training_rows GROUP BY is_fraud),
t AS (SELECT *, (n * 2) // 10 AS fl, (n * 2) % 10 AS rem, sum(n) OVER () AS total FROM c),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, is_fraud ASC NULLS FIRST) AS rk,
             sum(fl) OVER () AS floors, (total * 2 + 9) // 10 AS test_total FROM t),
s AS (SELECT is_fraud, n, fl + CASE WHEN rk <= test_total - floors THEN 1 ELSE 0 END AS n_test FROM r)
"""

SPLIT_CLASS_COUNTS_SQL = _SPLIT_SIZES + """
SELECT 'test' AS split, is_fraud, n_test AS rows FROM s WHERE n_test > 0
UNION ALL SELECT 'train', is_fraud, n - n_test FROM s WHERE n - n_test > 0
"""

TRAINING_SET_SUMMARY_SQL = _SPLIT_SIZES + """
SELECT sum(n - n_test)::BIGINT AS train_size, sum(n_test)::BIGINT AS test_size, 8 AS n_features,
       (SELECT avg(is_fraud) FROM training_rows) AS fraud_ratio FROM s
"""


def training_set_summary(spark: SparkSession, root: str) -> DataFrame:
    """Train and test sizes, feature count and overall fraud ratio."""
    rows = _rows(spark, root)
    split = ops.stratified_split(rows, "is_fraud")
    sizes = split.agg(
        F.count_if(F.col("split") == "train").alias("train_size"),
        F.count_if(F.col("split") == "test").alias("test_size"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_ratio"),
    )
    return sizes.select("train_size", "test_size", F.lit(len(FEATURES)).alias("n_features"), "fraud_ratio")

