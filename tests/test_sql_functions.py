"""The SQL-callable scorer agrees with the DataFrame scoring path and the rule SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskline.plans import bundle as bundle_plans
from riskline.plans import sqlfunctions
from riskline.sources.tables import read_table
from riskline.streaming import jobs
from tests.oracle import assert_same_rows


def test_rule_function_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = str(data_root / folder)
        assert_same_rows(sqlfunctions.rule_risk_function(spark, root), root, sqlfunctions.RULE_RISK_FUNCTION_SQL)


def test_rule_function_goldens(spark):
    sqlfunctions.register_rule_function(spark)
    got = spark.sql(
        "SELECT ai_model_predict(x) FROM VALUES (-5D), (0D), (2000D), (2000.01D), (5000D), (5000.01D), "
        "(CAST(NULL AS DOUBLE)), (CAST('NaN' AS DOUBLE)) AS t(x)"
    ).collect()
    assert [r[0] for r in got] == [0.15, 0.15, 0.15, 0.45, 0.45, 0.75, None, None]


def test_model_function_matches_dataframe_scoring(spark, sf001):
    bundle = bundle_plans.latest_bundle(spark, sf001)
    via_sql = sqlfunctions.model_risk_function(spark, sf001)
    stored = read_table(spark, sf001, "scored_txns").where(F.col("timestamp").isNotNull())
    via_df = jobs.score_transactions(spark, stored.select("transaction_id", "user_id", "amount", "timestamp", "is_fraud"), bundle)
    a = sorted((r[0], r[1]) for r in via_sql.where(F.col("transaction_id").isNotNull()).join(
        stored.select("transaction_id").distinct(), "transaction_id").select("transaction_id", "score").collect())
    b = sorted((r[0], r[1]) for r in via_df.where(F.col("transaction_id").isNotNull()).select("transaction_id", "ai_risk_score").collect())
    assert a == b
