"""Jobs that score through the SQL function ``ai_model_predict``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.config import DEFAULT_MODEL_NAME
from riskline.functions.sql import register_model_function, register_rule_function
from riskline.plans.bundle import latest_bundle
from riskline.session import run_folder
from riskline.sources.catalog import read_committed
from riskline.sources.tables import read_table


def rule_risk_function(spark: SparkSession, root: str) -> DataFrame:
    """Stored amounts scored by ``ai_model_predict(amount)``, the amount rule."""
    register_rule_function(spark)
    read_table(spark, root, "scored_txns").createOrReplaceTempView("scored_txns")
    return spark.sql(
        "SELECT transaction_id, amount, ai_model_predict(amount) AS rule_score, "
        "ai_model_predict(amount) >= 0.5D AS rule_flag FROM scored_txns"
    )


RULE_RISK_FUNCTION_SQL = """
SELECT transaction_id, amount,
  CASE WHEN amount IS NULL OR isnan(amount) THEN NULL WHEN amount > 5000 THEN 0.75
       WHEN amount > 2000 THEN 0.45 ELSE 0.15 END::DOUBLE AS rule_score,
  CASE WHEN amount IS NULL OR isnan(amount) THEN NULL ELSE amount > 5000 END AS rule_flag
FROM scored_txns
"""


def model_risk_function(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Stored transactions scored by ``ai_model_predict(amount, timestamp)`` with the latest bundle."""
    register_model_function(spark, latest_bundle(spark, root, model_name))
    read_table(spark, root, "scored_txns", spread=True).createOrReplaceTempView("scored_txns")
    return spark.sql("SELECT transaction_id, amount, ai_model_predict(amount, timestamp) AS score FROM scored_txns")


def rescore_scored_table(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME,
                         target: str | None = None) -> DataFrame:
    """Backfill: re-score every stored row with the latest bundle into a new table.

    The source table is only read. Returns the new table as committed.
    """
    register_model_function(spark, latest_bundle(spark, root, model_name))
    read_table(spark, root, "scored_txns", spread=True).createOrReplaceTempView("scored_txns")
    rescored = spark.sql(
        "SELECT transaction_id, timestamp, amount, ai_risk_score AS old_score, "
        "ai_model_predict(amount, timestamp) AS new_score, "
        "ai_model_predict(amount, timestamp) >= 0.5D AS new_flag FROM scored_txns"
    )
    target = target or run_folder(spark, "rescored")
    rescored.write.mode("errorifexists").parquet(target)
    return read_committed(spark, target)
