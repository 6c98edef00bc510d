"""Testing how well a forest trained on the past finds the fraud that follows."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.config import RANDOM_FOREST, RF_TREES
from riskline.functions.calendar import utc_day_number
from riskline.operators.features import model_features
from riskline.operators.forests import fit_random_forest, with_run
from riskline.operators.metrics import classification_report
from riskline.operators.model import load_run
from riskline.operators.scoring import with_model_parts
from riskline.plans.history import history_input
from riskline.plans.models import labelled_traffic, scale_and_weight
from riskline.session import materialize, run_folder
from riskline.sources.tables import spread_partitions

BACKTEST_COLUMNS = (
    "week_start date, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint, "
    "precision double, recall double, f1 double"
)


def _measure(spark: SparkSession, train: DataFrame, test: DataFrame, trees: int) -> tuple[float, float, float]:
    """Precision, recall and F1 of fraud in ``test`` by a forest and scaler fitted on ``train``."""
    run_id = uuid.uuid4().hex
    run_dir = run_folder(spark, "backtest")
    scaled, scaler = scale_and_weight(model_features(train), run_id)
    nodes = with_run(fit_random_forest(spark, scaled, f"{run_dir}/mllib_model", trees=trees), run_id, RANDOM_FOREST)
    scored = with_model_parts(spark, model_features(test), load_run(spark, nodes, scaler, run_id))
    fraud = classification_report(scored, F.col("is_fraud") == 1, F.col("_rf") > 0.5).where("label = '1'").first()
    return fraud["precision"], fraud["recall"], fraud["f1"]


def backtest_by_week(spark: SparkSession, rows: DataFrame, trees: int = RF_TREES) -> DataFrame:
    """One row per week after the first: a forest trained on all earlier weeks, tested on that week.

    ``rows`` is a stored table of training rows with their UTC ``day`` (days
    since 1970). Weeks are blocks of seven days from the first day on; those
    without rows are left out. The measures are null where the earlier rows
    have one label only.
    """
    first = rows.agg(F.min("day")).first()[0]
    if first is None:
        return spark.createDataFrame([], BACKTEST_COLUMNS)
    week = F.floor((F.col("day") - first) / 7)
    # One small row per week; the tests of single weeks then run as Spark jobs of their own.
    weeks = rows.groupBy(week.alias("week")).agg(F.count("*").alias("n"), F.sum("is_fraud").alias("frauds")).orderBy("week").collect()

    def measure(begin: int, n: int, frauds: int) -> tuple:
        if frauds in (0, n):
            return None, None, None
        return _measure(spark, rows.where(F.col("day") < begin), rows.where(F.col("day").between(begin, begin + 6)), trees)

    tasks, n, frauds = [], weeks[0]["n"], weeks[0]["frauds"]
    with ThreadPoolExecutor(max_workers=2) as pool:
        for row in weeks[1:]:
            begin = first + 7 * row["week"]
            known = (date(1970, 1, 1) + timedelta(days=begin), n, frauds, row["n"], row["frauds"])
            tasks.append((known, pool.submit(measure, begin, n, frauds)))
            n, frauds = n + row["n"], frauds + row["frauds"]
        return spark.createDataFrame([(*known, *task.result()) for known, task in tasks], BACKTEST_COLUMNS)


def weekly_model_backtest(spark: SparkSession, root: str, trees: int = RF_TREES) -> DataFrame:
    """Train on the scoring topic's labelled transactions up to each week, and test on that week."""
    rows = labelled_traffic(history_input(spark, root), keep=("timestamp",))
    table = materialize(rows.withColumn("day", utc_day_number(F.col("timestamp"))).drop("timestamp"), "backtest-rows")
    return backtest_by_week(spark, spread_partitions(table), trees)
