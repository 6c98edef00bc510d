"""Jobs that apply the latest registered model bundle to labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.config import CONTAMINATION, DEFAULT_MODEL_NAME, FEATURES
from riskline.functions.risk import flag
from riskline.operators import model as m
from riskline.operators.features import model_features
from riskline.operators.quantiles import exact_quantile
from riskline.operators.scoring import model_risk, prediction_columns, with_model_parts
from riskline.plans.training import _rows
from riskline.session import materialize
from riskline.sources.tables import read_table


def registry_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The registry, forest node and scaler tables of a data folder."""
    return (
        read_table(spark, root, "model_versions"),
        read_table(spark, root, "forest_nodes"),
        read_table(spark, root, "scaler_stats"),
    )


def latest_bundle(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> m.Bundle:
    """Load the bundle a scoring job uses: the numerically highest version."""
    registry, nodes, scaler = registry_tables(spark, root)
    return m.load_latest_bundle(spark, registry, nodes, scaler, model_name)


def _scored_rows(spark: SparkSession, root: str, bundle: m.Bundle | None = None) -> DataFrame:
    bundle = bundle or latest_bundle(spark, root)
    return with_model_parts(spark, model_features(_rows(spark, root)), bundle)


def latest_model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Per model name: the version a scorer loads, its run, and whether it is complete."""
    return m.latest_bundles(*registry_tables(spark, root))


LATEST_MODEL_BUNDLE_SQL = """
WITH latest AS (
  SELECT model_name, arg_max(version, TRY_CAST(trim(version) AS DECIMAL(38, 0))) AS version,
         arg_max(run_id, TRY_CAST(trim(version) AS DECIMAL(38, 0))) AS run_id
  FROM model_versions WHERE TRY_CAST(trim(version) AS DECIMAL(38, 0)) IS NOT NULL GROUP BY model_name),
f AS (SELECT run_id, bool_or(forest = 'random_forest') AS rf, bool_or(forest = 'isolation_forest') AS iso
      FROM forest_nodes GROUP BY run_id),
s AS (SELECT run_id, count(DISTINCT position) = 8 AS sc FROM scaler_stats WHERE position BETWEEN 0 AND 7 GROUP BY run_id)
SELECT l.model_name, l.version, l.run_id, coalesce(f.rf AND f.iso AND s.sc, false) AS complete
FROM latest l LEFT JOIN f USING (run_id) LEFT JOIN s USING (run_id)
"""


def bundle_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Forest probability, clipped isolation score, blended risk and flag per labelled row."""
    rows = _scored_rows(spark, root)
    return rows.select("row_id", *prediction_columns(F.col("_rf"), F.col("_raw"))).select(
        "row_id", "risk_score", "is_anomaly", "rf_fraud_probability", "isolation_anomaly_score"
    )


def forest_fraud_probability(spark: SparkSession, root: str) -> DataFrame:
    """The latest random forest's class-1 probability and label per labelled row."""
    rows = _scored_rows(spark, root)
    return rows.select(
        "row_id", F.col("_rf").alias("probability"), (F.col("_rf") > 0.5).cast("int").alias("prediction")
    )


def isolation_raw_scores(spark: SparkSession, root: str) -> DataFrame:
    """The latest isolation forest's raw score per labelled row (lower is more anomalous)."""
    return _scored_rows(spark, root).select("row_id", F.col("_raw").alias("raw_score"))


def contamination_cutoff(spark: SparkSession, root: str, contamination: float = CONTAMINATION) -> DataFrame:
    """The raw isolation score below which the most anomalous 5% of rows fall."""
    raw = materialize(_scored_rows(spark, root).select(F.col("_raw").alias("raw")), "raw-scores")
    q = exact_quantile(raw, "raw", contamination, -1.0, 0.0)
    return q.select(F.col("quantile").alias("cutoff"), F.col("n").alias("rows"))


def approx_contamination_cutoff(spark: SparkSession, root: str, contamination: float = CONTAMINATION,
                                accuracy: int = 10_000) -> DataFrame:
    """The 5th-percentile raw score from a one-pass sketch (rank error 1 / accuracy)."""
    raw = _scored_rows(spark, root).where(F.col("_raw").isNotNull())
    return raw.agg(
        F.percentile_approx("_raw", contamination, accuracy).alias("cutoff"), F.count("*").alias("rows")
    )


def minmax_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Raw scores rescaled to [0, 1] by the set's minimum and maximum (1 = most anomalous)."""
    rows = materialize(_scored_rows(spark, root).select("row_id", F.col("_raw").alias("raw")), "raw-scores")
    lo, hi = rows.agg(F.min("raw"), F.max("raw")).first()
    if lo is None or hi == lo:
        return rows.select("row_id", F.lit(None).cast("double").alias("anomaly"))
    anomaly = F.lit(1.0) - (F.col("raw") - F.lit(lo)) / F.lit(hi - lo)
    return rows.select("row_id", anomaly.alias("anomaly"))


def apply_latest_scaler(spark: SparkSession, root: str) -> DataFrame:
    """The eight features of each labelled row scaled by the latest bundle's scaler."""
    bundle = latest_bundle(spark, root)
    rows = model_features(_rows(spark, root))
    if bundle.mean is None:
        return rows.select("row_id", F.lit(None).cast("array<double>").alias("scaled"))
    z = m.scaled_columns(bundle, [F.col(f) for f in FEATURES])
    return rows.select("row_id", F.when(F.col("features").isNull(), F.lit(None)).otherwise(F.array(*z)).alias("scaled"))


def champion_challenger_comparison(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Flags of the two newest complete bundles on the same labelled rows."""
    registry, nodes, scaler = registry_tables(spark, root)
    newest = m.complete_versions(registry, nodes, scaler, model_name).select("run_id", "version").limit(2).collect()
    if len(newest) < 2:
        raise ValueError(f"{model_name} has fewer than two complete versions")
    challenger = m.load_run(spark, nodes, scaler, newest[0]["run_id"], model_name, newest[0]["version"])
    champion = m.load_run(spark, nodes, scaler, newest[1]["run_id"], model_name, newest[1]["version"])
    rows = model_features(_rows(spark, root))
    rows = with_model_parts(spark, rows, champion, prefix="_a")
    rows = with_model_parts(spark, rows, challenger, prefix="_b")
    a = model_risk(F.col("_arf"), F.col("_araw"))
    b = model_risk(F.col("_brf"), F.col("_braw"))
    both = rows.select("is_fraud", a.alias("a"), b.alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    fa, fb = flag(F.col("a")), flag(F.col("b"))
    fraud = F.col("is_fraud") == 1
    return both.agg(
        F.count("*").alias("rows"),
        F.count_if(fa).alias("flagged_champion"),
        F.count_if(fb).alias("flagged_challenger"),
        F.count_if(fa & fb).alias("flagged_both"),
        F.count_if(fa & fraud).alias("fraud_caught_champion"),
        F.count_if(fb & fraud).alias("fraud_caught_challenger"),
        F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_diff"),
    )

