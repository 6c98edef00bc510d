"""The model registry and bundle storage.

A bundle root holds ``model_versions`` (the registry table) and one folder per
training run under ``runs/<run_id>`` with the run's ``forest_nodes``,
``scaler_stats``, ``features`` (feature order), ``params`` and ``metrics``
tables. A new version is one more than the largest integer version of its
model name; the registry is append-only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators.model import version_number
from riskline.schemas import MODEL_VERSIONS


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The registry table at ``path``; empty when it does not exist yet."""
    try:
        return spark.read.parquet(path).select(*MODEL_VERSIONS.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], MODEL_VERSIONS)


def next_version(registry: DataFrame, model_name: str) -> str:
    """One more than the largest integer version of ``model_name`` ("1" if none)."""
    top = registry.where(F.col("model_name") == model_name).agg(F.max(version_number(F.col("version")))).first()[0]
    return "1" if top is None else str(int(top) + 1)


def register_version(spark: SparkSession, registry_path: str, model_name: str, run_id: str, status: str = "READY") -> DataFrame:
    """Append ``run_id`` as the next version of ``model_name``; return the registry after it.

    Registrations of one name must not run concurrently: two at once could
    both take the same next version.
    """
    version = next_version(read_registry(spark, registry_path), model_name)
    row = spark.createDataFrame([(run_id, model_name, version, None, status)], MODEL_VERSIONS).withColumn(
        "created_at", F.current_timestamp()
    )
    row.write.mode("append").parquet(registry_path)
    return read_registry(spark, registry_path)


def run_path(bundle_root: str, run_id: str) -> str:
    """Folder of one training run below a bundle root."""
    return f"{bundle_root.rstrip('/')}/runs/{run_id}"


def save_bundle_tables(
    spark: SparkSession,
    bundle_root: str,
    run_id: str,
    nodes: DataFrame,
    scaler: DataFrame,
    features: list[str],
    params: dict,
    metrics: DataFrame | None = None,
) -> str:
    """Write a run's forests, scaler, feature order, parameters and metrics; return its folder."""
    path = run_path(bundle_root, run_id)
    nodes.write.mode("errorifexists").parquet(f"{path}/forest_nodes")
    scaler.write.mode("errorifexists").parquet(f"{path}/scaler_stats")
    spark.createDataFrame(list(enumerate(features)), "position int, feature string").write.parquet(f"{path}/features")
    spark.createDataFrame([(k, str(v)) for k, v in params.items()], "name string, value string").write.parquet(f"{path}/params")
    if metrics is not None:
        metrics.write.parquet(f"{path}/metrics")
    return path


def bundle_tables(spark: SparkSession, bundle_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Registry, node and scaler tables of every run under a bundle root."""
    root = bundle_root.rstrip("/")
    return (
        read_registry(spark, f"{root}/model_versions"),
        spark.read.parquet(f"{root}/runs/*/forest_nodes"),
        spark.read.parquet(f"{root}/runs/*/scaler_stats"),
    )
