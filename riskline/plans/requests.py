"""Jobs over scoring requests: single calls and batch calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.config import DEFAULT_MODEL_NAME
from riskline.functions.features import with_derived_features
from riskline.operators import requests as ops
from riskline.operators.model import Bundle
from riskline.operators.scoring import prediction_columns, with_model_parts
from riskline.plans.bundle import latest_bundle
from riskline.sources.tables import read_table

PREDICTION_COLUMNS = ["risk_score", "is_anomaly", "rf_fraud_probability", "isolation_anomaly_score"]
MODEL_UNAVAILABLE = "model_unavailable"


def normalize_predict_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each single request coerced to typed features, with defaults and validity."""
    calls = read_table(spark, root, "predict_calls", spread=True)
    return ops.normalize_requests(calls).drop("cause")


def predict_call_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Single requests per validation cause."""
    return ops.error_summary(ops.normalize_requests(read_table(spark, root, "predict_calls", spread=True)))


def score_requests(spark: SparkSession, calls: DataFrame, bundle: Bundle, keep=("call_id",)) -> DataFrame:
    """Model reply per single request: prediction columns, or ``error`` and nulls.

    Shared by the batch job and the request stream; one narrow plan, no shuffle.
    """
    norm = ops.normalize_requests(calls, keep=keep)
    if not bundle.complete:
        return norm.select(*keep, *[F.lit(None).cast("double" if c != "is_anomaly" else "boolean").alias(c) for c in PREDICTION_COLUMNS],
                           F.lit(MODEL_UNAVAILABLE).alias("error"))
    feats = with_derived_features(norm)
    parts = with_model_parts(spark, feats, bundle)
    ok = F.col("is_valid")
    preds = prediction_columns(F.col("_rf"), F.col("_raw"))
    return parts.select(
        *keep,
        *[F.when(ok, p).alias(name) for p, name in zip(preds, PREDICTION_COLUMNS)],
        F.when(~ok, F.col("cause")).alias("error"),
    )


def score_predict_calls(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Prediction or error for every single request, with the latest bundle."""
    bundle = latest_bundle(spark, root, model_name)
    return score_requests(spark, read_table(spark, root, "predict_calls", spread=True), bundle)


def explode_batch_instances(spark: SparkSession, root: str) -> DataFrame:
    """One row per instance of each batch request, keeping its list position."""
    return ops.explode_instances(read_table(spark, root, "batch_calls", spread=True))


def score_instances(spark: SparkSession, calls: DataFrame, bundle: Bundle) -> DataFrame:
    """Score every instance of every batch call in place.

    A bad instance gets 0.0, false and an error and leaves its neighbours
    alone; a rejected call gives one row with null position and an error.
    """
    inst = ops.explode_instances(calls)
    norm = ops.parse_requests(inst, "instance", empty_is_error=False, keep=("call_id", "position", "is_error"))
    if bundle.complete:
        scored = with_model_parts(spark, with_derived_features(norm), bundle)
        preds = prediction_columns(F.col("_rf"), F.col("_raw"))
        risk, flagged = preds[0], preds[1]
    else:
        scored, risk, flagged = norm, F.lit(None).cast("double"), F.lit(None).cast("boolean")
    valid = F.col("cause") == "ok"
    instance_ok = valid & F.lit(bundle.complete)
    instance_error = F.when(~valid, F.col("cause")).when(~F.lit(bundle.complete), F.lit(MODEL_UNAVAILABLE))
    return scored.select(
        "call_id",
        "position",
        F.when(F.col("is_error"), F.lit(None).cast("double")).when(instance_ok, risk).otherwise(F.lit(0.0)).alias("risk_score"),
        F.when(F.col("is_error"), F.lit(None).cast("boolean")).when(instance_ok, flagged).otherwise(F.lit(False)).alias("is_anomaly"),
        F.when(F.col("is_error"), F.lit("bad_request")).otherwise(instance_error).alias("error"),
    )


def score_batch_calls(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Score and flag for every instance of every batch request, in order."""
    bundle = latest_bundle(spark, root, model_name)
    return score_instances(spark, read_table(spark, root, "batch_calls", spread=True), bundle)


def batch_call_replies(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """One reply per batch call: its predictions in instance order.

    The regroup is bounded per call by the size of its request body.
    """
    scored = score_batch_calls(spark, root, model_name)
    grouped = scored.groupBy("call_id").agg(
        F.array_sort(
            F.collect_list(
                F.when(F.col("position").isNotNull(), F.struct("position", "risk_score", "is_anomaly", "error"))
            )
        ).alias("_p"),
        F.max(F.col("position").isNull()).alias("call_error"),
    )
    predictions = F.transform(
        F.col("_p"), lambda p: F.struct(p["risk_score"].alias("risk_score"), p["is_anomaly"].alias("is_anomaly"), p["error"].alias("error"))
    )
    return grouped.select("call_id", F.when(~F.col("call_error"), predictions).alias("predictions"), "call_error")


def batch_call_summary(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Per batch call: instances, failed and flagged instances, and whether it was rejected."""
    scored = score_batch_calls(spark, root, model_name)
    listed = F.col("position").isNotNull()
    return scored.groupBy("call_id").agg(
        F.count_if(listed).cast("int").alias("instances"),
        F.count_if(listed & F.col("error").isNotNull()).cast("int").alias("failed"),
        F.count_if(listed & F.col("is_anomaly")).cast("int").alias("flagged"),
        F.max(~listed).alias("call_error"),
    )
