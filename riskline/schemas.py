"""Schemas of messages, tables and the topic envelope."""

from pyspark.sql import types as T

# A transaction message on the scoring topic.
TRANSACTION = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("is_fraud", T.BooleanType()),
    ]
)

# A payment message on the ingest topic.
PAYMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# The scored table: a transaction plus its stored score and flag.
SCORED = T.StructType(
    TRANSACTION.fields
    + [
        T.StructField("ai_risk_score", T.DoubleType()),
        T.StructField("ml_is_anomaly", T.BooleanType()),
    ]
)

# Topic messages as they land in a table or a folder of files.
TOPIC = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Calls to the scoring service as received.
CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Per-feature scaling of one training run.
SCALER = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

# Tree nodes of a run's forests.
FOREST_NODES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("forest", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# The model registry.
MODEL_VERSIONS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)
