"""Long-running streaming jobs.

Every job reads a topic (Kafka or a folder of topic files), applies the same
column expressions as its batch counterpart, and appends each micro-batch to
a table, with progress in a checkpoint folder of its own. Restarting from the
checkpoint neither loses nor repeats rows: the sink's commit log makes each
batch's files visible exactly once.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskline.config import FEATURES
from riskline.functions.calendar import day_of_week, has_date, hour_of_day
from riskline.functions.features import placeholder_history, with_derived_features
from riskline.functions.risk import flag, is_missing
from riskline.operators.model import Bundle
from riskline.operators.scoring import stored_score, with_model_parts
from riskline.schemas import CALLS, PAYMENT, SCORED
from riskline.sources.catalog import append_rows, ensure_table, has_commit_log, read_committed_table, table_location
from riskline.sources.messages import decode_payments, decode_transactions
from riskline.sources.topics import Topic, read_topic_stream
from riskline.streaming.history import first_seen, not_indexed, with_stored_history

DEFAULT_TRIGGER = "10 seconds"


@dataclass
class Sink:
    """A table a stream appends to, and the stream's own checkpoint folder.

    ``name`` is the catalog table (namespace and table are created when
    absent); ``location`` is where a Parquet table keeps its files.
    """

    name: str
    checkpoint: str
    location: str | None = None
    provider: str = "parquet"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions.

    Spark fixes a streaming query's state partitions from
    ``spark.sql.shuffle.partitions`` when the query first starts and keeps the
    number in its checkpoint; this sets it for the start only.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(df: DataFrame, sink: Sink, trigger: str | None, available_now: bool, query_name: str | None = None) -> StreamingQuery:
    """Append every micro-batch to the sink's table.

    A table that only streams write to has a commit log, so each batch is added
    once. One that was compacted, or that had rows before, has none, and
    starting a log would hide those rows; there, a batch that is cut off while
    it is being added can come twice.
    """
    spark = df.sparkSession
    writer = df.writeStream.outputMode("append").option("checkpointLocation", sink.checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    plain_table = sink.provider == "parquet" and not has_commit_log(spark, table_location(spark, sink.name))
    if plain_table and not read_committed_table(spark, sink.name).isEmpty():
        return writer.foreachBatch(lambda batch, _: append_rows(batch, sink.name)).start()
    return writer.toTable(sink.name)


def score_transactions(spark: SparkSession, decoded: DataFrame, bundle: Bundle | None, with_source: bool = False) -> DataFrame:
    """The scored-table columns for decoded transactions.

    With a complete bundle the features are the amount, UTC hour and weekday
    of the event time, and the placeholder history (count 1, average 0.8 x
    amount, both amounts rounded to cents); the model score is rounded to two
    decimals. Without one, or when a feature is missing, the amount rule
    scores. Null or NaN amounts score null. Stateless: no shuffle.

    With ``with_source``, a ``score_source`` column tells which scored the
    row: 'model', 'rule', or null when the row has no score.
    """
    use_model = bundle is not None and bundle.complete
    rows = decoded
    if use_model:
        amount_2dp, count, avg = placeholder_history(F.col("amount"))
        ts = F.col("timestamp")
        feats = rows.select(
            "*",
            amount_2dp.alias("_f_amount"),
            hour_of_day(ts).alias("_f_hour"),
            day_of_week(ts).alias("_f_day"),
            count.alias("_f_count"),
            avg.alias("_f_avg"),
        )
        feats = with_derived_features(feats, "_f_amount", "_f_hour", "_f_count", "_f_avg")
        named = feats.select(
            *decoded.columns,
            F.col("_f_amount").alias("amount_f"),
            *[F.col(c).alias(f) for c, f in zip(["_f_hour", "_f_day", "_f_count", "_f_avg"], FEATURES[1:5])],
            "amount_to_avg_ratio", "is_night", "high_frequency",
        )
        # The model reads the rounded amount; the stored amount stays as sent.
        named = named.withColumnRenamed("amount", "_stored_amount").withColumnRenamed("amount_f", "amount")
        scored = with_model_parts(spark, named, bundle)
        missing = F.lit(False)
        for f in FEATURES:
            missing = missing | is_missing(F.col(f).cast("double"))
        rf = F.when(~missing, F.col("_rf"))
        raw = F.when(~missing, F.col("_raw"))
        rows = scored.withColumn("amount", F.col("_stored_amount"))
        score = stored_score(rf, raw, F.col("amount"), use_model=True)
        model_scored = rf.isNotNull() & raw.isNotNull()
    else:
        score = stored_score(F.lit(None), F.lit(None), F.col("amount"), use_model=False)
        model_scored = F.lit(False)
    out = rows.withColumn("ai_risk_score", score).withColumn("ml_is_anomaly", flag(F.col("ai_risk_score")))
    columns = [f.name for f in SCORED.fields]
    if with_source:
        source = F.when(F.col("ai_risk_score").isNull(), F.lit(None).cast("string")).when(model_scored, F.lit("model")).otherwise(F.lit("rule"))
        out = out.withColumn("score_source", source)
        columns.append("score_source")
    return out.select(*columns)


def scoring_stream(
    spark: SparkSession,
    source: Topic,
    sink: Sink,
    bundle: Bundle | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Decode, score and append every scoring-topic message to the scored table.

    One output row per message: repeats and undecodable messages are kept.
    ``bundle`` is loaded once by the caller, before the stream starts; an
    incomplete or missing bundle means the amount rule.
    """
    ensure_table(spark, sink.name, SCORED, sink.location, sink.provider)
    decoded = decode_transactions(read_topic_stream(spark, source), keep=())
    return _start(score_transactions(spark, decoded, bundle), sink, trigger, available_now)


def ingest_stream(
    spark: SparkSession,
    source: Topic,
    sink: Sink,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Append every payment-topic message, typed, to the payments table."""
    ensure_table(spark, sink.name, PAYMENT, sink.location, sink.provider)
    decoded = decode_payments(read_topic_stream(spark, source), keep=())
    return _start(decoded, sink, trigger, available_now)


def flag_rate_windows_stream(
    spark: SparkSession,
    source: Topic,
    sink: Sink,
    watermark: str = "7 days",
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Hourly event-time windows of transactions, rule flags, large amounts and frauds.

    Window counts are kept in state until the watermark (the largest event
    time seen minus ``watermark``) passes the window, then dropped. Each
    micro-batch writes the windows it changed, tagged with the batch id, so
    the newest version of every window is its current count; a batch replayed
    after a failure rewrites the same rows under the same id.
    """
    decoded = decode_transactions(read_topic_stream(spark, source), keep=())
    rows = decoded.where(has_date(F.col("timestamp"))).withColumn("_event", F.timestamp_millis(F.col("timestamp")))
    counts = (
        rows.withWatermark("_event", watermark)
        .groupBy(F.window("_event", "1 hour").alias("w"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~is_missing(F.col("amount")) & (F.col("amount") > 5000)).alias("flagged"),
            F.count_if(~is_missing(F.col("amount")) & (F.col("amount") > 2000)).alias("large"),
            F.count_if(F.col("is_fraud")).alias("frauds"),
        )
        .select(F.col("w.start").alias("window_start"), "rows", "flagged", "large", "frauds")
    )
    ensure_table(
        spark,
        sink.name,
        _window_versions_schema(),
        sink.location,
        sink.provider,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").format(sink.provider)
        if sink.location:
            out.save(sink.location)
        else:
            out.saveAsTable(sink.name)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", sink.checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    with state_partitions(spark, partitions):
        return writer.start()


def _window_versions_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("rows", T.LongType()),
            T.StructField("flagged", T.LongType()),
            T.StructField("large", T.LongType()),
            T.StructField("frauds", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )


def current_windows(versions: DataFrame) -> DataFrame:
    """The newest version of every window in a window-versions table."""
    best = versions.groupBy("window_start").agg(F.max_by(F.struct("rows", "flagged", "large", "frauds"), "batch_id").alias("_w"))
    return best.select("window_start", "_w.rows", "_w.flagged", "_w.large", "_w.frauds")


def request_scoring_stream(
    spark: SparkSession,
    source_path: str,
    sink: Sink,
    bundle: Bundle,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    spread: int | None = None,
) -> StreamingQuery:
    """Score single requests as their files arrive; one output row per call.

    ``spread`` redistributes each micro-batch over that many partitions.
    """
    from riskline.plans.requests import score_requests

    reader = spark.readStream.schema(CALLS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    calls = reader.parquet(source_path)
    if spread:
        calls = calls.repartition(spread)
    scored = score_requests(spark, calls, bundle)
    schema = T.StructType(
        [
            T.StructField("call_id", T.LongType()),
            T.StructField("risk_score", T.DoubleType()),
            T.StructField("is_anomaly", T.BooleanType()),
            T.StructField("rf_fraud_probability", T.DoubleType()),
            T.StructField("isolation_anomaly_score", T.DoubleType()),
            T.StructField("error", T.StringType()),
        ]
    )
    ensure_table(spark, sink.name, schema, sink.location, sink.provider)
    return _start(scored, sink, trigger, available_now)


def with_history_scores(spark: SparkSession, rows: DataFrame, bundle: Bundle | None) -> DataFrame:
    """Add ``ai_risk_score`` and ``ml_is_anomaly`` to transactions that have their history features.

    The model scores when the bundle is complete and no feature is missing;
    otherwise the amount rule does.
    """
    ts = F.col("timestamp")
    feats = with_derived_features(rows.withColumn("hour", hour_of_day(ts)).withColumn("day_of_week", day_of_week(ts)))
    use_model = bundle is not None and bundle.complete
    if use_model:
        feats = with_model_parts(spark, feats, bundle)
        missing = F.lit(False)
        for f in FEATURES:
            missing = missing | is_missing(F.col(f).cast("double"))
        rf, raw = F.when(~missing, F.col("_rf")), F.when(~missing, F.col("_raw"))
    else:
        rf = raw = F.lit(None).cast("double")
    scored = feats.withColumn("ai_risk_score", stored_score(rf, raw, F.col("amount"), use_model))
    return scored.select(*rows.columns, "ai_risk_score", flag(F.col("ai_risk_score")).alias("ml_is_anomaly"))


def history_scoring_stream(
    spark: SparkSession,
    source: Topic,
    sink: Sink,
    bundle: Bundle | None,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    score: bool = True,
) -> StreamingQuery:
    """Stream per-user history features, and optionally scores, into a table kept by event day.

    Every transaction with an id, a user and a time comes out once, in the
    micro-batch it arrives in and however late that is, also if its id is sent
    again with another time. The table itself holds the history, and rows it
    already has are not written again, so a batch that is repeated after a
    failure only adds what is missing. The ids it has are also kept by hash in
    a second table, ``<name>_ids``, which follows after each batch.
    """
    schema = "transaction_id string, user_id string, timestamp long, amount double, tx_per_user_last_1h long, avg_amount_last_24h double"
    if score:
        schema += ", ai_risk_score double, ml_is_anomaly boolean"
    table = T.StructType.fromDDL(schema + ", event_day date")
    ensure_table(spark, sink.name, table, sink.location, sink.provider, partitioned_by="event_day")
    ids = f"{sink.name}_ids"
    ids_location = f"{sink.location.rstrip('/')}-ids" if sink.location else None
    index = T.StructType.fromDDL("transaction_id string, id_part int")
    ensure_table(spark, ids, index, ids_location, sink.provider, partitioned_by="id_part")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = not_indexed(first_seen(batch), read_committed_table(session, ids)).persist()
        try:
            out = with_stored_history(rows, read_committed_table(session, sink.name))
            if score:
                out = with_history_scores(session, out, bundle)
            out.select(*table.names).write.mode("append").insertInto(sink.name)
            rows.select(*index.names).repartition("id_part").write.mode("append").insertInto(ids)
        finally:
            rows.unpersist()

    decoded = decode_transactions(read_topic_stream(spark, source))
    writer = decoded.writeStream.option("checkpointLocation", sink.checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()
