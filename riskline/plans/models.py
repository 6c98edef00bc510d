"""Training, registering and evaluating model bundles."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.config import (
    DEFAULT_MODEL_NAME,
    FEATURES,
    IF_MAX_SAMPLES,
    IF_TREES,
    ISOLATION_FOREST,
    RANDOM_FOREST,
    RF_FEATURES_PER_SPLIT,
    RF_MAX_DEPTH,
    RF_TREES,
    SEED,
    TEST_SIZE,
)
from riskline.functions.calendar import day_of_week, hour_of_day
from riskline.operators import forests, registry
from riskline.operators.features import is_usable, model_features, usable_rows
from riskline.operators.history import user_history
from riskline.operators.metrics import classification_report
from riskline.operators.model import load_run, version_number
from riskline.operators.scoring import with_model_parts
from riskline.operators.training import balanced_weights, fit_scaler, stratified_split
from riskline.plans.history import history_input
from riskline.plans.training import INPUT_COLUMNS
from riskline.session import materialize, run_folder
from riskline.sources.tables import read_table, spread_partitions


@dataclass
class Prepared:
    """A labelled table split, scaled and weighted for one training run.

    ``unusable`` holds the test rows that no model can score.
    """

    run_id: str
    run_dir: str
    train: DataFrame
    test: DataFrame
    unusable: DataFrame
    scaler: DataFrame


def prepare(spark: SparkSession, labelled: DataFrame, run_dir: str, run_id: str, drop_unusable_first: bool,
            test_size: float = TEST_SIZE, seed: int = SEED) -> Prepared:
    """Split 80/20 per class, fit the scaler on the train part, scale and weight it.

    The split is written below ``run_dir`` and read back, so every later step
    reads a stable table instead of recomputing the split's lineage.
    """
    rows = labelled.select(*INPUT_COLUMNS)
    if drop_unusable_first:
        rows = usable_rows(rows)
    split_path = f"{run_dir}/split"
    stratified_split(rows, "is_fraud", test_size, seed).write.parquet(split_path)
    split = spread_partitions(spark.read.parquet(split_path))
    train = model_features(usable_rows(split.where(F.col("split") == "train")))
    held_out = split.where(F.col("split") == "test")
    scaled, scaler = scale_and_weight(train, run_id)
    return Prepared(run_id, run_dir, scaled, model_features(usable_rows(held_out)), held_out.where(~is_usable()), scaler)


def scale_and_weight(train: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
    """``train`` with scaled features ``z0..z7`` and a ``weight`` that balances the labels, and the scaler fitted on it."""
    scaler = fit_scaler(train).select(F.lit(run_id).alias("run_id"), "position", "feature", "mean", "scale")
    stats = {r["position"]: (r["mean"], r["scale"]) for r in scaler.collect()}
    scaled = train.select(
        "*", *[((F.col(f).cast("double") - F.lit(stats[i][0])) / F.lit(stats[i][1])).alias(f"z{i}") for i, f in enumerate(FEATURES)]
    )
    # One weight for each of the two labels.
    weight = F.lit(None).cast("double")
    for row in balanced_weights(train, "is_fraud").collect():
        weight = F.when(F.col("is_fraud") == row["is_fraud"], row["weight"]).otherwise(weight)
    return scaled.withColumn("weight", weight), scaler


def _fit_one(spark: SparkSession, root: str, bundle_root: str | None, forest: str) -> DataFrame:
    """Fit one forest on the train split, store its nodes and scaler, score the test split.

    Test rows with a missing feature come too, without a score.
    """
    run_id = uuid.uuid4().hex
    run_dir = registry.run_path(bundle_root or run_folder(spark, "bundles"), run_id)
    prep = prepare(spark, read_table(spark, root, "training_rows"), run_dir, run_id, drop_unusable_first=False)
    if forest == RANDOM_FOREST:
        nodes = forests.fit_random_forest(spark, prep.train, f"{run_dir}/mllib_model")
    else:
        nodes = forests.fit_isolation_forest(prep.train)
    forests.with_run(nodes, run_id, forest).write.parquet(f"{run_dir}/forest_nodes")
    prep.scaler.write.parquet(f"{run_dir}/scaler_stats")
    bundle = load_run(spark, spark.read.parquet(f"{run_dir}/forest_nodes"), spark.read.parquet(f"{run_dir}/scaler_stats"), run_id)
    return with_model_parts(spark, prep.test, bundle).unionByName(prep.unusable, allowMissingColumns=True)


def fit_random_forest(spark: SparkSession, root: str, bundle_root: str | None = None) -> DataFrame:
    """Fit the weighted random forest; class-1 probability and label per test row.

    The fitted trees are stored as node rows under the run's folder.
    """
    scored = _fit_one(spark, root, bundle_root, RANDOM_FOREST)
    return scored.select(
        "row_id", "is_fraud", F.col("_rf").alias("probability"), (F.col("_rf") > 0.5).cast("int").alias("prediction")
    )


def fit_isolation_forest(spark: SparkSession, root: str, bundle_root: str | None = None) -> DataFrame:
    """Fit the isolation forest over scaled rows of both classes; raw score per test row.

    The fitted trees are stored as node rows under the run's folder.
    """
    scored = _fit_one(spark, root, bundle_root, ISOLATION_FOREST)
    return scored.select("row_id", "is_fraud", F.col("_raw").alias("raw_score"))


def train_pipeline(
    spark: SparkSession,
    labelled: DataFrame,
    bundle_root: str,
    model_name: str = DEFAULT_MODEL_NAME,
    rf_trees: int = RF_TREES,
    if_trees: int = IF_TREES,
) -> DataFrame:
    """Train scaler and both forests, evaluate, store the bundle and register it.

    Rows with a null feature or an average of -1 are left out before the
    split. The test split's report per class is stored with the bundle as
    ``report``. Returns one row: train_size, test_size, n_features, fraud_ratio
    (over all used rows) and f1 (class 1, forest label on the test split).
    """
    run_id = uuid.uuid4().hex
    run_dir = registry.run_path(bundle_root, run_id)
    prep = prepare(spark, labelled, run_dir, run_id, drop_unusable_first=True)
    staged = f"{run_dir}/staged_nodes"

    def grow_forest() -> None:
        nodes = forests.fit_random_forest(spark, prep.train, f"{run_dir}/mllib_model", trees=rf_trees)
        forests.with_run(nodes, run_id, RANDOM_FOREST).write.parquet(f"{staged}/{RANDOM_FOREST}")

    def grow_isolation() -> None:
        nodes = forests.fit_isolation_forest(prep.train, trees=if_trees)
        forests.with_run(nodes, run_id, ISOLATION_FOREST).write.parquet(f"{staged}/{ISOLATION_FOREST}")

    # The two forests are independent: fit them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(grow_forest), pool.submit(grow_isolation)]:
            done.result()
    nodes = spark.read.parquet(f"{staged}/{RANDOM_FOREST}").unionByName(spark.read.parquet(f"{staged}/{ISOLATION_FOREST}"))
    bundle = load_run(spark, nodes, prep.scaler, run_id)
    scored = with_model_parts(spark, prep.test, bundle)
    classification_report(scored, F.col("is_fraud") == 1, F.col("_rf") > 0.5).coalesce(1).write.parquet(f"{run_dir}/report")
    f1 = spark.read.parquet(f"{run_dir}/report").where("label = '1'").first()["f1"]
    split = spark.read.parquet(f"{run_dir}/split")
    sizes = split.agg(
        F.count_if(F.col("split") == "train").alias("train_size"),
        F.count_if(F.col("split") == "test").alias("test_size"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_ratio"),
    ).first()
    metrics = spark.createDataFrame(
        [(sizes["train_size"], sizes["test_size"], len(FEATURES), sizes["fraud_ratio"], f1)],
        "train_size bigint, test_size bigint, n_features int, fraud_ratio double, f1 double",
    )
    params = {
        "rf_trees": rf_trees, "rf_max_depth": RF_MAX_DEPTH, "rf_features_per_split": RF_FEATURES_PER_SPLIT,
        "if_trees": if_trees, "if_max_samples": IF_MAX_SAMPLES, "seed": SEED, "test_size": TEST_SIZE,
        "features": ",".join(FEATURES),
    }
    registry.save_bundle_tables(spark, bundle_root, run_id, nodes, prep.scaler, FEATURES, params, metrics)
    registry.register_version(spark, f"{bundle_root.rstrip('/')}/model_versions", model_name, run_id)
    return spark.read.parquet(f"{registry.run_path(bundle_root, run_id)}/metrics")


def train_and_register_models(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Train on the labelled rows and register the bundle next to the existing registry."""
    bundle_root = run_folder(spark, "bundles")
    read_table(spark, root, "model_versions").write.parquet(f"{bundle_root}/model_versions")
    return train_pipeline(spark, read_table(spark, root, "training_rows"), bundle_root, model_name)


def trained_forest_report(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Precision, recall, F1 and support per class of a newly trained and registered forest on its test split."""
    bundle_root = run_folder(spark, "bundles")
    train_pipeline(spark, read_table(spark, root, "training_rows"), bundle_root, model_name)
    newest = registry.read_registry(spark, f"{bundle_root}/model_versions").where(F.col("model_name") == model_name)
    return spark.read.parquet(f"{registry.run_path(bundle_root, newest.first()['run_id'])}/report")


def labelled_traffic(transactions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Training rows from decoded transactions: one per transaction, with its user's real history.

    The columns named in ``keep`` come along.

    History counts all transactions; only then are rows without a label or
    with a missing or NaN feature left out.
    """
    ts = F.col("timestamp")
    rows = user_history(transactions).select(
        F.xxhash64("transaction_id").alias("row_id"), "amount", hour_of_day(ts).alias("hour"), day_of_week(ts).alias("day_of_week"),
        F.col("tx_per_user_last_1h").cast("int").alias("tx_per_user_last_1h"), "avg_amount_last_24h", F.col("is_fraud").cast("int").alias("is_fraud"),
        *keep,
    )
    return usable_rows(rows).where(F.col("is_fraud").isNotNull() & ~F.isnan("amount") & ~F.isnan("avg_amount_last_24h"))


def retrain_from_traffic(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Train and register the next bundle on the scoring topic's own labelled transactions."""
    bundle_root = run_folder(spark, "bundles")
    read_table(spark, root, "model_versions").write.parquet(f"{bundle_root}/model_versions")
    table = materialize(labelled_traffic(history_input(spark, root)), "training-table")
    summary = train_pipeline(spark, table, bundle_root, model_name)
    versions = registry.read_registry(spark, f"{bundle_root}/model_versions").where(F.col("model_name") == model_name)
    newest = str(versions.agg(F.max(version_number(F.col("version")))).first()[0])
    return summary.select(F.lit(newest).alias("version"), *summary.columns)


def register_model_version(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Register the latest bundle's forests and scaler again, as a new run and next version.

    A name without a version gets version 1 with no forests, which scorers
    take as incomplete. Returns the registry after the change.
    """
    from riskline.operators.model import latest_versions

    bundle_root = run_folder(spark, "bundles")
    registry_path = f"{bundle_root}/model_versions"
    given = read_table(spark, root, "model_versions")
    given.write.parquet(registry_path)
    latest = latest_versions(given.where(F.col("model_name") == model_name)).first()
    source = latest["run_id"] if latest else None
    run_id = uuid.uuid4().hex
    nodes = read_table(spark, root, "forest_nodes").where(F.col("run_id") == F.lit(source)).withColumn("run_id", F.lit(run_id))
    scaler = read_table(spark, root, "scaler_stats").where(F.col("run_id") == F.lit(source)).withColumn("run_id", F.lit(run_id))
    registry.save_bundle_tables(spark, bundle_root, run_id, nodes, scaler, FEATURES, {"copied_from": source})
    after = registry.register_version(spark, registry_path, model_name, run_id)
    return after.select("run_id", "model_name", "version", "status")
