"""Training-data jobs: SQL oracles, exact split sizes, order independent of partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskline.operators.training import seeded_shuffle, split_sizes, stratified_split
from riskline.plans import bundle, training
from riskline.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    (training.derive_model_features, training.DERIVE_MODEL_FEATURES_SQL),
    (training.training_input_validation, training.TRAINING_INPUT_VALIDATION_SQL),
    (training.fit_feature_scaler, training.FIT_FEATURE_SCALER_SQL),
    (training.balanced_class_weights, training.BALANCED_CLASS_WEIGHTS_SQL),
    (bundle.latest_model_bundle, bundle.LATEST_MODEL_BUNDLE_SQL),
    (training.split_class_counts, training.SPLIT_CLASS_COUNTS_SQL),
    (training.training_set_summary, training.TRAINING_SET_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = str(data_root / folder)
    assert_same_rows(job(spark, root), root, sql)


def test_weights_golden(spark):
    # Labels made up for the test: 10,000 normal rows and 500 fraud rows.
    rows = spark.createDataFrame([(0,)] * 10000 + [(1,)] * 500, "is_fraud int")
    from riskline.operators.training import balanced_weights

    got = {r["is_fraud"]: (r["rows"], r["weight"]) for r in balanced_weights(rows, "is_fraud").collect()}
    assert got == {0: (10000, pytest.approx(0.525)), 1: (500, pytest.approx(10.5))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_is_exact(spark, data_root, folder):
    rows = read_table(spark, str(data_root / folder), "training_rows")
    split = stratified_split(rows, "is_fraud")
    counts = Counter((r["split"], r["is_fraud"]) for r in split.select("split", "is_fraud").collect())
    labels = Counter(r["is_fraud"] for r in rows.select("is_fraud").collect())
    n = sum(labels.values())
    assert sum(v for (s, _), v in counts.items() if s == "test") == -(-n * 2 // 10)
    for label, total in labels.items():
        test = counts[("test", label)]
        assert test in (total * 2 // 10, -(-total * 2 // 10))
        assert test + counts[("train", label)] == total
    # Every input row exactly once.
    assert Counter(tuple(r) for r in split.drop("split").collect()) == Counter(tuple(r) for r in rows.collect())


def test_split_sizes_goldens(spark):
    # Label columns made up for the test, one with an exact 20% and one with remainders.
    rows = spark.createDataFrame([(0,)] * 10000 + [(1,)] * 500, "is_fraud int")
    got = {r["is_fraud"]: r["n_test"] for r in split_sizes(rows, "is_fraud").collect()}
    assert got == {0: 2000, 1: 100}
    rows = spark.createDataFrame([(0,)] * 7 + [(1,)] * 8, "is_fraud int")
    got = {r["is_fraud"]: r["n_test"] for r in split_sizes(rows, "is_fraud").collect()}
    assert sum(got.values()) == 3 and got[0] in (1, 2) and got[1] in (1, 2)


def test_order_does_not_depend_on_partitioning(spark, sf001):
    rows = read_table(spark, sf001, "training_rows")
    a = Counter(tuple(r) for r in seeded_shuffle(rows.repartition(1)).collect())
    b_rows = seeded_shuffle(rows.repartition(13, "amount")).collect()
    assert sorted(r["shuffle_index"] for r in b_rows) == list(range(rows.count()))
    assert Counter(tuple(r) for r in b_rows) == a
    s1 = Counter(tuple(r) for r in stratified_split(rows.repartition(1), "is_fraud").collect())
    s2 = Counter(tuple(r) for r in stratified_split(rows.repartition(7, "hour"), "is_fraud").collect())
    assert s1 == s2


def test_copies_collapse(spark):
    # A made-up table where one row is repeated many times.
    rows = spark.createDataFrame([(1, 5.0, 0)] * 500 + [(i, float(i), i % 2) for i in range(2, 52)], "row_id long, amount double, is_fraud int")
    out = seeded_shuffle(rows)
    assert sorted(r[0] for r in out.select("shuffle_index").collect()) == list(range(550))
    assert out.where(F.col("row_id") == 1).count() == 500
