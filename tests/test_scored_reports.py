"""Scored-table jobs against their DuckDB SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskline.operators.cases import flagged_cases
from riskline.plans import scored
from tests.oracle import assert_same_rows

CASES = [
    (scored.flag_f1_score, scored.FLAG_F1_SCORE_SQL),
    (scored.flag_classification_report, scored.FLAG_CLASSIFICATION_REPORT_SQL),
    (scored.filter_flagged_transactions, scored.FILTER_FLAGGED_TRANSACTIONS_SQL),
    (scored.threshold_sweep, scored.THRESHOLD_SWEEP_SQL),
    (scored.stored_score_auc, scored.STORED_SCORE_AUC_SQL),
    (scored.score_calibration, scored.SCORE_CALIBRATION_SQL),
    (scored.daily_risk_summary, scored.DAILY_RISK_SUMMARY_SQL),
    (scored.user_risk_profile, scored.USER_RISK_PROFILE_SQL),
    (scored.hourly_flag_rate, scored.HOURLY_FLAG_RATE_SQL),
    (scored.stored_score_consistency_check, scored.STORED_SCORE_CONSISTENCY_CHECK_SQL),
    (scored.duplicate_transaction_audit, scored.DUPLICATE_TRANSACTION_AUDIT_SQL),
    (scored.flagged_user_cases, scored.FLAGGED_USER_CASES_SQL),
    (scored.read_committed_scores, scored.READ_COMMITTED_SCORES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = str(data_root / folder)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_flagged_in_rank_order(spark, data_root, folder):
    root = str(data_root / folder)
    assert_same_rows(scored.top_flagged_transactions(spark, root), root, scored.TOP_FLAGGED_TRANSACTIONS_SQL, ordered=True)


def test_approx_auc_close_to_exact(spark, sf001):
    exact = scored.stored_score_auc(spark, sf001).first()
    approx = scored.approx_score_auc(spark, sf001).first()
    assert abs(exact["auc"] - approx["auc"]) <= 0.005
    assert (exact["positives"], exact["negatives"]) == (approx["positives"], approx["negatives"])


def test_cases_of_one_user(spark):
    # Made-up flagged rows: one case over three days with a copied transaction, then one just too late for it.
    day = 86_400_000
    rows = [
        ("a", "u", 10.0, -5, 0.5), ("a", "u", 12.0, day - 5, 0.9), (None, "u", 1.0, 2 * day - 5, float("nan")),
        (None, "u", 1.0, 2 * day - 5, None), ("b", "u", None, 3 * day - 4, None), ("c", "v", 3.0, -(2**63), 0.6), ("d", "v", 4.0, 2**63 - 1, 0.7),
    ]
    table = spark.createDataFrame(rows, "transaction_id string, user_id string, amount double, timestamp long, ai_risk_score double")
    got = flagged_cases(table.withColumn("ml_is_anomaly", F.lit(True)).repartition(4))
    assert sorted(map(tuple, got.collect())) == [
        ("u", -5, 2 * day - 5, 3, 0.9, 14.0), ("u", 3 * day - 4, 3 * day - 4, 1, None, None),
        ("v", -(2**63), -(2**63), 1, 0.6, 3.0), ("v", 2**63 - 1, 2**63 - 1, 1, 0.7, 4.0),
    ]
