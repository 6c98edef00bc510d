"""Plan shapes that matter at scale, read from the executed physical plans."""

from __future__ import annotations

import contextlib
import io

from riskline.plans import bundle, requests, scored
from riskline.sources.messages import decode_transactions
from riskline.sources.tables import read_table
from riskline.streaming import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_scoring_is_one_narrow_stage(spark, sf001):
    b = bundle.latest_bundle(spark, sf001)
    p = plan(jobs.score_transactions(spark, decode_transactions(read_table(spark, sf001, "txn_messages"), keep=()), b))
    assert "Exchange" not in p
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p


def test_rule_scoring_has_no_python(spark, sf001):
    p = plan(jobs.score_transactions(spark, decode_transactions(read_table(spark, sf001, "txn_messages"), keep=()), None))
    assert "Exchange" not in p and "Python" not in p


def test_request_scoring_is_vectorised(spark, sf001):
    for df in (requests.score_predict_calls(spark, sf001), requests.score_batch_calls(spark, sf001), bundle.bundle_risk_scores(spark, sf001)):
        p = plan(df)
        # Small inputs are spread round-robin over the cores; nothing is shuffled by key.
        assert "BatchEvalPython" not in p and "hashpartitioning" not in p and "rangepartitioning" not in p
        assert "ArrowEvalPython" in p


def test_filter_and_columns_reach_the_scan(spark, sf001):
    df = scored.filter_flagged_transactions(spark, sf001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    formatted = out.getvalue()
    assert "PushedFilters: [IsNotNull(ml_is_anomaly), EqualTo(ml_is_anomaly,true)]" in formatted
    assert "ReadSchema: struct<transaction_id:string,amount:double,ai_risk_score:double,ml_is_anomaly:boolean>" in formatted


def test_top_k_is_not_a_full_sort(spark, sf001):
    p = plan(scored.top_flagged_transactions(spark, sf001))
    assert "TakeOrderedAndProject" in p and "Sort [" not in p


def test_no_nested_loop_or_cartesian_joins(spark, sf001):
    from riskline.plans import history, messages, training

    jobs_to_check = [
        scored.stored_score_auc, scored.threshold_sweep, scored.user_risk_profile, training.training_input_validation,
        training.stratified_train_test_split, training.seeded_shuffle, messages.payment_sequence_audit,
        messages.watermark_drop_estimate, history.user_history_features, bundle.champion_challenger_comparison,
        bundle.minmax_anomaly_scores, bundle.contamination_cutoff,
    ]
    for job in jobs_to_check:
        p = plan(job(spark, sf001))
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p, job.__name__
