"""Parts of risk scores: a plain walk over the stored nodes, and sums that must hold."""

from __future__ import annotations

import numpy as np
import pytest

from riskline.config import FEATURES
from riskline.operators.explain import forest_parts
from riskline.operators.model import forest_probability, walk
from riskline.plans.bundle import latest_bundle
from riskline.plans.history import explain_risk_scores, live_features, txn_scoring_with_history_batch


def plain_parts(forest, row):
    """Base and feature parts of one row, tree by tree and node by node."""
    parts = [0.0] * 9
    for t in range(forest.trees):
        node = 0
        parts[0] += forest.value[t, 0]
        while forest.left[t, node] >= 0:
            feature = forest.feature[t, node]
            below = (forest.left if row[feature] <= forest.threshold[t, node] else forest.right)[t, node]
            parts[1 + feature] += forest.value[t, below] - forest.value[t, node]
            node = below
    return [p / forest.trees for p in parts]


def test_parts_equal_a_plain_walk(spark, sf001):
    forest = latest_bundle(spark, sf001).forest
    z = np.random.default_rng(1).normal(size=(40, 8))
    got = forest_parts(forest, z, walk(forest, z)[0])
    assert got == pytest.approx(np.array([plain_parts(forest, row) for row in z]), abs=1e-12)
    assert got.sum(axis=1) == pytest.approx(forest_probability(forest, z), abs=1e-12)


def test_missing_shares_keep_the_sum(spark, sf001):
    forest = latest_bundle(spark, sf001).forest
    forest.value[np.random.default_rng(2).random(forest.value.shape) < 0.2] = np.nan
    z = np.random.default_rng(3).normal(size=(40, 8))
    assert forest_parts(forest, z, walk(forest, z)[0]).sum(axis=1) == pytest.approx(forest_probability(forest, z), abs=1e-12)


def test_every_model_score_is_explained(spark, sf001):
    explained = {r.transaction_id: r for r in explain_risk_scores(spark, sf001).collect()}
    usable = live_features(spark, sf001).dropna(subset=FEATURES).where("NOT isnan(amount) AND NOT isnan(avg_amount_last_24h)")
    assert explained.keys() == {r.transaction_id for r in usable.select("transaction_id").collect()}
    stored = {r.transaction_id: r.ai_risk_score for r in txn_scoring_with_history_batch(spark, sf001).collect()}
    for key, row in explained.items():
        assert sum(row[2:]) == pytest.approx(row.risk_score, abs=1e-4)
        assert stored[key] == np.floor(row.risk_score * 100 + 0.5) / 100


def test_no_bundle_gives_no_rows(spark, sf001):
    none = explain_risk_scores(spark, sf001, "no-such-model")
    assert none.count() == 0 and none.columns == explain_risk_scores(spark, sf001).columns
