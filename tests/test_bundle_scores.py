"""Bundle scoring against a plain per-row recursive walk over the stored node rows."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from riskline.plans import bundle

FEATURES = ["amount", "hour", "day_of_week", "tx_per_user_last_1h", "avg_amount_last_24h"]


def c(n):
    if n > 2:
        return 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
    return 1.0 if n == 2 else 0.0


def walked_scores(root):
    versions = [r for r in pq.read_table(f"{root}/model_versions.parquet").to_pylist() if r["model_name"] == "fraud-detector"]
    run = max(versions, key=lambda r: int(r["version"]))["run_id"]
    nodes = {}
    for r in pq.read_table(f"{root}/forest_nodes.parquet").to_pylist():
        if r["run_id"] == run:
            nodes[(r["forest"], r["tree_id"], r["node_id"])] = r
    scaler = {r["position"]: r for r in pq.read_table(f"{root}/scaler_stats.parquet").to_pylist() if r["run_id"] == run}
    trees = {f: sorted({t for (ff, t, _) in nodes if ff == f}) for f in ("random_forest", "isolation_forest")}

    def leaf(forest, tree, z):
        node, depth = nodes[(forest, tree, 0)], 0
        while all(node[k] is not None for k in ("left_child", "right_child", "feature", "threshold")):
            nxt = node["left_child"] if z[node["feature"]] <= node["threshold"] else node["right_child"]
            node, depth = nodes[(forest, tree, nxt)], depth + 1
        return node, depth

    out = []
    for row in pq.read_table(f"{root}/training_rows.parquet").to_pylist():
        x = [row[f] for f in FEATURES]
        if any(v is None for v in x) or row["avg_amount_last_24h"] == -1:
            out.append((row["row_id"], None, None))
            continue
        amount, hour, _, count, avg = x
        x = x + [amount / (avg + 1), 1 if hour in (0, 1, 2, 3, 4, 5, 23) else 0, 1 if count > 5 else 0]
        z = [(v - scaler[i]["mean"]) / scaler[i]["scale"] for i, v in enumerate(x)]
        leaf_values = [leaf("random_forest", t, z)[0]["value"] for t in trees["random_forest"]]
        known = [v for v in leaf_values if v is not None]
        rf = sum(known) / len(known) if known else None
        paths = []
        for t in trees["isolation_forest"]:
            node, depth = leaf("isolation_forest", t, z)
            paths.append(depth + c(node["n_samples"]))
        root_n = nodes[("isolation_forest", trees["isolation_forest"][0], 0)]["n_samples"]
        raw = -(2 ** (-(sum(paths) / len(paths)) / c(root_n)))
        out.append((row["row_id"], rf, raw))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bundle_scores_match_recursive_walk(spark, data_root, folder):
    root = str(data_root / folder)
    expected = walked_scores(root)
    got = bundle.bundle_risk_scores(spark, root).collect()
    assert len(got) == len(expected)
    exp = sorted(expected, key=lambda r: (r[0], r[1] is None, r[1] or 0))
    probs = sorted(((r["row_id"], r2["probability"]) for r, r2 in zip(got, bundle.forest_fraud_probability(spark, root).collect())),
                   key=lambda r: (r[0], r[1] is None, r[1] or 0))
    assert [p[0] for p in probs] == [e[0] for e in exp]
    for (rid, p), (_, rf, _) in zip(probs, exp):
        assert (p is None and rf is None) or abs(p - rf) < 1e-12, (rid, p, rf)
    raws = sorted(((r["row_id"], r["raw_score"]) for r in bundle.isolation_raw_scores(spark, root).collect()),
                  key=lambda r: (r[0], r[1] is None, r[1] or 0))
    exp_raw = sorted(((e[0], e[2]) for e in expected), key=lambda r: (r[0], r[1] is None, r[1] or 0))
    for (rid, a), (_, b) in zip(raws, exp_raw):
        assert (a is None and b is None) or abs(a - b) < 1e-12
    for r in got:
        if r["risk_score"] is not None:
            assert 0.0 <= r["risk_score"] <= 1.0
            assert r["is_anomaly"] == (r["risk_score"] >= 0.5)


def test_cutoffs_and_minmax(spark, sf001):
    import numpy as np

    raw = np.array([r["raw_score"] for r in bundle.isolation_raw_scores(spark, sf001).collect() if r["raw_score"] is not None])
    exact = bundle.contamination_cutoff(spark, sf001).first()
    assert exact["rows"] == len(raw)
    assert exact["cutoff"] == pytest.approx(float(np.percentile(raw, 5)), abs=1e-15)
    approx = bundle.approx_contamination_cutoff(spark, sf001).first()
    rank = int((raw < approx["cutoff"]).sum())
    assert approx["rows"] == len(raw) and abs(rank - 0.05 * len(raw)) <= 0.01 * len(raw) + 1
    lo, hi = raw.min(), raw.max()
    got = {r["row_id"]: r["anomaly"] for r in bundle.minmax_anomaly_scores(spark, sf001).collect()}
    for r in bundle.isolation_raw_scores(spark, sf001).collect():
        if r["raw_score"] is None:
            assert got[r["row_id"]] is None
        else:
            assert got[r["row_id"]] == pytest.approx(1 - (r["raw_score"] - lo) / (hi - lo), abs=1e-12)


SQL_CASES = [
    ("bundle_risk_scores", "BUNDLE_RISK_SCORES_SQL"),
    ("forest_fraud_probability", "FOREST_FRAUD_PROBABILITY_SQL"),
    ("isolation_raw_scores", "ISOLATION_RAW_SCORES_SQL"),
    ("contamination_cutoff", "CONTAMINATION_CUTOFF_SQL"),
    ("minmax_anomaly_scores", "MINMAX_ANOMALY_SCORES_SQL"),
    ("apply_latest_scaler", "APPLY_LATEST_SCALER_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES)
def test_bundle_jobs_match_sql_walk(spark, data_root, folder, job, sql):
    from riskline.plans import bundle_sql
    from tests.oracle import assert_same_rows

    root = str(data_root / folder)
    df = getattr(bundle, job)(spark, root)
    if job != "bundle_risk_scores":
        assert_same_rows(df, root, getattr(bundle_sql, sql))
        return
    from tests.oracle import duckdb_rows

    cols, expected = duckdb_rows(root, bundle_sql.BUNDLE_RISK_SCORES_SQL)
    assert df.columns == cols
    key = lambda r: (r[0], r[1] is None, r[1] or 0.0)
    got = sorted((tuple(r) for r in df.collect()), key=key)
    expected = sorted(expected, key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0]
        for a, b in zip(g[1:], e[1:]):
            assert (a is None and b is None) or abs(float(a) - float(b)) <= 1.00001e-4, (g, e)
