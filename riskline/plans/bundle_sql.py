"""SQL statements of the bundle-scoring jobs, walking every tree with a recursive CTE.

They state in plain SQL what ``riskline.plans.bundle`` computes with the
vectorised walker, and serve as its reference in tests. Averages over trees
may differ from the walker's in the last bit (summation order), so the
4-decimal rounded columns can differ by one unit at exact ties.
"""

# Latest 'fraud-detector' run, its scaler and nodes, the eight features of every
# distinct labelled row, and one walk per (row, forest, tree) down to a leaf.
_BUNDLE_WALK = """
WITH RECURSIVE run AS (
  SELECT arg_max(run_id, TRY_CAST(trim(version) AS DECIMAL(38, 0))) AS run_id FROM model_versions
  WHERE model_name = 'fraud-detector' AND TRY_CAST(trim(version) AS DECIMAL(38, 0)) IS NOT NULL),
sc AS (
  SELECT position, any_value(mean) AS mean, any_value(CASE WHEN scale = 0 THEN 1 ELSE scale END) AS scale
  FROM scaler_stats WHERE run_id = (SELECT run_id FROM run) AND position BETWEEN 0 AND 7 GROUP BY position),
nodes AS (
  SELECT DISTINCT forest, tree_id, node_id, left_child, right_child, feature, threshold, n_samples, value,
         left_child IS NOT NULL AND right_child IS NOT NULL AND feature IS NOT NULL AND threshold IS NOT NULL AS inner_node
  FROM forest_nodes WHERE run_id = (SELECT run_id FROM run)),
x AS (
  SELECT DISTINCT row_id, amount, hour, day_of_week, tx_per_user_last_1h, avg_amount_last_24h,
    CASE WHEN avg_amount_last_24h = -1 THEN NULL ELSE amount / (avg_amount_last_24h + 1) END AS ratio,
    CAST(hour IN (0, 1, 2, 3, 4, 5, 23) AS DOUBLE) AS night, CAST(tx_per_user_last_1h > 5 AS DOUBLE) AS frequent
  FROM training_rows),
z AS (
  SELECT row_id, [(amount - m0) / s0, (hour - m1) / s1, (day_of_week - m2) / s2, (tx_per_user_last_1h - m3) / s3,
                  (avg_amount_last_24h - m4) / s4, (ratio - m5) / s5, (night - m6) / s6, (frequent - m7) / s7] AS z
  FROM x, (SELECT
      max(CASE WHEN position = 0 THEN mean END) AS m0, max(CASE WHEN position = 0 THEN scale END) AS s0,
      max(CASE WHEN position = 1 THEN mean END) AS m1, max(CASE WHEN position = 1 THEN scale END) AS s1,
      max(CASE WHEN position = 2 THEN mean END) AS m2, max(CASE WHEN position = 2 THEN scale END) AS s2,
      max(CASE WHEN position = 3 THEN mean END) AS m3, max(CASE WHEN position = 3 THEN scale END) AS s3,
      max(CASE WHEN position = 4 THEN mean END) AS m4, max(CASE WHEN position = 4 THEN scale END) AS s4,
      max(CASE WHEN position = 5 THEN mean END) AS m5, max(CASE WHEN position = 5 THEN scale END) AS s5,
      max(CASE WHEN position = 6 THEN mean END) AS m6, max(CASE WHEN position = 6 THEN scale END) AS s6,
      max(CASE WHEN position = 7 THEN mean END) AS m7, max(CASE WHEN position = 7 THEN scale END) AS s7
    FROM sc)
  WHERE amount IS NOT NULL AND hour IS NOT NULL AND day_of_week IS NOT NULL AND tx_per_user_last_1h IS NOT NULL
    AND avg_amount_last_24h IS NOT NULL AND ratio IS NOT NULL AND (SELECT count(*) FROM sc) = 8),
walk AS (
  SELECT z.row_id, z.z, n.forest, n.tree_id, 0 AS depth, n.left_child, n.right_child, n.feature, n.threshold,
         n.n_samples, n.value, n.inner_node
  FROM z JOIN nodes n ON n.node_id = 0
  UNION ALL
  SELECT w.row_id, w.z, n.forest, n.tree_id, w.depth + 1, n.left_child, n.right_child, n.feature, n.threshold,
         n.n_samples, n.value, n.inner_node
  FROM walk w JOIN nodes n ON n.forest = w.forest AND n.tree_id = w.tree_id
   AND n.node_id = CASE WHEN w.z[w.feature + 1] <= w.threshold THEN w.left_child ELSE w.right_child END
  WHERE w.inner_node),
leaves AS (SELECT * FROM walk WHERE NOT inner_node),
root_size AS (SELECT max(n_samples) AS n FROM nodes WHERE forest = 'isolation_forest' AND node_id = 0),
parts AS (
  SELECT row_id,
    avg(value) FILTER (WHERE forest = 'random_forest') AS rf,
    -pow(2, -avg(depth + CASE WHEN n_samples > 2 THEN 2 * (ln(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
                               WHEN n_samples = 2 THEN 1 ELSE 0 END) FILTER (WHERE forest = 'isolation_forest')
         / (SELECT 2 * (ln(n - 1) + 0.5772156649) - 2 * (n - 1) / n FROM root_size)) AS raw
  FROM leaves GROUP BY row_id),
scored AS (
  SELECT t.row_id, t.is_fraud, p.rf, p.raw,
         CASE WHEN p.raw IS NOT NULL THEN greatest(0, least(1, -p.raw)) END AS iso,
         round_even((0.7 * p.rf + 0.3 * CASE WHEN p.raw IS NOT NULL THEN greatest(0, least(1, -p.raw)) END) * 10000, 0) / 10000 AS risk
  FROM training_rows t LEFT JOIN parts p USING (row_id))
"""

BUNDLE_RISK_SCORES_SQL = _BUNDLE_WALK + """
SELECT row_id, risk AS risk_score, risk >= 0.5 AS is_anomaly,
       round_even(rf * 10000, 0) / 10000 AS rf_fraud_probability, round_even(iso * 10000, 0) / 10000 AS isolation_anomaly_score
FROM scored
"""

FOREST_FRAUD_PROBABILITY_SQL = _BUNDLE_WALK + """
SELECT row_id, rf AS probability, CAST(rf > 0.5 AS INTEGER) AS prediction FROM scored
"""

ISOLATION_RAW_SCORES_SQL = _BUNDLE_WALK + """
SELECT row_id, raw AS raw_score FROM scored
"""

CONTAMINATION_CUTOFF_SQL = _BUNDLE_WALK + """
SELECT quantile_cont(raw, 0.05) AS cutoff, count(raw) AS rows FROM scored
"""

MINMAX_ANOMALY_SCORES_SQL = _BUNDLE_WALK + """
SELECT row_id, CASE WHEN max(raw) OVER () = min(raw) OVER () THEN NULL
                    ELSE 1 - (raw - min(raw) OVER ()) / (max(raw) OVER () - min(raw) OVER ()) END AS anomaly
FROM scored
"""

APPLY_LATEST_SCALER_SQL = _BUNDLE_WALK + """
SELECT t.row_id, z.z AS scaled FROM training_rows t LEFT JOIN z USING (row_id)
"""
