"""Jobs over the append-only scored table: quality metrics and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import metrics, reports
from riskline.operators.cases import flagged_cases
from riskline.sources.tables import read_table


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scored_txns")


def flag_f1_score(spark: SparkSession, root: str) -> DataFrame:
    """F1 of the stored flag against the fraud label, with tp, fp and fn."""
    return metrics.binary_f1(_scored(spark, root), F.col("is_fraud"), F.col("ml_is_anomaly"))


FLAG_F1_SCORE_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE ml_is_anomaly AND is_fraud) AS tp,
         count(*) FILTER (WHERE ml_is_anomaly AND NOT is_fraud) AS fp,
         count(*) FILTER (WHERE NOT ml_is_anomaly AND is_fraud) AS fn
  FROM scored_txns WHERE is_fraud IS NOT NULL AND ml_is_anomaly IS NOT NULL)
SELECT tp, fp, fn, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c
"""


def flag_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted averages."""
    return metrics.classification_report(_scored(spark, root), F.col("is_fraud"), F.col("ml_is_anomaly"))


FLAG_CLASSIFICATION_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE ml_is_anomaly AND is_fraud) AS tp,
         count(*) FILTER (WHERE ml_is_anomaly AND NOT is_fraud) AS fp,
         count(*) FILTER (WHERE NOT ml_is_anomaly AND is_fraud) AS fn,
         count(*) FILTER (WHERE NOT ml_is_anomaly AND NOT is_fraud) AS tn
  FROM scored_txns WHERE is_fraud IS NOT NULL AND ml_is_anomaly IS NOT NULL),
r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
            CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
            CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
            tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS total FROM c),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN total = 0 THEN 0.0 ELSE (tp + tn) / total END AS acc FROM r)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN total = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / total END, total FROM f
"""


def filter_flagged_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row flagged as an anomaly, with id, amount and score."""
    return reports.filter_flagged(_scored(spark, root))


FILTER_FLAGGED_TRANSACTIONS_SQL = """
SELECT transaction_id, amount, ai_risk_score, ml_is_anomaly FROM scored_txns WHERE ml_is_anomaly
"""


def top_flagged_transactions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten highest-scored flagged transactions."""
    return reports.top_flagged(_scored(spark, root), k)


TOP_FLAGGED_TRANSACTIONS_SQL = """
SELECT transaction_id, amount, ai_risk_score, ml_is_anomaly FROM scored_txns WHERE ml_is_anomaly
ORDER BY ai_risk_score DESC NULLS LAST, amount DESC NULLS LAST, transaction_id ASC NULLS LAST,
         user_id ASC NULLS LAST, timestamp ASC NULLS LAST
LIMIT 10
"""


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 at thresholds 0.00 to 1.00 in steps of 0.05."""
    return metrics.threshold_sweep(_scored(spark, root), F.col("ai_risk_score"), F.col("is_fraud"))


THRESHOLD_SWEEP_SQL = """
WITH rows AS (SELECT round(ai_risk_score * 100) AS cents, isnan(ai_risk_score) AS bad, is_fraud
              FROM scored_txns WHERE ai_risk_score IS NOT NULL AND is_fraud IS NOT NULL),
t AS (SELECT i * 5 AS tc FROM range(21) r(i)),
agg AS (
  SELECT t.tc, count(*) FILTER (WHERE NOT bad AND cents >= t.tc) AS flagged,
         count(*) FILTER (WHERE NOT bad AND cents >= t.tc AND is_fraud) AS tp,
         (SELECT count(*) FILTER (WHERE is_fraud) FROM rows) AS frauds
  FROM t LEFT JOIN rows ON TRUE GROUP BY t.tc),
pr AS (SELECT tc / 100.0 AS threshold, flagged, tp,
              CASE WHEN flagged = 0 THEN 0.0 ELSE tp / flagged END AS precision,
              CASE WHEN frauds = 0 THEN 0.0 ELSE tp / frauds END AS recall FROM agg)
SELECT threshold, flagged, tp, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""


def stored_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area of stored scores against the label (Mann-Whitney)."""
    return metrics.roc_auc(_scored(spark, root), F.col("ai_risk_score"), F.col("is_fraud"))


STORED_SCORE_AUC_SQL = """
WITH g AS (SELECT ai_risk_score AS s, count(*) FILTER (WHERE is_fraud) AS pos,
                  count(*) FILTER (WHERE NOT is_fraud) AS neg
           FROM scored_txns WHERE ai_risk_score IS NOT NULL AND is_fraud IS NOT NULL GROUP BY 1),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
       coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives FROM r
"""


def approx_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC area from a fixed-size score histogram, for tables of any size."""
    return metrics.approx_roc_auc(_scored(spark, root), F.col("ai_risk_score"), F.col("is_fraud"))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Observed fraud rate for each stored score value."""
    return reports.score_calibration(_scored(spark, root))


SCORE_CALIBRATION_SQL = """
SELECT ai_risk_score, count(*) AS rows, count(*) FILTER (WHERE is_fraud) AS frauds,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM scored_txns WHERE ai_risk_score IS NOT NULL AND is_fraud IS NOT NULL GROUP BY ai_risk_score
"""


def daily_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC event day: volume, flagged, frauds, mean score and amount."""
    return reports.daily_risk_summary(_scored(spark, root))


DAILY_RISK_SUMMARY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE ml_is_anomaly) AS flagged,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       count(*) FILTER (WHERE ml_is_anomaly AND is_fraud) AS flagged_frauds,
       avg(ai_risk_score) FILTER (WHERE NOT isnan(ai_risk_score)) AS mean_score,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS amount_total
FROM scored_txns WHERE timestamp IS NOT NULL GROUP BY 1
"""


def user_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: transactions (ids once), flagged, highest score, frauds, amount."""
    return reports.user_risk_profile(_scored(spark, root))


USER_RISK_PROFILE_SQL = """
WITH u AS (SELECT * FROM scored_txns WHERE user_id IS NOT NULL),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ai_risk_score DESC NULLS LAST,
        user_id DESC NULLS LAST, amount DESC NULLS LAST, timestamp DESC NULLS LAST,
        is_fraud DESC NULLS LAST, ml_is_anomaly DESC NULLS LAST) AS rn
    FROM u WHERE transaction_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT *, 1 FROM u WHERE transaction_id IS NULL)
SELECT user_id, count(*) AS transactions, count(*) FILTER (WHERE ml_is_anomaly) AS flagged,
       max(ai_risk_score) AS max_score, count(*) FILTER (WHERE is_fraud) AS frauds,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS amount_total
FROM best GROUP BY user_id
"""


def hourly_flag_rate(spark: SparkSession, root: str) -> DataFrame:
    """Flag and fraud rates per UTC weekday and hour of event time."""
    return reports.hourly_flag_rate(_scored(spark, root))


HOURLY_FLAG_RATE_SQL = """
SELECT CAST(((floor(timestamp / 86400000) + 4) % 7 + 7) % 7 AS INTEGER) AS day_of_week,
       CAST(((timestamp % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour,
       count(*) AS rows, count(*) FILTER (WHERE ml_is_anomaly) AS flagged,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       count(*) FILTER (WHERE ml_is_anomaly) / count(*) AS flag_rate,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM scored_txns WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def stored_score_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that break a rule of the scored table, with the first rule broken."""
    return reports.score_consistency_violations(_scored(spark, root))


STORED_SCORE_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (
  SELECT transaction_id, ai_risk_score, ml_is_anomaly,
    CASE WHEN ai_risk_score IS NOT NULL AND (isnan(ai_risk_score) OR ai_risk_score < 0 OR ai_risk_score > 1) THEN 'score_out_of_range'
         WHEN ai_risk_score IS NOT NULL AND abs(ai_risk_score * 100 - round(ai_risk_score * 100)) > 1e-9 THEN 'score_not_cents'
         WHEN (ai_risk_score IS NULL) <> (ml_is_anomaly IS NULL) THEN 'flag_mismatch'
         WHEN ai_risk_score IS NOT NULL AND ml_is_anomaly <> (ai_risk_score >= 0.5) THEN 'flag_mismatch'
         WHEN transaction_id IS NULL AND ai_risk_score IS NOT NULL THEN 'missing_id' END AS rule
  FROM scored_txns) WHERE rule IS NOT NULL
"""


def duplicate_transaction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids stored more than once, and whether their copies disagree."""
    return reports.duplicate_transactions(_scored(spark, root))


DUPLICATE_TRANSACTION_AUDIT_SQL = """
SELECT transaction_id, count(*) AS copies, count(DISTINCT ai_risk_score) AS distinct_scores,
       count(DISTINCT (user_id, amount, timestamp, is_fraud, ai_risk_score, ml_is_anomaly)) > 1 AS conflicting
FROM scored_txns WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""


def flagged_user_cases(spark: SparkSession, root: str) -> DataFrame:
    """Each user's flagged transactions as cases, parted by more than 24 hours without one."""
    return flagged_cases(_scored(spark, root))


FLAGGED_USER_CASES_SQL = """
WITH flagged AS (
  SELECT user_id, transaction_id, timestamp, CASE WHEN NOT isnan(ai_risk_score) THEN ai_risk_score END AS score,
         CASE WHEN NOT isnan(amount) THEN amount END AS amount
  FROM scored_txns WHERE ml_is_anomaly AND user_id IS NOT NULL AND timestamp IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) <= 86400000 THEN 0 ELSE 1 END AS opens
  FROM flagged),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY timestamp) AS number FROM marked),
transactions AS (
  SELECT user_id, number, min(timestamp) AS first, max(timestamp) AS last, max(score) AS score,
         CASE WHEN transaction_id IS NULL THEN count(*) ELSE 1 END AS n,
         CASE WHEN transaction_id IS NULL THEN sum(amount) ELSE max(amount) END AS amount
  FROM numbered GROUP BY user_id, number, transaction_id)
SELECT user_id, min(first) AS case_start, max(last) AS case_end, sum(n) AS transactions, max(score) AS max_score,
       sum(amount) AS amount_total
FROM transactions GROUP BY user_id, number
"""


def read_committed_scores(spark: SparkSession, root: str) -> DataFrame:
    """Committed rows of the scored table, all seven columns unchanged."""
    from riskline.sources.catalog import read_committed

    return read_committed(spark, f"{root.rstrip('/')}/scored_txns.parquet")


READ_COMMITTED_SCORES_SQL = """
SELECT transaction_id, user_id, amount, timestamp, is_fraud, ai_risk_score, ml_is_anomaly FROM scored_txns
"""
