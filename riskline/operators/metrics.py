"""Classification metrics of a binary flag or score against a label.

Each metric is one aggregation pass with map-side partial aggregation, so a
large table shuffles only a handful of partial rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.operators.prefix import running_sums_before


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _harmonic(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))


def confusion_counts(df: DataFrame, label: Column, pred: Column) -> DataFrame:
    """One row of tp, fp, fn, tn over rows where label and prediction are known."""
    known = df.where(label.isNotNull() & pred.isNotNull())
    return known.agg(
        F.count_if(pred & label).alias("tp"),
        F.count_if(pred & ~label).alias("fp"),
        F.count_if(~pred & label).alias("fn"),
        F.count_if(~pred & ~label).alias("tn"),
    )


def binary_f1(df: DataFrame, label: Column, pred: Column) -> DataFrame:
    """F1 of class 1: ``2TP / (2TP + FP + FN)``, 0 when undefined."""
    c = confusion_counts(df, label, pred)
    return c.select(
        "tp", "fp", "fn",
        _safe_ratio(F.lit(2) * F.col("tp"), F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
    )


def classification_report(df: DataFrame, label: Column, pred: Column) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    c = confusion_counts(df, label, pred)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = tp + fp + fn + tn
    acc = _safe_ratio(tp + tn, total)
    stats = c.select(
        p0.alias("p0"), r0.alias("r0"), s0.alias("s0"), p1.alias("p1"), r1.alias("r1"), s1.alias("s1"),
        acc.alias("acc"), total.alias("total"),
    ).select("*", _harmonic(F.col("p0"), F.col("r0")).alias("f0"), _harmonic(F.col("p1"), F.col("r1")).alias("f1"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("bigint").alias("support"))

    col = F.col
    w = lambda a, b: _safe_ratio(a * col("s0") + b * col("s1"), col("total"))
    rows = F.array(
        row("0", col("p0"), col("r0"), col("f0"), col("s0")),
        row("1", col("p1"), col("r1"), col("f1"), col("s1")),
        row("accuracy", col("acc"), col("acc"), col("acc"), col("total")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2, (col("f0") + col("f1")) / 2, col("total")),
        row("weighted avg", w(col("p0"), col("p1")), w(col("r0"), col("r1")), w(col("f0"), col("f1")), col("total")),
    )
    return stats.select(F.inline(rows))


def threshold_sweep(df: DataFrame, score: Column, label: Column, step_cents: int = 5) -> DataFrame:
    """Precision, recall and F1 of flagging ``score >= t`` for t = 0.00, 0.05, ..., 1.00.

    Scores are compared as whole cents. Each row falls into the highest
    threshold it passes; a small per-threshold table then accumulates from the
    top, so the large input is aggregated once.
    """
    n_thresholds = 100 // step_cents + 1
    rows = df.where(score.isNotNull() & label.isNotNull())
    cents = F.round(F.least(F.greatest(score, F.lit(-1.0)), F.lit(2.0)) * 100.0, 0)
    level = F.when(F.isnan(score) | (cents < 0), F.lit(-1)).otherwise(
        F.least(F.floor(cents / step_cents), F.lit(n_thresholds - 1))
    ).cast("int")
    per_level = rows.groupBy(level.alias("level")).agg(
        F.count("*").alias("n"), F.count_if(label).alias("frauds")
    )
    # The per-level table has at most 22 rows (levels -1 .. 20), so windows
    # over it are cheap: threshold j counts the rows whose level is j or more.
    levels = per_level.sparkSession.range(-1, n_thresholds).select(F.col("id").cast("int").alias("level"))
    table = levels.join(per_level, "level", "left").fillna(0, ["n", "frauds"])
    from_top = Window.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = table.select(
        "level",
        F.sum("n").over(from_top).alias("flagged"),
        F.sum("frauds").over(from_top).alias("tp"),
        F.sum("frauds").over(everything).alias("all_frauds"),
    ).where(F.col("level") >= 0)
    precision = _safe_ratio(F.col("tp"), F.col("flagged"))
    recall = _safe_ratio(F.col("tp"), F.col("all_frauds"))
    return out.select(
        (F.col("level") * step_cents / 100.0).alias("threshold"),
        F.col("flagged").cast("bigint").alias("flagged"),
        F.col("tp").cast("bigint").alias("tp"),
        precision.alias("precision"),
        recall.alias("recall"),
        _harmonic(precision, recall).alias("f1"),
    )


def _auc_from_groups(groups: DataFrame, key: Column, bucket: Column) -> DataFrame:
    """AUC from (key, pos, neg) groups ordered by ``key``, ties counting one half."""
    ranked = running_sums_before(groups, bucket, [key], {"neg": F.col("neg")})
    return ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_u"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    ).select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def _score_bin(score: Column, bins: int) -> Column:
    # Monotone bin of a score: NaN above everything, values clipped to [-1, 2].
    clipped = F.least(F.greatest(score, F.lit(-1.0)), F.lit(2.0))
    return F.when(F.isnan(score), F.lit(3 * bins + 1)).otherwise(F.floor((clipped + 1.0) * bins)).cast("long")


def roc_auc(df: DataFrame, score: Column, label: Column) -> DataFrame:
    """Exact Mann-Whitney AUC: P(fraud score > normal score), ties one half.

    Rows collapse to one per distinct score before any ordering; the running
    count of normal rows below each score is computed bucket-parallel.
    """
    rows = df.where(score.isNotNull() & label.isNotNull())
    groups = rows.groupBy(score.alias("s")).agg(
        F.count_if(label).alias("pos"), F.count_if(~label).alias("neg")
    )
    return _auc_from_groups(groups, F.col("s"), _score_bin(F.col("s"), 10_000))


def approx_roc_auc(df: DataFrame, score: Column, label: Column, bins: int = 100_000) -> DataFrame:
    """AUC on scores binned to ``1 / bins``: pairs in one bin count as ties.

    The error is at most half the share of fraud-normal pairs sharing a bin;
    scores with at most five decimals are never split, so the result is exact
    for them. The binned table has a fixed size whatever the input size.
    """
    rows = df.where(score.isNotNull() & label.isNotNull())
    b = _score_bin(score, bins)
    groups = rows.groupBy(b.alias("b")).agg(F.count_if(label).alias("pos"), F.count_if(~label).alias("neg"))
    return _auc_from_groups(groups, F.col("b"), F.floor(F.col("b") / 1000))
