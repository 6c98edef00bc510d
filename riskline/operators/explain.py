"""What each feature added to a transaction's model risk score.

On its way down a tree a row moves between nodes that know their share of
fraud. Every step's change goes to the feature that the node tests, so the
changes and the root's share add up to the leaf's share, and their means over
the trees to the forest's probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.config import FEATURES, FOREST_WEIGHT, ISOLATION_WEIGHT
from riskline.functions.risk import clip_anomaly, is_missing
from riskline.operators.model import Bundle, Forest, isolation_raw, mean_leaf_value, scaled_columns, walk
from riskline.operators.scoring import model_risk


def forest_parts(forest: Forest, z: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """Per row of ``z``: the mean share of fraud at the roots, then what each feature changed it by.

    ``leaf`` is where each row ends in each tree. The columns add up to ``forest_probability``. As there, trees whose leaf
    has no share are left out; a node on the way without one passes its step on
    to the next.
    """
    tree = np.broadcast_to(np.arange(forest.trees), (len(z), forest.trees))
    used = ~np.isnan(forest.value[tree, leaf])
    node = np.zeros_like(leaf)
    share = np.nan_to_num(forest.value[tree, node])
    parts = np.zeros((len(z), 1 + z.shape[1]))
    parts[:, 0] = np.where(used, share, 0.0).sum(axis=1)
    for _ in range(forest.depth):
        tested = forest.feature[tree, node]
        inner = tested >= 0
        if not inner.any():
            break
        go_left = np.take_along_axis(z, np.where(inner, tested, 0), axis=1) <= forest.threshold[tree, node]
        below = np.where(go_left, forest.left[tree, node], forest.right[tree, node])
        node = np.where(inner, below, node)
        reached = forest.value[tree, node]
        reached = np.where(np.isnan(reached), share, reached)
        change = np.where(used & inner, reached - share, 0.0)
        for position in range(z.shape[1]):
            parts[:, 1 + position] += np.where(tested == position, change, 0.0).sum(axis=1)
        share = reached
    with np.errstate(invalid="ignore", divide="ignore"):
        return parts / used.sum(axis=1, keepdims=True)


def _explain(spark: SparkSession, bundle: Bundle, z_cols: list[Column]) -> Column:
    """Struct (rf, parts, raw) of scaled feature columns without nulls: probability, its parts, isolation score."""
    models = spark.sparkContext.broadcast({"forest": vars(bundle.forest), "isolation": vars(bundle.isolation)})

    @F.pandas_udf("rf double, parts array<double>, raw double")
    def explain(*cols: pd.Series) -> pd.DataFrame:
        z = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        forest, isolation = (Forest(**models.value[name]) for name in ("forest", "isolation"))
        leaf, _ = walk(forest, z)
        return pd.DataFrame(
            {"rf": mean_leaf_value(forest, leaf), "parts": list(forest_parts(forest, z, leaf)), "raw": isolation_raw(isolation, z)}
        )

    return explain(*z_cols)


def explained_scores(spark: SparkSession, rows: DataFrame, bundle: Bundle) -> DataFrame:
    """Split the risk score of every row into a base, one part per feature, and the isolation forest's part.

    ``rows`` has the eight ``FEATURES``, none null or NaN; ``bundle`` is
    complete. Adds ``risk_score`` and the ten ``*_part`` columns, which add up
    to it up to rounding. A row that the forest has no probability for is left out.
    """
    scored = rows.withColumn("_e", _explain(spark, bundle, scaled_columns(bundle, [F.col(f) for f in FEATURES])))
    part = F.col("_e.parts")
    return scored.where(~is_missing(F.col("_e.rf"))).select(
        *rows.columns,
        model_risk(F.col("_e.rf"), F.col("_e.raw")).alias("risk_score"),
        *[F.round(FOREST_WEIGHT * part[i], 8).alias(f"{name}_part") for i, name in enumerate(["base", *FEATURES])],
        F.round(ISOLATION_WEIGHT * clip_anomaly(F.col("_e.raw")), 8).alias("isolation_part"),
    )
