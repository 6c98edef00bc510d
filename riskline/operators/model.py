"""Model bundles: choosing, loading and applying the two forests and the scaler.

A bundle is one training run: a random forest, an isolation forest and an
eight-feature scaler, stored as node rows, scaler rows and a registry entry.
Scoring loads the chosen run's nodes once on the driver (their number is
bounded by trees x nodes per tree, and is checked), broadcasts them as
arrays, and walks every tree for a whole Arrow batch of rows at a time, one
level of a tree per numpy step. Everything else (scaling, blending, rounding,
flags) is plain Spark expressions around that walk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.config import FEATURES, ISOLATION_FOREST, RANDOM_FOREST

# A run's node tables are collected to the driver to be broadcast; refuse
# anything larger than this many nodes (200 trees of depth 12 fit easily).
MAX_BUNDLE_NODES = 2_000_000

EULER_GAMMA = 0.5772156649


def average_path_length(n):
    """c(n): mean path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    safe = np.maximum(n, 2.0)
    c = 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe
    return np.where(n > 2, c, np.where(n == 2, 1.0, 0.0))


@dataclass
class Forest:
    """One forest as padded [tree, node] arrays; -1 marks leaves and padding."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    n_samples: np.ndarray
    value: np.ndarray
    depth: int
    root_samples: float

    @property
    def trees(self) -> int:
        return self.left.shape[0]


@dataclass
class Bundle:
    """A registered training run: its version, scaler and forests (each may be absent)."""

    model_name: str | None
    version: str | None
    run_id: str | None
    mean: np.ndarray | None
    scale: np.ndarray | None
    forest: Forest | None
    isolation: Forest | None

    @property
    def complete(self) -> bool:
        return self.mean is not None and self.forest is not None and self.isolation is not None


def forest_from_nodes(nodes: pd.DataFrame) -> Forest:
    """Pack node rows (tree_id, node_id, children, feature, threshold, n_samples, value)."""
    trees = sorted(nodes["tree_id"].unique())
    tree_pos = {t: i for i, t in enumerate(trees)}
    width = int(nodes["node_id"].max()) + 1
    shape = (len(trees), width)
    left = np.full(shape, -1, dtype=np.int32)
    right = np.full(shape, -1, dtype=np.int32)
    feature = np.full(shape, -1, dtype=np.int32)
    threshold = np.zeros(shape, dtype=np.float64)
    n_samples = np.zeros(shape, dtype=np.float64)
    value = np.full(shape, np.nan, dtype=np.float64)
    t = nodes["tree_id"].map(tree_pos).to_numpy()
    n = nodes["node_id"].to_numpy().astype(np.int64)
    # A node routes rows only when both children, the feature and the
    # threshold are all present; any other node is a leaf.
    is_split = (
        nodes["left_child"].notna().to_numpy()
        & nodes["right_child"].notna().to_numpy()
        & nodes["feature"].notna().to_numpy()
        & nodes["threshold"].notna().to_numpy()
    )
    left[t[is_split], n[is_split]] = nodes["left_child"].to_numpy()[is_split].astype(np.int32)
    right[t[is_split], n[is_split]] = nodes["right_child"].to_numpy()[is_split].astype(np.int32)
    feature[t[is_split], n[is_split]] = nodes["feature"].to_numpy()[is_split].astype(np.int32)
    threshold[t[is_split], n[is_split]] = nodes["threshold"].to_numpy()[is_split].astype(np.float64)
    n_samples[t, n] = nodes["n_samples"].to_numpy().astype(np.float64)
    value[t, n] = pd.to_numeric(nodes["value"]).to_numpy(dtype=np.float64, na_value=np.nan)
    roots = n_samples[:, 0]
    return Forest(left, right, feature, threshold, n_samples, value, _max_depth(left, right), float(roots.max()) if len(roots) else 0.0)


def _max_depth(left: np.ndarray, right: np.ndarray) -> int:
    """Longest root-to-leaf path over all trees, found level by level."""
    tree = np.arange(left.shape[0])
    node = np.zeros_like(tree)
    depth = 0
    while True:
        inner = left[tree, node] >= 0
        if not inner.any():
            return depth
        t, n = tree[inner], node[inner]
        tree = np.concatenate([t, t])
        node = np.concatenate([left[t, n], right[t, n]])
        depth += 1
        if depth > 10_000:
            raise ValueError("forest nodes form a cycle")


def walk(forest: Forest, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaf index and depth reached in every tree by every row of ``z`` [rows, 8].

    Rows go left when ``z[feature] <= threshold`` (NaN goes right). All rows
    take one level of a tree per step; tree by tree, what a step reads stays
    in the processor's cache.
    """
    n, trees = z.shape[0], forest.trees
    leaf = np.zeros((n, trees), dtype=np.int32)
    depth = np.zeros((n, trees), dtype=np.int32)
    values, row = np.ascontiguousarray(z).ravel(), np.arange(n) * z.shape[1]
    own = np.arange(forest.feature.shape[1])
    for t in range(trees):
        inner = forest.feature[t] >= 0
        feature = np.where(inner, forest.feature[t], 0)
        # Right and left child of every node; leaves lead to themselves.
        children = np.column_stack([np.where(inner, forest.right[t], own), np.where(inner, forest.left[t], own)]).ravel()
        node, steps = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int32)
        for _ in range(forest.depth):
            go_left = values.take(row + feature.take(node)) <= forest.threshold[t].take(node)
            steps += inner.take(node)
            node = children.take(2 * node + go_left)
        leaf[:, t], depth[:, t] = node, steps
    return leaf, depth


def forest_probability(forest: Forest, z: np.ndarray) -> np.ndarray:
    """Mean over trees of the class-1 fraction of the reached leaf.

    Leaves without a stored fraction are left out of the mean; a row whose
    leaves all lack one gets NaN.
    """
    return mean_leaf_value(forest, walk(forest, z)[0])


def mean_leaf_value(forest: Forest, leaf: np.ndarray) -> np.ndarray:
    """Mean over trees of the value stored at the reached leaves [rows, trees]."""
    tree = np.broadcast_to(np.arange(forest.trees), leaf.shape)
    values = forest.value[tree, leaf]
    known = ~np.isnan(values)
    counts = known.sum(axis=1)
    sums = np.where(known, values, 0.0).sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(counts > 0, sums / np.maximum(counts, 1), np.nan)


def isolation_raw(forest: Forest, z: np.ndarray) -> np.ndarray:
    """``-2 ** (-mean path / c(root size))``; path = leaf depth + c(leaf size)."""
    idx, depth = walk(forest, z)
    tree = np.broadcast_to(np.arange(forest.trees), idx.shape)
    path = depth + average_path_length(forest.n_samples[tree, idx])
    norm = float(average_path_length(forest.root_samples))
    return -np.power(2.0, -path.mean(axis=1) / norm)


SCORES = T.StructType([T.StructField("rf_probability", T.DoubleType()), T.StructField("iso_raw", T.DoubleType())])


def forest_scores(spark: SparkSession, bundle: Bundle, z_cols: list[Column]) -> Column:
    """Struct (rf_probability, iso_raw) of scaled feature columns, via one pandas UDF.

    Rows with a null or NaN input get nulls. A missing forest gives nulls too.
    """
    # Broadcast plain arrays: broadcast values are unpickled by reference, and
    # executors need not have this package installed.
    payload = spark.sparkContext.broadcast(
        {"rf": vars(bundle.forest) if bundle.forest else None, "iso": vars(bundle.isolation) if bundle.isolation else None}
    )

    @F.pandas_udf(SCORES)
    def _score(*cols: pd.Series) -> pd.DataFrame:
        z = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])
        bad = np.isnan(z).any(axis=1)
        good = z[~bad]
        rf = np.full(len(z), np.nan)
        iso = np.full(len(z), np.nan)
        models = payload.value
        if len(good):
            if models["rf"] is not None:
                rf[~bad] = forest_probability(Forest(**models["rf"]), good)
            if models["iso"] is not None:
                iso[~bad] = isolation_raw(Forest(**models["iso"]), good)
        out = pd.DataFrame({"rf_probability": rf, "iso_raw": iso})
        return out.astype(object).where(out.notna(), None)

    return _score(*z_cols)


def scaled_columns(bundle: Bundle, feature_cols: list[Column]) -> list[Column]:
    """``(x - mean) / scale`` per feature position, as Spark expressions on literals."""
    return [
        (c.cast("double") - F.lit(float(m))) / F.lit(float(s))
        for c, m, s in zip(feature_cols, bundle.mean, bundle.scale)
    ]


# ---------------------------------------------------------------- registry


def version_number(version: Column) -> Column:
    """A version text as an integer for ordering ("10" after "9"); null if not a number."""
    return F.trim(version).try_cast("decimal(38,0)")


def latest_versions(registry: DataFrame) -> DataFrame:
    """Per model name, the registry row with the numerically largest version."""
    best = registry.where(version_number(F.col("version")).isNotNull()).groupBy("model_name").agg(
        F.max_by(F.struct("version", "run_id"), version_number(F.col("version"))).alias("_b")
    )
    return best.select("model_name", F.col("_b.version").alias("version"), F.col("_b.run_id").alias("run_id"))


def run_parts(nodes: DataFrame, scaler: DataFrame) -> DataFrame:
    """Per run id: whether it has each forest and all eight scaler positions."""
    forests = nodes.groupBy("run_id").agg(
        (F.count_if(F.col("forest") == RANDOM_FOREST) > 0).alias("has_forest"),
        (F.count_if(F.col("forest") == ISOLATION_FOREST) > 0).alias("has_isolation"),
    )
    positions = scaler.where(F.col("position").between(0, len(FEATURES) - 1)).groupBy("run_id").agg(
        (F.count_distinct("position") == len(FEATURES)).alias("has_scaler")
    )
    return forests.join(positions, "run_id", "full")


def latest_bundles(registry: DataFrame, nodes: DataFrame, scaler: DataFrame) -> DataFrame:
    """Per model name: the version a scorer loads, its run, and whether it is complete."""
    parts = run_parts(nodes, scaler)
    complete = (
        F.coalesce(F.col("has_forest"), F.lit(False))
        & F.coalesce(F.col("has_isolation"), F.lit(False))
        & F.coalesce(F.col("has_scaler"), F.lit(False))
    )
    return latest_versions(registry).join(parts, "run_id", "left").select(
        "model_name", "version", "run_id", complete.alias("complete")
    )


def complete_versions(registry: DataFrame, nodes: DataFrame, scaler: DataFrame, model_name: str) -> DataFrame:
    """Registry rows of ``model_name`` whose run is complete, newest version first."""
    parts = run_parts(nodes, scaler).where(F.col("has_forest") & F.col("has_isolation") & F.col("has_scaler"))
    rows = registry.where((F.col("model_name") == model_name) & version_number(F.col("version")).isNotNull())
    return rows.join(parts.select("run_id"), "run_id", "left_semi").orderBy(version_number(F.col("version")).desc())


def load_run(spark: SparkSession, nodes: DataFrame, scaler: DataFrame, run_id: str | None,
             model_name: str | None = None, version: str | None = None) -> Bundle:
    """Load one run's scaler and forests; a part that is missing stays None."""
    if run_id is None:
        return Bundle(model_name, version, None, None, None, None, None)
    # Copies of a node go first, so the limit only ever cuts a run that is refused below.
    distinct = nodes.where(F.col("run_id") == run_id).dropDuplicates(["forest", "tree_id", "node_id"])
    pdf = distinct.limit(MAX_BUNDLE_NODES + 1).toPandas()
    if len(pdf) > MAX_BUNDLE_NODES:
        raise ValueError(f"run {run_id} has more than {MAX_BUNDLE_NODES} tree nodes to broadcast")
    forest = isolation = None
    if (pdf["forest"] == RANDOM_FOREST).any():
        forest = forest_from_nodes(pdf[pdf["forest"] == RANDOM_FOREST])
    if (pdf["forest"] == ISOLATION_FOREST).any():
        isolation = forest_from_nodes(pdf[pdf["forest"] == ISOLATION_FOREST])
    rows = (
        scaler.where((F.col("run_id") == run_id) & F.col("position").between(0, len(FEATURES) - 1))
        .dropDuplicates(["position"])
        .select("position", "mean", "scale")
        .collect()
    )
    mean = scale = None
    if len(rows) == len(FEATURES):
        by_pos = {r["position"]: r for r in rows}
        mean = np.array([by_pos[i]["mean"] for i in range(len(FEATURES))], dtype=np.float64)
        scale = np.array([by_pos[i]["scale"] for i in range(len(FEATURES))], dtype=np.float64)
        # A constant feature is stored with scale 1; read a stored 0 the same way.
        scale = np.where(scale == 0, 1.0, scale)
    return Bundle(model_name, version, run_id, mean, scale, forest, isolation)


def load_latest_bundle(spark: SparkSession, registry: DataFrame, nodes: DataFrame, scaler: DataFrame,
                       model_name: str) -> Bundle:
    """The bundle of the numerically highest version of ``model_name`` (status ignored).

    Without a registered version the bundle is empty; callers use it only when
    ``complete`` and otherwise fall back to the amount rule.
    """
    latest = latest_versions(registry.where(F.col("model_name") == model_name)).collect()
    if not latest:
        return Bundle(model_name, None, None, None, None, None, None)
    row = latest[0]
    return load_run(spark, nodes, scaler, row["run_id"], model_name, row["version"])
