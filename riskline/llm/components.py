"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.session import materialize


def _hang_on_smallest(edges: DataFrame, smaller_too: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    Only larger neighbours move unless ``smaller_too``; then the node itself
    and its smaller neighbours do. Both keep the components as they are.
    """
    ways = edges if smaller_too else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
    moved = ways.join(roots, F.col("a") == F.col("node")).where(F.lit(True) if smaller_too else F.col("b") > F.col("a"))
    links = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if smaller_too:
        links = links.union(roots.select("node", "root"))
    return links.where("a <> b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b) but the smallest of its component: (node, root).

    Two steps alternate until nothing changes: all larger neighbours of a node
    are hung on its smallest neighbour, then all smaller ones. The number of
    rounds grows with the logarithm of the component size. Each round is
    written to the shared scratch folder, so a lost executor costs one round
    at most, and only two totals reach the driver.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = materialize(_hang_on_smallest(_hang_on_smallest(links, False), True), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
