"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    With ``spread``, a table whose scan yields fewer partitions than the
    cluster has cores (a small table in one row group) is redistributed
    round-robin, so that per-row work such as JSON parsing or tree walks uses
    every core. Larger tables already scan in many partitions and are read
    as they are, with no extra shuffle.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Redistribute ``df`` round-robin over all cores when it has fewer partitions.

    Small tables of a few files scan as one partition; CPU-heavy per-row work
    on them would otherwise run in one task. Inputs with enough partitions are
    returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
