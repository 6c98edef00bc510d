"""Session helpers: the shared scratch folder for checkpoints and job tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, intermediate tables and job outputs go below it, so
    on a cluster it must be a shared file system or object store. Only when the
    setting is missing and Spark runs in local mode is a private folder made
    and recorded in the session; a cluster without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running riskline jobs")
    root = tempfile.mkdtemp(prefix="riskline-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df, label: str):
    """Write ``df`` as a Parquet table below the scratch root and read it back.

    Used where a result feeds several passes: the passes read the written
    table instead of recomputing its lineage, and a lost executor costs a
    re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
