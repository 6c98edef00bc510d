"""Tables the jobs create, append to and read.

Tables are Parquet by default and live at an explicit location, optionally
registered under a catalog name. A streaming append keeps a commit log next
to the data files, and reading the location through Spark honours it, so a
reader never sees a micro-batch that is still being written. Another table
format (for example Iceberg) is chosen with ``provider``; its connector and
catalog settings come from the Spark configuration.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ddl(schema: T.StructType) -> str:
    """Column list of a CREATE TABLE statement for ``schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    provider: str = "parquet",
    partitioned_by: str | None = None,
) -> None:
    """Create the namespace and the table if they are absent; never alter one.

    A partitioned table created over a location that already has files takes
    up the partitions found there.
    """
    parts = name.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(parts[:-1])}")
    where = f" LOCATION '{location}'" if location else ""
    parted = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    is_new = not spark.catalog.tableExists(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {provider}{parted}{where}")
    if is_new and parted and where and provider == "parquet":
        # Appending no rows makes the folder if it is missing.
        spark.createDataFrame([], schema).write.mode("append").partitionBy(partitioned_by).parquet(location)
        spark.catalog.recoverPartitions(name)


def read_committed(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Rows of committed micro-batches of the table stored at ``location``.

    For a folder written by a streaming query Spark lists files from the
    query's commit log rather than the folder, so half-written batches stay
    invisible; a folder no stream writes to reads as it is.
    """
    return spark.read.format(fmt).load(location)


def read_committed_table(spark: SparkSession, name: str) -> DataFrame:
    """Committed rows of a catalog table, after refreshing its cached file list."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_batch(df: DataFrame, location: str, fmt: str = "parquet") -> None:
    """Append a batch DataFrame to the table at ``location``."""
    df.write.format(fmt).mode("append").save(location)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds a catalog table's files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def has_commit_log(spark: SparkSession, location: str) -> bool:
    """Whether a stream's commit log says which files of a folder belong to its table.

    Readers of such a folder overlook files that anything else adds to it.
    """
    try:
        spark.read.text(f"{location}/_spark_metadata")
        return True
    except AnalysisException:
        return False


def compact_table(spark: SparkSession, name: str, file_bytes: int = 256 << 20) -> int:
    """Rewrite an unpartitioned table into files of about ``file_bytes``; returns how many there are now.

    The rows are copied to a new folder, without a shuffle, and then the table
    is pointed at it in one step of the catalog. Readers see the old files or
    the new ones, and a run that fails leaves the table as it was. The old
    files stay, as running queries may still read them; remove them later.

    A stream that writes to the table has to be stopped first. Rows that
    arrive during the copy make it fail. A restarted stream goes on in the new
    folder (see ``streaming.jobs``).
    """
    rows = read_committed_table(spark, name)
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    size = files.agg(F.sum("file_size")).first()[0] or 0
    return rewrite_table(rows.coalesce(max(1, math.ceil(size / file_bytes))), name)


def rewrite_table(rows: DataFrame, name: str) -> int:
    """Put ``rows``, one for each row of an unpartitioned table, in its place; returns the number of files.

    See ``compact_table`` for what readers and streams see of it.
    """
    spark = rows.sparkSession
    new = f"{table_location(spark, name).rstrip('/').split('-compacted-')[0]}-compacted-{uuid.uuid4().hex}"
    rows.write.parquet(new)
    copied = spark.read.schema(rows.schema).parquet(new)
    if copied.count() != read_committed_table(spark, name).count():
        raise RuntimeError(f"{name} changed while it was copied; stop the streams that write to it and try again")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")
    spark.catalog.refreshTable(name)
    return len(copied.inputFiles())


def append_rows(df: DataFrame, name: str) -> None:
    """Append to an unpartitioned table, also to one that a stream has written.

    A stream's commit log would hide the new files, so such a table is
    compacted into a folder without one first.
    """
    spark = df.sparkSession
    if has_commit_log(spark, table_location(spark, name)):
        compact_table(spark, name)
    df.write.insertInto(name)
    spark.catalog.refreshTable(name)
