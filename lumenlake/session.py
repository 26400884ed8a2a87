"""Session helpers: UTC time, the shared work folder and table locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def use_utc(spark: SparkSession) -> None:
    """All reading times are UTC instants; make the session render them so."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage all
    executors share.  Only a local session without that setting gets a fresh
    temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="lumenlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run used, for the tables of one job run."""
    return f"{work_root(spark)}/lumenlake/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared work folder and read it back.

    Cuts the plan where a result is used more than once; unlike a local
    checkpoint it survives the loss of executors, and Spark knows its size.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utc_times(df: DataFrame) -> DataFrame:
    """Read zone-less timestamps as UTC instants (``timestamp_ntz`` to ``timestamp``)."""
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    use_utc(df.sparkSession)
    return df.select(*[
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder (``<dir>/<name>.parquet``), times in UTC."""
    use_utc(spark)
    return utc_times(spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A table stored as one large row group is scanned by a single task; a
    round-robin repartition spreads its rows.  Inputs already split into at
    least as many partitions as there are cores, as at scale, are left alone,
    and so are streams, whose micro-batches Spark plans itself.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
