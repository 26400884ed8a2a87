"""Jobs over lineage events (``run_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenlake.operators import lineage as L
from lumenlake.session import new_run_dir, read_table, use_utc


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "run_events")


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per job run; the job records its own run as lineage events."""
    tracker = L.RunTracker(spark, f"{new_run_dir(spark, 'lineage')}/events", "lumenlake", "run_status")
    with tracker.track():
        path = new_run_dir(spark, "run_status")
        L.run_status(_events(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stage_durations(_events(spark, tables_dir))


def job_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.job_failure_rate(_events(spark, tables_dir))
