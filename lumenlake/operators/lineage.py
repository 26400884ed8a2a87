"""Lineage events: emitting them per job run and reducing them to run status.

Events arrive in any order and may repeat.  Every reduction below uses only
order-insensitive aggregates (min, max, max of a struct), so repeats change
nothing and no sort of a run's events is needed.
"""

from __future__ import annotations

import logging
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lineage states; on equal times a terminal state outranks RUNNING, which
# outranks START.
TERMINAL_STATES = ["COMPLETE", "FAIL", "ABORT"]
EVENT_SCHEMA = (
    "run_id string, namespace string, job string, state string, event_time timestamp, producer string"
)
PRODUCER = "lumenlake/0.1.0"

log = logging.getLogger(__name__)


def _state_rank():
    s = F.col("state")
    return F.when(s.isin(*TERMINAL_STATES), F.lit(2)).when(s == "RUNNING", F.lit(1)).otherwise(F.lit(0))


def run_status(events: DataFrame) -> DataFrame:
    """One row per (namespace, job, run_id): latest state, status, first and last time."""
    latest = F.max(F.struct(F.col("event_time"), _state_rank().alias("rank"), F.col("state")))
    runs = events.groupBy("namespace", "job", "run_id").agg(
        latest.alias("latest"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    state = F.col("latest.state")
    status = (
        F.when(state == "COMPLETE", F.lit("completed"))
        .when(state.isin("FAIL", "ABORT"), F.lit("failed"))
        .otherwise(F.lit("running"))
    )
    return runs.select("namespace", "job", "run_id", state.alias("state"), status.alias("status"),
                       "first_event", "last_event")


def stage_durations(events: DataFrame) -> DataFrame:
    """Per job: completed runs (START and COMPLETE under one id) and their durations."""
    runs = events.groupBy("namespace", "job", "run_id").agg(
        F.min(F.when(F.col("state") == "START", F.col("event_time"))).alias("started"),
        F.max(F.when(F.col("state") == "COMPLETE", F.col("event_time"))).alias("completed"),
    ).where(F.col("started").isNotNull() & F.col("completed").isNotNull())
    seconds = (F.unix_micros("completed") - F.unix_micros("started")) / F.lit(1e6)
    return runs.groupBy("namespace", "job").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def job_failure_rate(events: DataFrame) -> DataFrame:
    """Per job: runs by status and the failed share of finished runs."""
    st = run_status(events)
    per_job = st.groupBy("namespace", "job").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "running").alias("running"),
    )
    finished = F.col("completed") + F.col("failed")
    return per_job.withColumn(
        "failure_share", F.when(finished > 0, F.col("failed") / finished))


class RunTracker:
    """Appends START and COMPLETE or FAIL events of one job run to an event table.

    One run id covers the whole run.  A failure to record an event is logged
    and never fails the job itself.
    """

    def __init__(self, spark: SparkSession, events_path: str, namespace: str, job: str):
        self.spark = spark
        self.events_path = events_path
        self.namespace = namespace
        self.job = job
        self.run_id = str(uuid.uuid4())

    def emit(self, state: str) -> None:
        try:
            row = [(self.run_id, self.namespace, self.job, state,
                    datetime.now(timezone.utc), PRODUCER)]
            self.spark.createDataFrame(row, EVENT_SCHEMA).write.mode("append").parquet(self.events_path)
        except Exception as exc:  # lineage delivery must never fail the job
            log.warning("lineage event %s for %s not recorded: %s", state, self.job, exc)

    @contextmanager
    def track(self):
        self.emit("START")
        try:
            yield self
        except Exception:
            self.emit("FAIL")
            raise
        self.emit("COMPLETE")
