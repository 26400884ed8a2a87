"""Live views of readings and job runs: hourly demand, and runs that end late or never."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.operators import messages as MSG
from lumenlake.operators import readings as R
from lumenlake.operators.lineage import TERMINAL_STATES
from lumenlake.session import new_run_dir, use_utc
from lumenlake.sources.store import path_exists
from lumenlake.sources.topic import PARTITIONS
from lumenlake.streaming import drain, read_stream, table_path

HOUR = 3600
RUN_KEYS = ["namespace", "job", "run_id"]
HOURS_SCHEMA = "building string, hour timestamp, readings long, total_consumption double, max_consumption double, day date"
CLOCK_SCHEMA = "partition int, msg_time timestamp, epoch long"
RUNS_SCHEMA = "namespace string, job string, run_id string, started_at timestamp, ends array<struct<at:timestamp,failed:boolean>>, last_event timestamp"
REPORT_SCHEMA = "namespace string, job string, run_id string, status string, started_at timestamp, ended_at timestamp, seconds double"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _after(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 1_000_000)


def _arrived_through(clock: DataFrame, partitions: int) -> Column:
    """The broker time up to which every topic partition has been read; null while one is unread."""
    latest = clock.groupBy("partition").agg(F.max("msg_time").alias("read"))
    return latest.agg(F.when(F.count(F.lit(1)) >= partitions, F.min("read"))).scalar()


def keep_hours(spark: SparkSession, topic_path: str, work_dir: str, wait_seconds: int = 24 * HOUR, partitions: int = PARTITIONS) -> None:
    """Drain the topic and keep the hourly demand of each building current.

    A message counts unless the broker got it more than ``wait_seconds`` after
    its reading time; then it goes to ``late``.  Readings are stored by day, and
    a micro-batch recomputes only the days it touches, so neither memory nor
    state grows with the topic.  ``final`` gets each hour once, as soon as every
    partition has been read past the time in which its readings may arrive.
    Running again with the same ``work_dir`` goes on where the last run stopped.
    """
    readings, hours, clock = f"{work_dir}/readings", f"{work_dir}/hours", f"{work_dir}/clock"

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.groupBy("partition").agg(F.max("msg_time").alias("msg_time")).coalesce(1).write.mode("overwrite").parquet(f"{clock}/epoch={epoch}")
        in_time = F.col("msg_time") <= _after(F.col("timestamp"), wait_seconds)
        arrived = MSG.accepted_with_arrival(batch).withColumns({"late": ~in_time, "day": F.to_date("timestamp")})
        arrived.hint("rebalance", "day").write.mode("overwrite").partitionBy("late", "day").parquet(f"{readings}/epoch={epoch}")

        kept = spark.read.schema(f"{_ddl(arrived)}, epoch long").parquet(readings).where("not late")
        touched = F.broadcast(kept.where(F.col("epoch") == epoch).select("day").distinct())  # at most the days of the calendar
        first = R.earliest_per_key(kept.join(touched, "day", "left_semi"), ["day", "meter_id", "timestamp"],
                                   ["msg_time", "partition", "offset"], ["building", "consumption_kwh"])
        totals = first.groupBy("building", F.date_trunc("hour", "timestamp").alias("hour"), "day").agg(
            F.count(F.lit(1)).alias("readings"), F.sum("consumption_kwh").alias("total_consumption"), F.max("consumption_kwh").alias("max_consumption"))
        totals.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(hours)

        seen = _read(spark, clock, CLOCK_SCHEMA)
        before, now = (_arrived_through(seen.where(F.col("epoch") < last), partitions) for last in (epoch, epoch + 1))
        closed = _after(F.col("hour"), HOUR + wait_seconds)
        final = _read(spark, hours, HOURS_SCHEMA).where((closed <= now) & F.coalesce(closed > before, F.lit(True)))
        final.drop("day").write.mode("overwrite").parquet(f"{work_dir}/final/epoch={epoch}")

    drain(read_stream(spark, topic_path), handle, f"{work_dir}/checkpoint")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def late_messages(spark: SparkSession, work_dir: str) -> DataFrame:
    """The readings that :func:`keep_hours` left out because they came too late."""
    return spark.read.parquet(f"{work_dir}/readings").where(F.col("late").cast("boolean")).drop("late", "day", "epoch")


def stream_hourly_demand(spark: SparkSession, tables_dir: str, wait_seconds: int = 24 * HOUR) -> DataFrame:
    """Consumption per building and hour from the topic: final hours, and open ones as they stand."""
    use_utc(spark)
    run = new_run_dir(spark, "hourly_demand")
    keep_hours(spark, table_path(tables_dir, "meter_topic"), run, wait_seconds)
    return _read(spark, f"{run}/hours", HOURS_SCHEMA).drop("day")


def run_reports(runs: DataFrame, limit_seconds: int, now: Column) -> DataFrame:
    """Status of each run that has ended in time or whose time is up before ``now``; others have no row.

    ``runs`` has the columns of ``RUNS_SCHEMA``; a run without a START is none.
    """
    deadline = _after(F.col("started_at"), limit_seconds)
    in_time = F.filter("ends", lambda e: e["at"].between(F.col("started_at"), deadline))
    # Of equal times, a failure counts.
    end = F.array_min(F.transform(in_time, lambda e: F.struct(e["at"].alias("at"), (~e["failed"]).alias("completed"))))
    known = runs.where("started_at is not null").withColumn("end", end).where(F.col("end").isNotNull() | (deadline < now))
    status = F.when(F.col("end").isNull(), "overdue").when(F.col("end.completed"), "completed").otherwise("failed")
    seconds = (F.unix_micros("end.at") - F.unix_micros("started_at")) / 1_000_000
    return known.select(*RUN_KEYS, status.alias("status"), "started_at", F.col("end.at").alias("ended_at"), seconds.alias("seconds"))


def watch_runs(spark: SparkSession, events_path: str, work_dir: str, limit_seconds: int = 300) -> None:
    """Drain lineage events and report runs as they end, or once their time is up.

    Spark's state store keeps each run's start and distinct ends, as events come
    in any order.  Runs without an outcome wait in ``open``, which each
    micro-batch rewrites.  A run is reported again only if a late event changes
    its outcome.  Running again with the same ``work_dir`` reports only what is new.
    """
    reports, state = f"{work_dir}/reports", F.col("state")
    end = F.when(state.isin(*TERMINAL_STATES), F.struct(F.col("event_time").alias("at"), (state != "COMPLETE").alias("failed")))
    runs = read_stream(spark, events_path).groupBy(*RUN_KEYS).agg(
        F.min(F.when(state == "START", F.col("event_time"))).alias("started_at"), F.collect_set(end).alias("ends"), F.max("event_time").alias("last_event"))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work_dir}/changed/epoch={epoch}")
        changed = _read(spark, f"{work_dir}/changed/epoch={epoch}", RUNS_SCHEMA)
        changed.agg(F.max("last_event").alias("at")).write.mode("overwrite").parquet(f"{work_dir}/clock/epoch={epoch}")
        now = _read(spark, f"{work_dir}/clock", "at timestamp, epoch long").where(F.col("epoch") <= epoch).agg(F.max("at")).scalar()
        waiting = _read(spark, f"{work_dir}/open/epoch={epoch - 1}", RUNS_SCHEMA).join(changed, RUN_KEYS, "left_anti")
        current = changed.unionByName(waiting)
        found = run_reports(current, limit_seconds, now)
        current.where("started_at is not null").join(found, RUN_KEYS, "left_anti").write.mode("overwrite").parquet(f"{work_dir}/open/epoch={epoch}")
        told = latest_reports(spark, work_dir, epoch).select(*RUN_KEYS, F.struct("status", "started_at", "ended_at").alias("told"))
        news = found.join(told, RUN_KEYS, "left").where(~F.struct("status", "started_at", "ended_at").eqNullSafe(F.col("told")))
        news.drop("told").write.mode("overwrite").parquet(f"{reports}/epoch={epoch}")

    drain(runs, handle, f"{work_dir}/checkpoint", output_mode="update")


def latest_reports(spark: SparkSession, work_dir: str, before_epoch: int | None = None) -> DataFrame:
    """Each run's last report by :func:`watch_runs`, of all micro-batches or of those before one."""
    reports = _read(spark, f"{work_dir}/reports", f"{REPORT_SCHEMA}, epoch long")
    if before_epoch is not None:
        reports = reports.where(F.col("epoch") < before_epoch)
    last = F.max_by(F.struct("status", "started_at", "ended_at", "seconds"), "epoch").alias("last")
    return reports.groupBy(*RUN_KEYS).agg(last).select(*RUN_KEYS, "last.*")


def stream_overdue_runs(spark: SparkSession, tables_dir: str, limit_seconds: int = 300) -> DataFrame:
    """Durations of runs as they end, and runs that have not ended in time."""
    use_utc(spark)
    run = new_run_dir(spark, "overdue_runs")
    watch_runs(spark, table_path(tables_dir, "run_events"), run, limit_seconds)
    return latest_reports(spark, run)
