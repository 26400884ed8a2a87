"""Structured Streaming jobs.

Sources are Parquet tables read as file streams; every job runs with
``trigger(availableNow=True)``, so it drains what is available and stops,
and a checkpoint records progress so a restart resumes where it stopped (a
fresh checkpoint replays all history).  Sinks are ``foreachBatch`` writes
that are idempotent per micro-batch: a batch replayed after a failure
overwrites its own output folder instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.operators import lineage as L
from lumenlake.operators import messages as MSG
from lumenlake.operators import ranking as RK
from lumenlake.operators import readings as R
from lumenlake.operators import vectors as V
from lumenlake.session import new_run_dir, read_table, use_utc, utc_times
from lumenlake.sources.store import BucketedTable, buckets_for, GOLD_SCHEMA, READING_SCHEMA, Table

BATCH_BYTES = 4 * 1024**3


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table (a folder, or a single file) as a stream of its files.

    A micro-batch takes as many waiting files as hold ``BATCH_BYTES``.  Jobs that
    revisit earlier rows do so once a micro-batch, so a table cut into many small
    files must not have one for each.
    """
    schema = spark.read.parquet(path).schema
    source = f"{path[:-1]}[{path[-1]}]" if _is_file(spark, path) else path
    return utc_times(spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def drain(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Run ``handler(batch_df, epoch)`` over everything available, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_topic(spark: SparkSession, topic_path: str, store_dir: str, checkpoint: str) -> None:
    """Drain the topic into Bronze and the dead-letter table.

    Both are partitions of one table in ``store_dir``, ``sink=bronze`` and
    ``sink=dead_letter``, so each micro-batch is decoded and written once.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        v = MSG.with_message_errors(batch)
        ok = F.col("accepted")
        out = v.select(
            F.when(ok, F.lit("bronze")).otherwise(F.lit("dead_letter")).alias("sink"),
            "partition", "offset",
            F.when(ok, F.col("meter_id")).alias("meter_id"),
            F.when(ok, F.col("building")).alias("building"),
            F.when(ok, F.col("kwh")).alias("consumption_kwh"),
            F.when(ok, F.col("ts")).alias("timestamp"),
            F.when(~ok, F.col("data")).alias("data"),
            F.when(~ok, F.array_join("errors", ", ")).alias("error"),
            F.when(~ok, F.current_timestamp()).alias("failed_at"),
        )
        out.write.mode("overwrite").partitionBy("sink").parquet(f"{store_dir}/_batches/epoch={epoch}")

    drain(read_stream(spark, topic_path), handle, checkpoint)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of the readings topic into Bronze and dead letters; returns Bronze."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_ingest")
    ingest_topic(spark, table_path(tables_dir, "meter_topic"), f"{run}/store", f"{run}/checkpoint")
    out = spark.read.parquet(f"{run}/store/_batches")
    return out.where(F.col("sink") == "bronze").select(
        "partition", "offset", "meter_id", "building", "consumption_kwh", "timestamp")


def keep_totals(spark: SparkSession, topic_path: str, gold: Table, work_dir: str) -> None:
    """Drain the topic and keep per-building totals in ``gold`` current after each micro-batch.

    Accepted readings are stored by the day of the reading.  A micro-batch
    recomputes only the days it touches, where copies of a reading meet
    whatever building they name, and Gold adds up the days.  Running again with
    the same ``work_dir`` goes on where the last run stopped.
    """
    readings, by_day, kwh = f"{work_dir}/readings", f"{work_dir}/totals_by_day", F.col("consumption_kwh")

    def handle(batch: DataFrame, epoch: int) -> None:
        kept = R.silver_filter(MSG.accepted_with_arrival(batch)).withColumn("day", F.to_date("timestamp"))
        kept.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{readings}/epoch={epoch}")
        stored = spark.read.schema(T.StructType([*kept.schema, T.StructField("epoch", T.LongType())])).parquet(readings)
        # At most one row for each day of the calendar.
        touched = F.broadcast(stored.where(F.col("epoch") == epoch).select("day").distinct())
        best = R.earliest_per_key(stored.join(touched, "day", "left_semi"), ["day", "meter_id", "timestamp"],
                                  ["msg_time", "partition", "offset"], ["building", "consumption_kwh"])
        totals = best.groupBy("day", "building").agg(
            F.count("*").alias("n"), F.sum(kwh).alias("total"), F.max(kwh).alias("most"), F.min(kwh).alias("least"))
        totals.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(by_day)
        gold.overwrite(spark.read.schema(totals.schema).parquet(by_day).groupBy("building").agg(
            F.sum("n").alias("total_readings"), (F.sum("total") / F.sum("n")).alias("average_consumption"),
            F.sum("total").alias("total_consumption"), F.max("most").alias("max_consumption"), F.min("least").alias("min_consumption")))

    drain(read_stream(spark, topic_path), handle, f"{work_dir}/checkpoint")


def stream_gold_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-building totals kept current as readings stream in; late readings count."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_gold")
    totals = Table(spark, f"{run}/gold", GOLD_SCHEMA)
    keep_totals(spark, table_path(tables_dir, "meter_topic"), totals, run)
    return totals.read()


def stream_dead_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of rejected messages per error label (stateful aggregation)."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_dead_letter_counts")
    stream = read_stream(spark, table_path(tables_dir, "meter_topic"))
    counts = (
        MSG.with_message_errors(stream).where(~F.col("accepted"))
        .select(F.explode("errors").alias("label"))
        .groupBy("label").agg(F.count(F.lit(1)).alias("messages"))
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/counts/epoch={epoch}")

    drain(counts, handle, f"{run}/checkpoint", output_mode="complete")
    latest = spark.read.parquet(f"{run}/counts")
    last = latest.agg(F.max("epoch")).first()[0]
    return latest.where(F.col("epoch") == last).select("label", "messages")


def stream_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run status maintained as lineage events stream in, in any order."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_run_status")
    events = read_stream(spark, table_path(tables_dir, "run_events"))
    rank = F.when(F.col("state").isin(*L.TERMINAL_STATES), F.lit(2)).when(
        F.col("state") == "RUNNING", F.lit(1)).otherwise(F.lit(0))
    runs = events.groupBy("namespace", "job", "run_id").agg(
        F.max(F.struct(F.col("event_time"), rank.alias("rank"), F.col("state"))).alias("latest"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    keys = ["namespace", "job", "run_id"]
    state_dir = f"{run}/status"

    def handle(batch: DataFrame, epoch: int) -> None:
        changed = batch.select(*keys, F.col("latest.state").alias("state"), "first_event", "last_event")
        changed.write.mode("overwrite").parquet(f"{state_dir}/epoch={epoch}")

    drain(runs, handle, f"{run}/checkpoint", output_mode="update")
    updates = spark.read.parquet(state_dir)
    latest = R.earliest_per_key(
        updates.withColumn("neg_epoch", -F.col("epoch")), keys, ["neg_epoch"], ["state", "first_event", "last_event"])
    state = F.col("state")
    status = (
        F.when(state == "COMPLETE", F.lit("completed"))
        .when(state.isin("FAIL", "ABORT"), F.lit("failed"))
        .otherwise(F.lit("running"))
    )
    return latest.select(*keys, "state", status.alias("status"), "first_event", "last_event")
