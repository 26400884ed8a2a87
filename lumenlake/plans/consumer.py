"""Consumer-side jobs over the readings topic (``meter_topic``)."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lumenlake.operators import messages as MSG
from lumenlake.session import new_run_dir, read_table, use_utc

log = logging.getLogger(__name__)
# Default moment a consumer stopped, for resuming from its commits.
DEFAULT_STOP = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "meter_topic")


def replay_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic from its earliest offset, each payload decoded."""
    return MSG.replay_messages(_topic(spark, tables_dir))


def consume(topic: DataFrame, path: str) -> DataFrame:
    """Store the accepted readings and the dead letters of a topic; return the readings.

    Accepted readings and dead letters come from one decoded pass, written as
    one table split by outcome; the consumed count is logged.
    """
    v = MSG.with_message_errors(topic)
    ok = F.col("accepted")
    consumed = Observation("consumed")
    out = v.select(
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        "partition", "offset", "msg_time",
        F.when(ok, F.col("meter_id")).alias("meter_id"),
        F.when(ok, F.col("building")).alias("building"),
        F.when(ok, F.col("kwh")).alias("consumption_kwh"),
        F.when(ok, F.col("ts")).alias("timestamp"),
        F.when(~ok, F.col("data")).alias("data"),
        F.when(~ok, F.array_join("errors", ", ")).alias("error"),
        F.when(~ok, F.current_timestamp()).alias("failed_at"),
    ).observe(consumed, F.count(F.lit(1)).alias("messages"))
    out.write.partitionBy("outcome").parquet(path)
    log.info("consumed %d messages", consumed.get["messages"])
    return topic.sparkSession.read.schema(out.schema).parquet(path).where("outcome = 'accepted'").select(
        "partition", "offset", "msg_time", "meter_id", "building", "consumption_kwh", "timestamp")


def consume_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer job: accepted readings of the whole topic; rejects are dead-lettered."""
    return consume(_topic(spark, tables_dir), new_run_dir(spark, "consumed")).select(
        "partition", "offset", "meter_id", "building", "consumption_kwh", "timestamp")


def message_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the messages the consumer rejects to the dead-letter table; read it back."""
    letters = MSG.message_dead_letter(_topic(spark, tables_dir))
    path = new_run_dir(spark, "message_dead_letter")
    letters.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.key_payload_mismatch(_topic(spark, tables_dir))


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.producer_retry_duplicates(_topic(spark, tables_dir))


def replay_limit(spark: SparkSession, tables_dir: str, n: int | None = 4) -> DataFrame:
    return MSG.replay_limit(_topic(spark, tables_dir), n)


def resume_consumer(spark: SparkSession, tables_dir: str, stop: datetime = DEFAULT_STOP) -> DataFrame:
    """Resume from committed offsets; commit new offsets only after the output is written."""
    topic = _topic(spark, tables_dir)
    run = new_run_dir(spark, "consumer")
    commits = MSG.committed_offsets(topic, stop)
    commits.write.parquet(f"{run}/commits/0")
    resumed = MSG.resume_from(topic, spark.read.parquet(f"{run}/commits/0"))
    resumed.write.parquet(f"{run}/output")
    out = spark.read.parquet(f"{run}/output")
    next_commits = out.groupBy("partition").agg(F.max("offset").alias("committed")).unionByName(
        spark.read.parquet(f"{run}/commits/0")).groupBy("partition").agg(F.max("committed").alias("committed"))
    next_commits.write.parquet(f"{run}/commits/1")
    return out


def approx_distinct_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.approx_distinct_meters(MSG.consume_readings(_topic(spark, tables_dir)))


def approx_consumption_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.approx_consumption_quantiles(MSG.consume_readings(_topic(spark, tables_dir)))
