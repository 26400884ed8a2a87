"""Readings topic: replay, consume, dead-letter and audit the message log.

A replay from the earliest offset is a plain scan of the log; the consumer is a
filter over decoded messages.  Audits of copies reduce each group of equal
messages map-side before any join, so a value repeated by millions of
messages never lands whole on one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.functions.parsing import with_computed
from lumenlake.functions.rules import reading_errors
from lumenlake.session import stored
from lumenlake.sources.topic import decode_messages, message_fields

NOT_JSON = "value:not_json"


def with_message_errors(topic: DataFrame) -> DataFrame:
    """Decoded messages plus ``errors`` (``value:not_json`` or reading labels)."""
    decoded = decode_messages(topic)
    errors = F.when(F.col("decodable"), reading_errors(message_fields())).otherwise(F.array(F.lit(NOT_JSON)))
    return with_computed(decoded, {"errors": errors}).withColumn("accepted", F.size("errors") == 0)


def replay_messages(topic: DataFrame) -> DataFrame:
    """Every message, decoded: key text, decodability and the typed fields."""
    d = decode_messages(topic)
    return d.select(
        "partition", "offset", F.col("key_text").alias("key"), "decodable", "meter_id", "building",
        F.col("kwh").alias("consumption_kwh"), F.col("ts").alias("timestamp"),
    )


def consume_readings(topic: DataFrame) -> DataFrame:
    """Accepted readings of the whole topic, retried copies included."""
    v = with_message_errors(topic)
    return v.where("accepted").select(
        "partition", "offset", "meter_id", "building",
        F.col("kwh").alias("consumption_kwh"), F.col("ts").alias("timestamp"),
    )


def accepted_with_arrival(topic: DataFrame) -> DataFrame:
    """Accepted readings with their broker time, for arrival-ordered deduplication."""
    v = with_message_errors(topic)
    return v.where("accepted").select(
        "partition", "offset", "msg_time", "meter_id", "building",
        F.col("kwh").alias("consumption_kwh"), F.col("ts").alias("timestamp"),
    )


def message_dead_letter(topic: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Messages the consumer does not accept, with stable error labels."""
    failed_at = failed_at if failed_at is not None else F.current_timestamp()
    v = with_message_errors(topic)
    return v.where(~F.col("accepted")).select(
        "partition", "offset", "data", F.array_join("errors", ", ").alias("error"), failed_at.alias("failed_at"))


def dead_letter_label_counts(topic: DataFrame) -> DataFrame:
    """Rejected messages per error label; a message counts under each of its labels."""
    v = with_message_errors(topic).where(~F.col("accepted"))
    return v.select(F.explode("errors").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("messages"))


def key_payload_mismatch(topic: DataFrame) -> DataFrame:
    """JSON-object messages whose key is null or differs from the payload's meter id."""
    d = decode_messages(topic)
    return d.where(
        F.col("decodable") & F.col("meter_id").isNotNull()
        & (F.col("key_text").isNull() | (F.col("key_text") != F.col("meter_id")))
    ).select("partition", "offset", F.col("key_text").alias("key"), "meter_id")


def producer_retry_duplicates(topic: DataFrame) -> DataFrame:
    """Messages repeating an earlier message's key and value bytes, with the first copy.

    Groups of equal messages are first reduced to their earliest copy and size
    (a partial aggregate), then only groups with copies join back.  They are
    stored before, which lets Spark split the copies of one message.
    """
    arrival = F.struct("msg_time", "partition", "offset")
    copied = topic.groupBy("key", "value").agg(F.min(arrival).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    groups = stored(copied, "repeated_messages")
    # Null keys must compare equal, so join on a null-safe key.
    joined = topic.alias("m").join(
        groups.alias("g"),
        F.col("m.key").eqNullSafe(F.col("g.key")) & (F.col("m.value") == F.col("g.value")),
        "inner",
    )
    return joined.where(F.struct("m.msg_time", "m.partition", "m.offset") != F.col("g.first")).select(
        F.col("m.partition").alias("partition"), F.col("m.offset").alias("offset"),
        F.col("g.first.partition").alias("first_partition"), F.col("g.first.offset").alias("first_offset"),
    )


def replay_limit(topic: DataFrame, n: int | None = 4) -> DataFrame:
    """The first ``n`` messages by (offset, partition); 0 or None means all."""
    out = topic.select(
        "partition", "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )
    if not n:
        return out
    return out.orderBy("offset", "partition").limit(n)


def committed_offsets(topic: DataFrame, stop: datetime) -> DataFrame:
    """Per topic partition, the largest offset of a message before ``stop``."""
    return (
        topic.where(F.col("msg_time") < F.lit(stop))
        .groupBy("partition")
        .agg(F.max("offset").alias("committed"))
    )


def resume_from(topic: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages after each partition's committed offset; all of uncommitted partitions.

    ``commits`` has one row per topic partition, a count fixed by the topic's
    configuration, so it is broadcast to the scan of the log.
    """
    return (
        topic.join(F.broadcast(commits), "partition", "left")
        .where(F.col("committed").isNull() | (F.col("offset") > F.col("committed")))
        .select("partition", "offset", "msg_time")
    )


def approx_distinct_meters(accepted: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per building: HyperLogLog estimate of distinct meters, exact reading count.

    DataSketches HLL keeps exact coupon lists while a group is small and about
    1% relative error (at ``lg_config_k`` 14) once it is large; its sketches
    are built map-side and merged, so a hot building costs one sketch.
    """
    return accepted.groupBy("building").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("meter_id", lg_config_k)).cast("double").alias("approx_meters"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_consumption_quantiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per building: approximate p50, p95, p99 of consumption (rank error 1/accuracy)."""
    q = F.percentile_approx("consumption_kwh", [0.5, 0.95, 0.99], accuracy)
    return accepted.groupBy("building").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "building", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
