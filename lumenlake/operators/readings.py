"""Readings: validation, routing, Bronze, Silver and Gold as DataFrame transforms.

Every function is a pure transform (no I/O), so batch jobs and streaming
micro-batches share them.  All work is built-in Spark expressions and
aggregates; groupings use partial (map-side) aggregation, which keeps one hot
meter or building from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.functions.parsing import format_micros, json_double, json_string, with_computed
from lumenlake.functions.rules import (
    LABELS,
    ReadingFields,
    reading_errors,
    silver_keep,
    silver_reject_reason,
)
from lumenlake.session import spread
from lumenlake.sources.records import RECORD_FIELDS, record_fields
from lumenlake.sources.topic import one_value

READING_COLUMNS = ["meter_id", "building", "consumption_kwh", "timestamp"]


def with_validation(df: DataFrame, fields: ReadingFields) -> DataFrame:
    """Add ``errors`` (labels in fixed order), ``accepted`` and the typed values.

    ``kwh_value`` and ``ts_value`` hold the parsed consumption and instant,
    whether or not the record as a whole passes.
    """
    typed = with_computed(spread(df), {
        "v_meter_id": fields.meter_id, "v_building": fields.building,
        "v_kwh_present": fields.kwh_present, "kwh_value": fields.kwh,
        "v_ts_present": fields.ts_present, "ts_value": fields.ts,
    })
    plain = ReadingFields(
        meter_id=F.col("v_meter_id"), building=F.col("v_building"),
        kwh_present=F.col("v_kwh_present"), kwh=F.col("kwh_value"),
        ts_present=F.col("v_ts_present"), ts=F.col("ts_value"),
    )
    checked = with_computed(typed, {"errors": reading_errors(plain)})
    return checked.withColumn("accepted", F.size("errors") == 0).drop(
        "v_meter_id", "v_building", "v_kwh_present", "v_ts_present")


def validate_records(records: DataFrame) -> DataFrame:
    """One row per raw record: its failing labels and whether it is accepted."""
    return with_validation(records, record_fields(records)).select("record_id", "errors", "accepted")


def route_records(records: DataFrame) -> DataFrame:
    """Each record to exactly one route, with the typed reading when accepted."""
    v = with_validation(records, record_fields(records))
    ok = F.col("accepted")
    return v.select(
        "record_id",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("route"),
        "meter_id",
        "building",
        F.when(ok, F.col("kwh_value")).alias("consumption_kwh"),
        F.when(ok, F.col("ts_value")).alias("timestamp"),
    )


def bronze_records(records: DataFrame) -> DataFrame:
    """Accepted records typed into the reading schema, repeats kept."""
    v = with_validation(records, record_fields(records))
    return v.where("accepted").select(
        "record_id",
        "received_at",
        "meter_id",
        "building",
        F.col("kwh_value").alias("consumption_kwh"),
        F.col("ts_value").alias("timestamp"),
    )


def dead_letters(records: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Rejected records with the record as JSON, joined labels and failure time."""
    failed_at = failed_at if failed_at is not None else F.current_timestamp()
    v = with_validation(records, record_fields(records))
    sent = [format_micros(F.col(c)).alias(c) if c == "received_at" else F.col(c) for c in RECORD_FIELDS]
    data = F.to_json(F.struct(*sent), {"ignoreNullFields": "false"})
    return v.where(~F.col("accepted")).select(
        "record_id",
        data.alias("data"),
        F.array_join("errors", ", ").alias("error"),
        failed_at.alias("failed_at"),
    )


def message_value(meter_id: Column, building: Column, kwh: Column, ts: Column) -> Column:
    """JSON text of one reading; the number may be NaN or an infinity."""
    return F.concat(
        F.lit('{"meter_id": '), json_string(meter_id),
        F.lit(', "building": '), json_string(building),
        F.lit(', "consumption_kwh": '), json_double(kwh),
        F.lit(', "timestamp": "'), format_micros(ts),
        F.lit('"}'),
    )


def publish_messages(records: DataFrame) -> DataFrame:
    """Accepted records as keyed JSON messages (key = meter id as sent)."""
    bronze = bronze_records(records)
    return bronze.select(
        "record_id",
        "received_at",
        F.col("meter_id").alias("key"),
        message_value(F.col("meter_id"), F.col("building"), F.col("consumption_kwh"), F.col("timestamp")).alias("value"),
    )


def error_label_counts(records: DataFrame) -> DataFrame:
    """Rejected records per error label, with the share of all records.

    One global aggregate counts every label at once; the labels are then
    unpivoted, so no join or second pass over the records is needed.
    """
    v = with_validation(records, record_fields(records)).select("errors")
    counts = v.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.array_contains("errors", label)).alias(f"n{i}") for i, label in enumerate(LABELS)],
    )
    rows = F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(f"n{i}").alias("records"))
        for i, label in enumerate(LABELS)
    ])
    return (
        counts.select("total", F.inline(rows))
        .where(F.col("records") > 0)
        .select("label", "records", (F.col("records") / F.col("total")).alias("share"))
    )


def reject_share_by_building(records: DataFrame) -> DataFrame:
    """Per building as sent (null its own group): records, rejected, share."""
    v = with_validation(records, record_fields(records)).select("building", "accepted")
    return v.groupBy("building").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    ).withColumn("share", F.col("rejected") / F.col("records"))


def extra_field_counts(records: DataFrame) -> DataFrame:
    """Top-level field names found in ``extra``, with row counts; anything but one JSON object adds nothing."""
    keys = F.when(one_value(F.col("extra")), F.json_object_keys(F.col("extra")))
    return (
        records.select(F.explode(F.array_distinct(keys)).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the row that is smallest by ``order``.

    A ``min`` over a struct aggregates partially on the map side, so keys with
    many rows are reduced before the shuffle and no group is sorted whole.
    """
    best = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in order + payload])


def dedup_readings(bronze: DataFrame) -> DataFrame:
    """One reading per (meter_id, timestamp): the earliest received, then lowest id."""
    return earliest_per_key(
        bronze, ["meter_id", "timestamp"], ["received_at", "record_id"], ["building", "consumption_kwh"]
    ).select("record_id", "meter_id", "building", "consumption_kwh", "timestamp")


def silver_filter(df: DataFrame) -> DataFrame:
    """Rows with a meter id, a building and consumption above zero."""
    return df.where(silver_keep(F.col("meter_id"), F.col("building"), F.col("consumption_kwh")))


def silver_rejects(df: DataFrame) -> DataFrame:
    """The rows :func:`silver_filter` drops, with the first rule they break."""
    reason = silver_reject_reason(F.col("meter_id"), F.col("building"), F.col("consumption_kwh"))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Filter first, then keep the earliest arrival per meter and time.

    Filtering before deduplication means an invalid twin never evicts a valid
    reading, and the result does not depend on input order.
    """
    return dedup_readings(silver_filter(bronze)).select(*READING_COLUMNS)


def gold_rollup(silver: DataFrame) -> DataFrame:
    """Per building: reading count and mean, total, maximum, minimum consumption."""
    kwh = F.col("consumption_kwh")
    return silver.groupBy("building").agg(
        F.count("meter_id").alias("total_readings"),
        F.avg(kwh).alias("average_consumption"),
        F.sum(kwh).alias("total_consumption"),
        F.max(kwh).alias("max_consumption"),
        F.min(kwh).alias("min_consumption"),
    )


def gold_parts() -> list[Column]:
    """Aggregates over part of Silver from which :func:`gold_of_parts` makes Gold."""
    kwh = F.col("consumption_kwh")
    return [F.count("meter_id").alias("readings"), F.count(kwh).alias("values"), F.sum(kwh).alias("total"), F.max(kwh).alias("highest"), F.min(kwh).alias("lowest")]


def gold_of_parts(parts: DataFrame) -> DataFrame:
    """:func:`gold_rollup` of a whole table, from its :func:`gold_parts` by ``building`` and any other keys."""
    return parts.groupBy("building").agg(
        F.sum("readings").alias("total_readings"),
        F.try_divide(F.sum("total"), F.sum("values")).alias("average_consumption"),
        F.sum("total").alias("total_consumption"),
        F.max("highest").alias("max_consumption"),
        F.min("lowest").alias("min_consumption"),
    )


def meter_latest_reading(silver: DataFrame) -> DataFrame:
    """Each meter's latest reading; ties to the largest value, then smallest building.

    The ordering is folded into one struct whose minimum is the wanted row
    (later time and larger value negated, NaN ranked above every number), so
    a meter with a large share of the rows is still reduced map-side.
    """
    kwh = F.col("consumption_kwh")
    order = F.struct(
        (-F.unix_micros("timestamp")).alias("neg_ts"),
        F.when(F.isnan(kwh), F.lit(0)).otherwise(F.lit(1)).alias("nan_first"),
        F.when(F.isnan(kwh), F.lit(0.0)).otherwise(-kwh).alias("neg_kwh"),
        F.col("building").alias("building"),
        kwh.alias("consumption_kwh"),
        F.col("timestamp").alias("timestamp"),
    )
    return silver.groupBy("meter_id").agg(F.min(order).alias("b")).select(
        "meter_id", "b.building", "b.consumption_kwh", "b.timestamp")


def duplicate_readings_report(silver: DataFrame) -> DataFrame:
    """(meter_id, timestamp) pairs with several rows, and how many versions."""
    return (
        silver.groupBy("meter_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("building", "consumption_kwh")).alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )
