"""When readings arrive: silent meters, late records, daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenlake.operators.order_statistics import values_at
from lumenlake.operators.readings import with_validation
from lumenlake.session import stored
from lumenlake.sources.records import record_fields

DAY_SECONDS = 86_400


def daily_totals(silver: DataFrame) -> DataFrame:
    """Per building and UTC day: number of readings and their total consumption."""
    return silver.groupBy("building", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("total_readings"), F.sum("consumption_kwh").alias("total_consumption"))


def meter_gaps(silver: DataFrame, threshold_seconds: int = DAY_SECONDS) -> DataFrame:
    """Times without a reading that exceed the threshold, per meter.

    A gap is open (``gap_end`` null) if the meter has been silent since, up to
    the latest reading of all meters.  Gaps within a day and between days are
    found apart, so a meter with very many readings is never sorted in one task.
    """
    readings = silver.select("meter_id", F.unix_micros("timestamp").alias("at")).distinct()
    days = readings.withColumn("day", F.floor(F.col("at") / (DAY_SECONDS * 1_000_000)))
    within = days.select("meter_id", F.col("at").alias("start"), F.lead("at").over(Window.partitionBy("meter_id", "day").orderBy("at")).alias("end")).where("end is not null")
    spans = days.groupBy("meter_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = spans.select("meter_id", F.col("last").alias("start"), F.lead("first").over(Window.partitionBy("meter_id").orderBy("day")).alias("end"))
    now = silver.agg(F.max(F.unix_micros("timestamp"))).scalar()
    silent = F.coalesce("end", now) - F.col("start")
    return within.union(between).where(silent > threshold_seconds * 1_000_000).select(
        "meter_id", F.timestamp_micros("start").alias("gap_start"), F.timestamp_micros("end").alias("gap_end"), (silent / 1_000_000).alias("gap_seconds"))


def lateness_by_gateway(records: DataFrame) -> DataFrame:
    """Per gateway: records, those without a valid time, and exact lateness percentiles.

    A percentile is the lateness of a record, never a value between two.
    """
    once = records.dropDuplicates(["record_id"])
    timed = stored(with_validation(once, record_fields(once)).select("gateway", (F.unix_micros("received_at") - F.unix_micros("ts_value")).alias("late")), "lateness")
    totals = timed.groupBy("gateway").agg(F.count(F.lit(1)).alias("records"), F.count("late").alias("n"), F.max("late").alias("most"))
    wanted = totals.select("gateway", F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.ceil(F.col("n") * p / 100).alias("place")) for p in (50, 95, 99)])).alias("w")).select("gateway", "w.p", "w.place")
    found = values_at(timed.where("late is not null"), "gateway", "late", wanted.select("gateway", "place").distinct())
    picked = wanted.join(found, ["gateway", "place"]).groupBy("gateway").agg(*[F.max(F.when(F.col("p") == p, F.col("late") / 1_000_000)).alias(f"p{p}_seconds") for p in (50, 95, 99)])
    return totals.join(picked, "gateway", "left").select("gateway", "records", (F.col("records") - F.col("n")).alias("untimed"), "p50_seconds", "p95_seconds", "p99_seconds", (F.col("most") / 1_000_000).alias("max_seconds"))
