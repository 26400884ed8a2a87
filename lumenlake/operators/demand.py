"""What meters and buildings usually consume: unusual readings and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.operators.arrivals import daily_totals
from lumenlake.operators.order_statistics import medians
from lumenlake.session import stored

WEEKS = 4
FORECAST_DAYS = 7


def finite(x: Column) -> Column:
    """True for numbers that are neither NaN nor infinite."""
    return ~F.isnan(x) & (F.abs(x) < float("inf"))


def unusual_readings(silver: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Readings farther from their meter's median than ``threshold`` times the usual distance.

    The usual distance is the median one, which a few wild values hardly move.
    A meter that mostly repeats one value has none, so any other value scores
    infinity.  Readings without a finite value are left to the quality gate.
    """
    kwh = F.col("consumption_kwh")
    readings = silver.where(finite(kwh))
    usual = stored(medians(readings, "meter_id", "consumption_kwh").withColumnRenamed("median", "usual_kwh"), "usual_readings")
    distance = F.abs(kwh - F.col("usual_kwh"))
    spreads = medians(readings.join(usual, "meter_id").select("meter_id", distance.alias("distance")), "meter_id", "distance")
    levels = stored(usual.join(spreads.withColumnRenamed("median", "spread"), "meter_id"), "usual_spreads")
    score = F.when(F.col("spread") > 0, distance / F.col("spread")).when(distance > 0, float("inf")).otherwise(0.0)
    scored = readings.join(levels, "meter_id").withColumn("score", score)
    return scored.where(F.round("score", 6) > threshold).select("meter_id", "building", "timestamp", "consumption_kwh", "usual_kwh", "score")


def _median(values: Column) -> Column:
    """Median of an array of an even number of values."""
    ordered = F.array_sort(values)
    middle = F.floor(F.size(values) / 2).cast("int")
    return (F.get(ordered, middle - 1) + F.get(ordered, middle)) / 2


def demand_forecast(silver: DataFrame, first_day: date, days: int = FORECAST_DAYS) -> DataFrame:
    """(building, day, forecast_kwh, actual_kwh) for each building known before ``first_day``.

    The forecast is the building's median daily demand of the last four weeks,
    times how the weekday compares with others over all buildings.  Medians keep
    single faulty readings out of it.  Days without readings count as zero.
    """
    used = silver.where(finite(F.col("consumption_kwh")) & (F.col("consumption_kwh") > 0))
    totals = stored(daily_totals(used).select("building", F.date_diff("day", F.lit(first_day)).alias("day"), F.col("total_consumption").alias("kwh")), "daily_demand")
    recent = F.map_from_entries(F.collect_list(F.when(F.col("day") >= -7 * WEEKS, F.struct("day", "kwh"))))
    known = totals.where("day < 0").groupBy("building").agg(recent.alias("recent"))

    def demand(day: Column) -> Column:
        return F.coalesce(F.try_element_at("recent", day), F.lit(0.0))

    by_weekday = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda w: _median(F.transform(F.sequence(F.lit(1), F.lit(WEEKS)), lambda week: demand(w - 7 * week))))
    level = _median(F.transform(F.sequence(F.lit(-7 * WEEKS), F.lit(-1)), demand))
    levels = stored(known.select("building", level.alias("level"), by_weekday.alias("weekdays")), "demand_levels")
    weekdays = levels.select(F.posexplode("weekdays").alias("weekday", "kwh")).groupBy("weekday").agg(F.sum("kwh").alias("kwh"))
    share = F.coalesce(F.try_divide(F.col("kwh"), weekdays.agg(F.avg("kwh")).scalar()), F.lit(1.0))
    weekdays = F.broadcast(weekdays.select("weekday", share.alias("share")))  # seven rows
    ahead = levels.select("building", "level", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day")).withColumn("weekday", F.col("day") % 7)
    return ahead.join(weekdays, "weekday").join(totals, ["building", "day"], "left").select(
        "building", F.date_add(F.lit(first_day), F.col("day")).alias("day"), (F.col("level") * F.col("share")).alias("forecast_kwh"),
        F.coalesce("kwh", F.lit(0.0)).alias("actual_kwh"))
