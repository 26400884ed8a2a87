"""Tables that outlive a run: daily loads, and the topic from producer to Gold."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lumenlake.operators import quality, readings
from lumenlake.plans import consumer, daily, producer
from lumenlake.session import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_days_at_once_or_one_by_one(spark, tables):
    records = read_table(spark, tables, "device_records").where("received_at < '2026-03-09'")
    at_once = daily.DailyStore(spark, tempfile.mkdtemp(prefix="lumenlake-daily-"))
    by_day = daily.DailyStore(spark, tempfile.mkdtemp(prefix="lumenlake-daily-"), "orc", {"compression": "zlib"})
    loaded = _rows(daily.load_new_days(at_once, records))
    one_by_one = []
    for last in ("2026-03-03", "2026-03-04", "2026-03-09"):
        one_by_one += _rows(daily.load_new_days(by_day, records.where(F.col("received_at") < last)))
    assert loaded == one_by_one and len(loaded) >= 7
    assert _rows(at_once.silver()) == _rows(by_day.silver())
    for one, other in zip(_rows(at_once.gold.read()), _rows(by_day.gold.read()), strict=True):
        assert one[:2] == other[:2] and one[2:] == pytest.approx(other[2:])
    assert sum(r[1] for r in loaded) == records.count()
    before = _rows(at_once.silver())
    assert _rows(daily.load_new_days(at_once, records)) == [] and _rows(at_once.silver()) == before


def test_gate_and_gold_come_from_daily_summaries(spark, tables):
    store = daily.DailyStore(spark, tempfile.mkdtemp(prefix="lumenlake-daily-"))
    records = read_table(spark, tables, "device_records")
    for last in ("2026-03-03", "2026-03-06"):
        daily.load_new_days(store, records.where(F.col("received_at") < last))
    silver, summary = store.silver().select(*readings.READING_COLUMNS), store.summary()
    assert quality.merged_measures(summary).first() == quality.measures(silver).first()
    gold = _rows(store.gold.read())
    for one, other in zip(gold, _rows(readings.gold_rollup(silver)), strict=True):
        assert one[:2] == other[:2] and one[2:] == pytest.approx(other[2:])

    # Another value in a summarized day changes nothing: later loads do not measure it again.
    first = spark.read.parquet(f"{store.folder}/silver").where(F.col("load_date") == store.loads().agg(F.min("load_date")).first()[0])
    changed = first.withColumn("consumption_kwh", F.lit(-1.0)).toPandas()
    store.replace_days("silver", spark.createDataFrame(changed, first.schema))
    daily.load_new_days(store, records.where(F.col("received_at") < "2026-03-07"))
    assert min(r[5] for r in _rows(store.gold.read())) > 0 and store.loads().count() > 5


def test_merged_measures_equal_those_of_the_whole(spark):
    rows = [("m1", "A", 1.0), ("m1", "A", None), ("m1", "B", float("nan")), (None, "A", -2.0), (None, None, 0.0), ("", "B", 3.0), ("m2", None, None)]
    table = spark.createDataFrame(rows, "meter_id string, building string, consumption_kwh double")
    for df in (table, table.where("false"), table.withColumn("consumption_kwh", F.col("consumption_kwh").cast("string"))):
        parts = quality.conforming(df).groupBy("meter_id", "building").agg(*quality.counted_measures(df))
        assert quality.merged_measures(parts).first() == quality.measures(df).first()
        assert quality.quality_gate(df, measured=quality.merged_measures(parts)).first() == quality.quality_gate(df).first()
    parts = readings.gold_of_parts(table.groupBy("meter_id", "building").agg(*readings.gold_parts()))
    assert str(_rows(parts)) == str(_rows(readings.gold_rollup(table)))


def test_all_days_give_the_silver_of_one_build(spark, tables):
    folder = tempfile.mkdtemp(prefix="lumenlake-daily-")
    last = max(_rows(daily.daily_load(spark, tables, folder)))
    silver = _rows(daily.DailyStore(spark, folder).silver().drop("load_date"))
    assert silver == _rows(producer.silver_build(spark, tables)) and last[4] == len(silver)


def test_published_readings_are_consumed_behind_older_ones(spark, tables):
    old = consumer.consume_readings(spark, tables).join(read_table(spark, tables, "meter_topic").select("partition", "offset", "msg_time"), ["partition", "offset"]).toPandas()
    new = producer.R.bronze_records(read_table(spark, tables, "device_records")).toPandas()
    rows = pd.concat([old.sort_values(["msg_time", "partition", "offset"]), new.sort_values(["received_at", "record_id"])])
    silver = rows.drop_duplicates(["meter_id", "timestamp"])
    want = silver.groupby("building").consumption_kwh.agg(["size", "sum", "max", "min"])
    topic = tempfile.mkdtemp(prefix="lumenlake-topic-") + "/log"
    for _ in range(2):  # publishing again repeats readings, which Silver ignores
        got = daily.publish_and_consume(spark, tables, topic).toPandas().set_index("building")
        assert set(got.index) == set(want.index)
        want = want.loc[got.index]
        assert list(got.total_readings) == list(want["size"])
        assert list(got.total_consumption) == pytest.approx(list(want["sum"]))
        assert list(got.max_consumption) == list(want["max"]) and list(got.min_consumption) == list(want["min"])
    log = spark.read.parquet(topic)
    assert log.count() == 2 * len(new) == log.select("offset").distinct().count()
