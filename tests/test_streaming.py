"""Streaming jobs equal their batch counterparts, and restarts add nothing."""

from __future__ import annotations

import json
import math
import random
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lumenlake import streaming
from lumenlake.operators import messages as MSG
from lumenlake.plans import runs
from lumenlake.session import read_table
from lumenlake.sources.store import GOLD_SCHEMA, Table
from lumenlake.sources.topic import TOPIC_SCHEMA


def _rows(df, cols=None):
    cols = cols or df.columns

    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def test_ingest_restart_adds_no_rows(spark, sf001):
    run = tempfile.mkdtemp(prefix="lumenlake-ingest-")
    topic = streaming.table_path(sf001, "meter_topic")
    streaming.ingest_topic(spark, topic, f"{run}/bronze", f"{run}/checkpoint")
    first = spark.read.parquet(f"{run}/bronze/_batches").count()
    streaming.ingest_topic(spark, topic, f"{run}/bronze", f"{run}/checkpoint")
    assert spark.read.parquet(f"{run}/bronze/_batches").count() == first
    assert first == read_table(spark, sf001, "meter_topic").count()


def test_small_files_share_a_micro_batch(spark, sf001):
    run, topic = tempfile.mkdtemp(prefix="lumenlake-files-"), read_table(spark, sf001, "meter_topic")
    topic.repartition(6).write.parquet(f"{run}/topic")
    streaming.ingest_topic(spark, f"{run}/topic", f"{run}/bronze", f"{run}/checkpoint")
    stored = spark.read.parquet(f"{run}/bronze/_batches")
    assert stored.select("epoch").distinct().count() == 1 and stored.count() == topic.count()


def test_stream_ingest_equals_consumer(spark, sf001):
    got = streaming.stream_ingest(spark, sf001)
    want = MSG.consume_readings(read_table(spark, sf001, "meter_topic"))
    assert _rows(got) == _rows(want, got.columns)


def test_stream_run_status_equals_batch(spark, sf001):
    got = streaming.stream_run_status(spark, sf001)
    assert _rows(got) == _rows(runs.run_status(spark, sf001), got.columns)


def test_stream_dead_letter_counts_equal_batch(spark, sf001):
    got = streaming.stream_dead_letter_counts(spark, sf001)
    want = MSG.dead_letter_label_counts(read_table(spark, sf001, "meter_topic"))
    assert _rows(got) == _rows(want, got.columns)


def test_totals_over_several_files(spark):
    # Made-up messages: late ones, repeats, and copies that name another building.
    rng, folder = random.Random(3), tempfile.mkdtemp(prefix="lumenlake-totals-")
    start, gold = datetime(2026, 3, 1), Table(spark, f"{folder}/gold", GOLD_SCHEMA)
    messages = []
    for run in range(2):
        for _ in range(3):
            rows = []
            for _ in range(40):
                day, meter, building, kwh = rng.randrange(4), f"M{rng.randrange(5)}", f"B{rng.randrange(3)}", float(rng.randrange(1, 50))
                value = json.dumps({"meter_id": meter, "building": building, "consumption_kwh": kwh, "timestamp": f"2026-03-0{day + 1}T0{rng.randrange(3)}:00:00"})
                rows.append((0, len(messages) + len(rows), meter.encode(), value.encode(), start + timedelta(minutes=rng.randrange(9999))))
            spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
            messages += rows
        streaming.keep_totals(spark, f"{folder}/topic", gold, f"{folder}/work")
        first = {}
        for _, offset, _, value, time in messages:
            reading = json.loads(value)
            key = reading["meter_id"], reading["timestamp"]
            first[key] = min(first.get(key, (time, offset, reading)), (time, offset, reading), key=lambda m: m[:2])
        by_building = {}
        for *_, reading in first.values():
            by_building.setdefault(reading["building"], []).append(reading["consumption_kwh"])
        want = sorted((b, len(v), sum(v) / len(v), sum(v), max(v), min(v)) for b, v in by_building.items())
        assert sorted(map(tuple, gold.read().collect())) == want
