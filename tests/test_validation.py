"""Validation and decoding checked record by record against plain Python."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lumenlake.operators import messages as MSG
from lumenlake.operators import readings as R
import plain_rules as ref


def _records(spark, folder):
    from lumenlake.session import read_table
    return read_table(spark, folder, "device_records")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_record_errors_match_python(spark, which, request):
    folder = request.getfixturevalue(which)
    recs = _records(spark, folder)
    got = {r.record_id: list(r.errors) for r in R.validate_records(recs).collect()}
    pdf = pd.read_parquet(os.path.join(folder, "device_records.parquet"))
    pdf = pdf.astype(object).where(pdf.notna(), None)
    bad = []
    for rec in pdf.to_dict("records"):
        want = ref.record_errors(rec)
        if got[rec["record_id"]] != want:
            bad.append((rec, got[rec["record_id"]], want))
    assert not bad, bad[:5]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_message_errors_match_python(spark, which, request):
    folder = request.getfixturevalue(which)
    from lumenlake.session import read_table
    topic = read_table(spark, folder, "meter_topic")
    v = MSG.with_message_errors(topic).select("partition", "offset", "errors", "kwh", "ts", "meter_id")
    got = {(r.partition, r.offset): r for r in v.collect()}
    pdf = pd.read_parquet(os.path.join(folder, "meter_topic.parquet"))
    bad = []
    for rec in pdf.to_dict("records"):
        want = ref.message_errors(rec["value"])
        row = got[(rec["partition"], rec["offset"])]
        if list(row.errors) != want:
            bad.append((rec["value"][:200], list(row.errors), want))
            continue
        ok, fields = ref.decode(rec["value"])
        if ok and not want:
            assert row.meter_id == fields["meter_id"]
            assert row.kwh == fields["kwh"]
            assert row.ts.replace(tzinfo=None) == fields["ts"].replace(tzinfo=None)
    assert not bad, bad[:5]


def test_bronze_instants_match_python(spark, sf001):
    recs = _records(spark, sf001)
    got = {r.record_id: r for r in R.bronze_records(recs).collect()}
    pdf = pd.read_parquet(os.path.join(sf001, "device_records.parquet"))
    pdf = pdf.astype(object).where(pdf.notna(), None)
    for rec in pdf.to_dict("records"):
        if ref.record_errors(rec):
            assert rec["record_id"] not in got
            continue
        row = got[rec["record_id"]]
        assert row.timestamp.replace(tzinfo=None) == ref.instant(rec["reading_ts"]).replace(tzinfo=None)
        want = ref.number(rec["consumption_kwh"])
        assert row.consumption_kwh == want


def test_hand_made_records(spark):
    # Made-up records covering the edge cases of the reading contract.
    rows = [
        (1, " ", "B", "18.5", "2026-03-01T00:00:00Z"),
        (2, "M1", "B", "Infinity", "2026-03-01 00:00:00.123456+02:00"),
        (3, "M1", "B", "0", "1772323200.5"),
        (4, "M1", "B", "NaN", "2026-02-30T10:00:00"),
        (5, "M1", "B", "1d", "31/03/2026 10:15"),
        (6, "", "B", "-8", None),
        (7, None, None, None, ""),
        (8, "M1", "", " 12.5 ", "2026-03-01T00:00:00.1234567"),
        (9, "M1", "B", "1e3", "1772323200"),
    ]
    df = spark.createDataFrame(
        [(i, "gw", None, m, b, c, t, None) for i, m, b, c, t in rows],
        "record_id long, gateway string, received_at timestamp, meter_id string, building string, "
        "consumption_kwh string, reading_ts string, extra string")
    got = {r.record_id: list(r.errors) for r in R.validate_records(df).collect()}
    assert got[1] == [] and got[2] == [] and got[9] == []
    assert got[3] == ["consumption_kwh:not_positive"]
    assert got[4] == ["consumption_kwh:not_positive", "timestamp:invalid"]
    assert got[5] == ["consumption_kwh:not_number", "timestamp:invalid"]
    assert got[6] == ["meter_id:empty", "consumption_kwh:not_positive", "timestamp:missing"]
    assert got[7] == ["meter_id:missing", "building:missing", "consumption_kwh:missing", "timestamp:invalid"]
    assert got[8] == ["building:empty", "consumption_kwh:not_number", "timestamp:invalid"]
    letters = {r.record_id: r.error for r in R.dead_letters(df).collect()}
    assert letters[6] == "meter_id:empty, consumption_kwh:not_positive, timestamp:missing"


def test_routes_partition_the_input(spark, sf001):
    recs = _records(spark, sf001)
    routed = R.route_records(recs)
    counts = {r.route: r["count"] for r in routed.groupBy("route").count().collect()}
    assert sum(counts.values()) == recs.count()
    assert routed.where((F.col("route") == "rejected") & F.col("consumption_kwh").isNotNull()).count() == 0


def test_message_value_round_trip_keeps_microseconds(spark):
    import json
    from datetime import datetime, timezone
    df = spark.createDataFrame(
        [("M1", "B", float("inf"), datetime(2026, 3, 1, 0, 0, 0, 1, tzinfo=timezone.utc)),
         ("M1", "B\"q", 1.5, datetime(2026, 3, 1, 0, 0, 0, 2, tzinfo=timezone.utc))],
        "meter_id string, building string, consumption_kwh double, timestamp timestamp")
    vals = [r.v for r in df.select(R.message_value(F.col("meter_id"), F.col("building"),
                                                   F.col("consumption_kwh"), F.col("timestamp")).alias("v")).collect()]
    parsed = [json.loads(v) for v in vals]
    assert parsed[0]["consumption_kwh"] == float("inf")
    assert parsed[0]["timestamp"] == "2026-03-01T00:00:00.000001"
    assert parsed[1]["timestamp"] == "2026-03-01T00:00:00.000002"
    assert parsed[1]["building"] == "B\"q"


def test_building_consumption_matches_python(spark, sf001):
    import math
    from lumenlake.plans import producer
    pdf = pd.read_parquet(os.path.join(sf001, "device_records.parquet"))
    pdf = pdf.astype(object).where(pdf.notna(), None)
    best = {}
    for rec in pdf.to_dict("records"):
        if ref.record_errors(rec):
            continue
        kwh = ref.number(rec["consumption_kwh"])
        if not (kwh > 0):
            continue
        key = (rec["meter_id"], ref.instant(rec["reading_ts"]))
        order = (rec["received_at"], rec["record_id"])
        if key not in best or order < best[key][0]:
            best[key] = (order, rec["building"], kwh)
    per = {}
    for (_, b, kwh) in best.values():
        per.setdefault(b, []).append(kwh)
    got = {r.building: r for r in producer.building_consumption(spark, sf001).collect()}
    assert set(got) == set(per)
    for b, vals in per.items():
        r = got[b]
        assert r.total_readings == len(vals)
        assert math.isclose(r.total_consumption, sum(vals), rel_tol=1e-9)
        assert r.max_consumption == max(vals) and r.min_consumption == min(vals)
