"""Unusual readings, forecasts and recovered records, against plain Python over whole tables."""

from __future__ import annotations

import math
import re
import statistics
from collections import defaultdict
from datetime import date, datetime

import pytest

from plain_rules import instant, number, record_errors
from lumenlake.operators import demand
from lumenlake.operators.order_statistics import values_at
from lumenlake.plans import producer
from lumenlake.session import read_table
from lumenlake.sources.store import LETTERS_SCHEMA, READING_SCHEMA, Table


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_meter_that_repeats_one_value(spark):
    at = datetime(2026, 3, 1)
    rows = [("M", "B", 2.0, at)] * 5 + [("M", "B", 2.5, at)] * 2 + [("N", "B", 1.0, at), ("", "B", float("nan"), at)]
    found = demand.unusual_readings(spark.createDataFrame(rows, READING_SCHEMA)).collect()
    assert [(r.consumption_kwh, r.usual_kwh, r.score) for r in found] == [(2.5, 2.0, math.inf)] * 2


def test_places_in_a_group_that_spans_tasks(spark):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, 'small', 'large') as g", "id * 7919 % 5003 as v")
    groups = defaultdict(list)
    for r in rows.collect():
        groups[r.g].append(r.v)
    places = [(g, p) for g, v in groups.items() for p in (1, 2, len(v) // 3, len(v) // 2, len(v), len(v) + 1)]
    found = values_at(rows, "g", "v", spark.createDataFrame(places, "g string, place long")).collect()
    assert sorted(map(tuple, found)) == sorted((g, p, sorted(groups[g])[p - 1]) for g, p in places if p <= len(groups[g]))


def test_forecast_ignores_later_readings(spark, sf001):
    silver, start = read_table(spark, sf001, "silver_readings"), date(2026, 4, 1)
    whole, before = (sorted((r.building, r.day, round(r.forecast_kwh, 6)) for r in demand.demand_forecast(s, start).collect()) for s in (silver, silver.where("timestamp < '2026-04-01'")))
    assert whole == before
    assert demand.demand_forecast(silver.limit(0), start).count() == 0


def test_replay_of_dead_letters(spark, folder):
    records = {r.record_id: r.asDict() for r in read_table(spark, folder, "device_records").collect()}
    buildings = {}
    for key, r in records.items():
        if not record_errors(r):
            buildings[r["meter_id"]] = max(buildings.get(r["meter_id"], (r["received_at"], key, r["building"])), (r["received_at"], key, r["building"]))
    wanted = {}
    for key, r in records.items():
        if record_errors(r):
            kwh, ts = (v and v.strip() for v in (r["consumption_kwh"], r["reading_ts"]))
            kwh = kwh.replace(",", ".") if kwh and re.fullmatch(r"[+-]?[0-9]+,[0-9]+", kwh) else kwh
            building = r["building"] or buildings.get(r["meter_id"], (r["building"],))[-1]
            errors = record_errors(r | {"consumption_kwh": kwh, "reading_ts": ts, "building": building})
            reading = (None,) * 3 if errors else (building, number(kwh), instant(ts).replace(tzinfo=None))
            wanted[key] = (not errors, r["meter_id"], *reading, errors)
    store = producer.new_run_dir(spark, "test_recovery")
    for _ in range(2):  # the second replay publishes nothing again
        report = producer.replay_dead_letters(spark, folder, store).collect()
        assert {r.record_id: tuple(r)[1:] for r in report} == wanted and len(report) == len(wanted)
        published = [r.record_id for r in spark.read.parquet(f"{store}/topic").collect()]
        assert sorted(published) == sorted(k for k, v in wanted.items() if v[0]) and published
        rest = Table(spark, f"{store}/unrecovered", LETTERS_SCHEMA).read().collect()
        assert {r.record_id: r.error for r in rest} == {k: ", ".join(v[-1]) for k, v in wanted.items() if not v[0]}
