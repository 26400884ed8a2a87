"""Live views, over tables cut into several files, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lumenlake.operators.messages import accepted_with_arrival
from lumenlake.session import new_run_dir, read_table
from lumenlake.streaming import monitoring

DAY = timedelta(days=1)


def _demand(rows):
    """Hourly demand of in-time readings, the first of each meter and time."""
    first, hours = {}, defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.msg_time, r.partition, r.offset)):
        if r.msg_time - r.timestamp <= DAY:
            first.setdefault((r.meter_id, r.timestamp), r)
    for r in first.values():
        hours[r.building, r.timestamp.replace(minute=0, second=0, microsecond=0)].append(r.consumption_kwh)
    return {k: (len(v), round(math.fsum(v), 6), max(v)) for k, v in hours.items()}


def _rows(df):
    rows = df.collect()
    found = {(r.building, r.hour): (r.readings, round(r.total_consumption, 6), r.max_consumption) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_hourly_demand(spark, request, tables):
    folder = request.getfixturevalue(tables)
    wanted = _demand(accepted_with_arrival(read_table(spark, folder, "meter_topic")).collect())
    assert _rows(monitoring.stream_hourly_demand(spark, folder)) == wanted


def test_hours_become_final_once(spark, sf001):
    work, topic = new_run_dir(spark, "test_hours"), read_table(spark, sf001, "meter_topic")
    cuts = ["2026-03-01", "2026-03-20", "2026-04-10", "2027-01-01"]
    for since, until in zip(cuts, cuts[1:]):
        topic.where(F.col("msg_time").between(since, until) & (F.col("msg_time") < until)).coalesce(1).write.mode("append").parquet(f"{work}/topic")
        monitoring.keep_hours(spark, f"{work}/topic", work)
    rows = accepted_with_arrival(topic).collect()
    wanted, final = _demand(rows), _rows(spark.read.parquet(f"{work}/final"))
    read = min(r.at for r in topic.groupBy("partition").agg(F.max("msg_time").alias("at")).collect())
    assert final == {k: v for k, v in wanted.items() if k[1] + DAY + timedelta(hours=1) <= read} and final
    assert spark.read.parquet(f"{work}/final").select("epoch").distinct().count() > 1
    assert monitoring.late_messages(spark, work).count() == sum(r.msg_time - r.timestamp > DAY for r in rows) > 0


def _outcomes(events, limit):
    runs, latest = defaultdict(list), max(e.event_time for e in events)
    for e in events:
        runs[e.namespace, e.job, e.run_id].append((e.event_time, e.state))
    found = {}
    for key, own in runs.items():
        starts = [t for t, s in own if s == "START"]
        if not starts:
            continue
        start, deadline = min(starts), min(starts) + limit
        ends = sorted((t, s == "COMPLETE") for t, s in own if s in ("COMPLETE", "FAIL", "ABORT") and start <= t <= deadline)
        if ends:
            found[key] = "completed" if ends[0][1] else "failed", start, ends[0][0], (ends[0][0] - start).total_seconds()
        elif deadline < latest:
            found[key] = "overdue", start, None, None
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_overdue_runs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    wanted = _outcomes(read_table(spark, folder, "run_events").collect(), timedelta(minutes=5))
    rows = monitoring.stream_overdue_runs(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == wanted and len(rows) == len(wanted)


def test_runs_reported_as_events_arrive(spark, sf001):
    work, events = new_run_dir(spark, "test_runs"), read_table(spark, sf001, "run_events")
    part, reports = F.pmod(F.xxhash64("run_id", "state", "event_time"), F.lit(3)), []
    for n in range(3):
        events.where(part == n).coalesce(1).write.mode("append").parquet(f"{work}/events")
        for _ in range(2):  # running again without new events reports nothing
            monitoring.watch_runs(spark, f"{work}/events", work)
            reports.append(spark.read.parquet(f"{work}/reports").count())
        wanted = _outcomes(events.where(part <= n).collect(), timedelta(minutes=5))
        assert {tuple(r)[:3]: tuple(r)[3:] for r in monitoring.latest_reports(spark, work).collect()} == wanted
    assert reports[0] == reports[1] < reports[2] == reports[3] < reports[4] == reports[5]
