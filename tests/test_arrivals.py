"""Daily totals, silent meters and lateness, against plain Python over whole tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from plain_rules import instant
from lumenlake.plans import producer
from lumenlake.session import read_table


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_lateness(spark, folder):
    records, late = {}, defaultdict(list)
    for r in read_table(spark, folder, "device_records").collect():
        records[r.record_id] = r
    for r in records.values():
        at = instant(r.reading_ts) if r.reading_ts is not None else None
        late[r.gateway].append(None if at is None else (r.received_at - at.replace(tzinfo=None)).total_seconds())
    rows = producer.late_arrival_profile(spark, folder).collect()
    assert len(rows) == len(late)
    for r in rows:
        timed = sorted(x for x in late[r.gateway] if x is not None)
        wanted = [timed[math.ceil(len(timed) * p / 100) - 1] for p in (50, 95, 99, 100)] if timed else [None] * 4
        assert (r.records, r.untimed) == (len(late[r.gateway]), len(late[r.gateway]) - len(timed))
        assert [r.p50_seconds, r.p95_seconds, r.p99_seconds, r.max_seconds] == wanted
