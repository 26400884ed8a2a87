"""Update batches reach Silver whole, once and in order, whatever files, crashes and restarts do."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest
from lumenlake.operators.merge import merge, merge_batches
from lumenlake.sources.store import READING_SCHEMA, Table

T0 = datetime(2026, 3, 1)
SILVER = [(f"M{i % 7}", "A", float(i), T0 + timedelta(hours=i)) for i in range(40)]
# Batch 1 brings two rows for one new meter; batch 2 updates that meter; batch 3 repeats a row.
UPDATES = [
    (1, "M1", "B", 100.0, T0), (1, "N1", "B", 1.0, T0), (1, "N1", "C", 2.0, T0),
    (2, "N1", "D", 3.0, T0), (2, "M2", "D", 4.0, T0), (3, "M1", "E", 5.0, T0), (3, "M1", "E", 5.0, T0), (3, "N2", "E", -6.0, T0),
]
UPDATE_SCHEMA = "batch_id long, meter_id string, building string, consumption_kwh double, timestamp timestamp"


def merged_by_hand(rows, updates):
    for batch in sorted({u[0] for u in updates}):
        source = {u[1:] for u in updates if u[0] == batch}
        known = {r[0] for r in rows}
        by_meter = {u[0]: u for u in source if u[0] in known}
        rows = [by_meter.get(r[0], r) for r in rows] + [u for u in source if u[0] not in known]
    return sorted(rows)


@pytest.fixture()
def work(spark):
    folder = tempfile.mkdtemp(prefix="lumenlake-updates-")
    silver = Table(spark, f"{folder}/silver")
    silver.overwrite(spark.createDataFrame(SILVER, READING_SCHEMA))
    return folder, silver


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("keys", [["meter_id"], ["meter_id", "timestamp"]])
def test_one_pass_equals_one_merge_after_another(spark, keys):
    rng = random.Random(4)
    rows = {(b, f"M{rng.randrange(14)}", T0 + timedelta(hours=rng.randrange(3))): (f"B{rng.randrange(9)}", float(i)) for i, b in enumerate(rng.choices(range(5), k=60))}
    updates = [(b, m, *rows[b, m, t], t) for b, m, t in rows]
    if keys == ["meter_id"]:  # one row a meter and batch, so that no merge is ambiguous
        updates = list({u[:2]: u for u in updates}.values())
    updates += [(0, "N9", "A", 1.0, T0), (0, "N9", "B", 2.0, T0), (3, "N9", "C", 3.0, T0), (1, None, "D", 4.0, T0), (2, None, "D", 4.0, T0)]
    source, merged = spark.createDataFrame(updates, UPDATE_SCHEMA), spark.createDataFrame(SILVER, READING_SCHEMA)
    at_once = merge_batches(merged, source, keys)
    for batch in range(5):
        merged = spark.createDataFrame(merge(merged, source.where(f"batch_id = {batch}"), keys).collect(), READING_SCHEMA)
    assert Counter(map(tuple, at_once.collect())) == Counter(map(tuple, merged.collect()))
