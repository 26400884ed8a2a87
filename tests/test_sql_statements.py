"""Queries compared with the SQL statements kept beside their code, run in DuckDB."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest

from lumenlake.plans import consumer, runs

SQL = Path(__file__).resolve().parent.parent / "lumenlake" / "plans" / "sql"
TABLES = ["silver_readings", "reading_updates", "run_events", "meter_topic"]

CASES = [
    (runs.run_status, "run_states.sql"),
    (runs.stage_durations, "completed_run_durations.sql"),
    (consumer.replay_limit, "first_messages.sql"),
    (consumer.resume_consumer, "messages_after_commit.sql"),
]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bytes):
        v = v.decode()
    if hasattr(v, "isoformat"):
        return (3, v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat())
    return (4, v)


def _rows(records):
    return sorted(tuple(_norm(v) for v in r) for r in records)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, which, request, fn, sql):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    want = con.execute((SQL / sql).read_text()).fetchall()
    df = fn(spark, folder)
    got = [tuple(r) for r in df.toPandas().astype(object).itertuples(index=False)]
    got = [tuple(None if (isinstance(v, float) and math.isnan(v) and False) else v for v in r) for r in got]
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)
