"""Merge, gate, dedup and Silver rules on small hand-made tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lumenlake.operators import merge as M
from lumenlake.operators import quality as Q
from lumenlake.operators import readings as R
from lumenlake.operators import lineage as L
from lumenlake.sources.store import READING_SCHEMA, SchemaMismatchError, Table

T0 = datetime(2026, 3, 1)


def readings(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_updates_every_row_of_a_meter_and_inserts_new(spark):
    target = readings(spark, [("M1", "A", 1.0, T0), ("M1", "A", 2.0, T0 + timedelta(hours=1)), ("M2", "B", 3.0, T0)])
    old = T0 - timedelta(days=3)
    source = readings(spark, [("M1", "A2", 9.0, old), ("M1", "A2", 9.0, old), ("M5", "E", 7.0, T0)])
    out = sorted_rows(M.merge(target, source))
    assert out == sorted([("M1", "A2", 9.0, old), ("M1", "A2", 9.0, old), ("M2", "B", 3.0, T0), ("M5", "E", 7.0, T0)],
                         key=repr)


def test_merge_with_two_source_rows_for_an_existing_key_fails(spark):
    target = readings(spark, [("M1", "A", 1.0, T0)])
    source = readings(spark, [("M1", "A", 2.0, T0), ("M1", "A", 3.0, T0)])
    with pytest.raises(M.AmbiguousMergeError):
        M.merge(target, source)


def test_merge_with_two_source_rows_for_a_new_key_inserts_both(spark):
    target = readings(spark, [("M1", "A", 1.0, T0)])
    source = readings(spark, [("M9", "A", 2.0, T0), ("M9", "A", 3.0, T0)])
    assert M.merge(target, source).count() == 3


def test_history_preserving_merge_replaces_one_reading(spark):
    target = readings(spark, [("M1", "A", 1.0, T0), ("M1", "A", 2.0, T0 + timedelta(hours=1))])
    source = readings(spark, [("M1", "B", 5.0, T0), ("M1", "B", 6.0, T0 + timedelta(hours=2))])
    out = sorted_rows(M.merge(target, source, ["meter_id", "timestamp"]))
    assert out == sorted([("M1", "B", 5.0, T0), ("M1", "A", 2.0, T0 + timedelta(hours=1)),
                          ("M1", "B", 6.0, T0 + timedelta(hours=2))], key=repr)


def gate(spark, rows):
    return Q.quality_gate(readings(spark, rows)).first()


def test_gate_cases(spark):
    assert gate(spark, []).failed_check == "row_count"
    base = [(f"M{i}", "A", 1.0, T0) for i in range(20)]
    assert gate(spark, base[:19] + [("M19", "A", 1.0, None)]).passed
    two_null = base[:18] + [("M18", "A", 1.0, None), ("M19", "A", 1.0, None)]
    assert gate(spark, two_null).failed_check == "null_ratio"
    one_null_building = base[:19] + [("M19", None, 1.0, T0)]
    assert gate(spark, one_null_building).failed_check == "column_checks"
    assert gate(spark, [("M1", "", 1.0, T0)]).passed
    assert gate(spark, [("", "A", 1.0, T0)]).failed_check == "column_checks"
    nan = gate(spark, [("M1", "A", float("nan"), T0)] + base)
    assert nan.failed_check == "column_checks" and nan.failures == 1


def test_evaluate_gate_raises_with_cases(spark):
    with pytest.raises(Q.QualityGateError, match="column_checks"):
        Q.evaluate_gate(readings(spark, [("", "A", -1.0, T0)]))


def test_duplicate_keys_count_null_as_one_value(spark):
    rows = [(k, "A", 1.0, T0) for k in ["a", "a", "a", "b", None, None]]
    assert Q.check_duplicate_keys(readings(spark, rows)).first().duplicates == 3


def test_failure_cases_text(spark):
    rows = [("M1", "A", -3.25, T0), ("M1", "A", 0.0, T0), ("M1", "A", 1e-5, T0), ("M1", "A", float("nan"), T0)]
    cases = {(r.column, r.check, r.failure_case): r.rows for r in Q.failure_cases(readings(spark, rows)).collect()}
    assert cases == {
        ("consumption_kwh", "greater_than_0", "-3.25"): 1,
        ("consumption_kwh", "greater_than_0", "0.0"): 1,
        ("consumption_kwh", "not_null", None): 1,
    }


def test_silver_keeps_valid_twin(spark):
    cols = "record_id long, received_at timestamp, meter_id string, building string, consumption_kwh double, timestamp timestamp"
    bronze = spark.createDataFrame([
        (1, T0, "M1", "A", -1.0, T0),
        (2, T0 + timedelta(seconds=1), "M1", "A", 4.0, T0),
        (3, T0, "M1", "A", 5.0, T0 + timedelta(hours=1)),
        (3, T0, "M1", "A", 5.0, T0 + timedelta(hours=1)),
    ], cols)
    silver = R.silver_from_bronze(bronze)
    assert sorted_rows(silver) == sorted([("M1", "A", 4.0, T0), ("M1", "A", 5.0, T0 + timedelta(hours=1))], key=repr)
    assert sorted_rows(R.silver_from_bronze(bronze.unionByName(bronze))) == sorted_rows(silver)


def test_gold_nan_and_infinity(spark):
    rows = [("M1", "A", float("nan"), T0), ("M1", "A", 2.0, T0), ("M2", "B", float("inf"), T0), ("M2", "B", 1.0, T0)]
    g = {r.building: r for r in R.gold_rollup(readings(spark, rows)).collect()}
    import math
    assert math.isnan(g["A"].max_consumption) and g["A"].min_consumption == 2.0
    assert g["B"].total_consumption == float("inf") and g["B"].min_consumption == 1.0


def test_latest_reading_ties(spark):
    rows = [("M1", "B", 1.0, T0), ("M1", "A", 1.0, T0), ("M1", "C", float("nan"), T0 - timedelta(hours=1)),
            ("M2", "Z", 1.0, T0), ("M2", "Y", float("nan"), T0)]
    got = {r.meter_id: (r.building, r.consumption_kwh) for r in R.meter_latest_reading(readings(spark, rows)).collect()}
    assert got["M1"] == ("A", 1.0)
    assert got["M2"][0] == "Y"


def test_table_refuses_wrong_schema_and_keeps_contents(spark, tmp_path):
    table = Table(spark, str(tmp_path / "silver"))
    table.overwrite(readings(spark, [("M1", "A", 1.0, T0)]))
    bad = readings(spark, [("M2", "A", 1.0, T0)]).withColumn("extra_col", F.lit(1))
    with pytest.raises(SchemaMismatchError):
        table.append(bad)
    with pytest.raises(SchemaMismatchError):
        table.append(readings(spark, [("M2", "A", 1.0, T0)]).withColumn("consumption_kwh", F.lit("x")))
    assert table.read().count() == 1
    table.overwrite(readings(spark, [("M3", "A", float("nan"), T0 + timedelta(microseconds=1))]))
    row = table.read().first()
    assert row.meter_id == "M3" and row.timestamp.microsecond == 1


def test_run_status_cases(spark):
    ev = "run_id string, namespace string, job string, state string, event_time timestamp, producer string"
    rows = [
        ("r1", "n", "j", "START", T0, "p"), ("r1", "n", "j", "COMPLETE", T0 + timedelta(seconds=5), "p"),
        ("r2", "n", "j", "START", T0, "p"), ("r2", "n", "j", "FAIL", T0 + timedelta(seconds=1), "p"),
        ("r3", "n", "j", "START", T0, "p"), ("r3", "n", "j", "START", T0, "p"),
        ("r4", "n", "j", "RUNNING", T0, "p"), ("r4", "n", "j", "COMPLETE", T0, "p"),
    ]
    st = {r.run_id: r.status for r in L.run_status(spark.createDataFrame(rows, ev)).collect()}
    assert st == {"r1": "completed", "r2": "failed", "r3": "running", "r4": "completed"}
    d = L.stage_durations(spark.createDataFrame(rows, ev)).first()
    assert d.runs == 1 and d.max_seconds == 5.0


def test_first_ambiguous_batch(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("batch_id", T.LongType())] + READING_SCHEMA.fields)
    target = readings(spark, [("M1", "A", 1.0, T0)])
    ups = spark.createDataFrame([
        (1, "M9", "A", 1.0, T0), (1, "M9", "A", 2.0, T0),
        (2, "M1", "A", 3.0, T0), (2, "M1", "A", 3.0, T0),
        (3, "M9", "A", 4.0, T0), (3, "M9", "A", 5.0, T0),
    ], schema)
    assert M.first_ambiguous_batch(target, ups) == 3
    assert M.first_ambiguous_batch(target, ups.where("batch_id < 3")) is None
