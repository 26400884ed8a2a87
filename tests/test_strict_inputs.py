"""Inputs that a first look at the tables does not show: ties, bad bytes, outcomes without rows."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lumenlake.functions.parsing import number_from_text, timestamp_from_text
from lumenlake.operators import quality as Q
from lumenlake.operators import vectors as V
from lumenlake.plans import consumer, producer, retrieval
from lumenlake.sources.topic import decode_messages


def test_equal_vectors_go_by_id(spark):
    unit = [1.0] + [0.0] * 383
    vectors = spark.createDataFrame([(i, unit) for i in range(199, -1, -1)], "vec_id long, embedding array<float>")
    questions = spark.createDataFrame([(1, unit)], "query_id long, embedding array<float>")
    for search in (V.exact_topk, V.approx_topk):
        assert [r.vec_id for r in search(questions, vectors, 5).orderBy("rank").collect()] == [0, 1, 2, 3, 4]


def test_one_json_object_a_message(spark):
    # Made-up message values, valid and damaged.
    good = [b'{"meter_id": "M", "consumption_kwh": NaN}', b' {"a": 1, "a": 2}\n', b"{}", b'{"a": [{}, "x,{}]"]}']
    bad = [b"", b"{} {}", b"{}{}", b"{}, {}", b"{},{}] }", b"{} junk}", b'{"a": "\xff"}', b"[{}]", b'{"a": 1', b'{}]', b"null"]
    topic = spark.createDataFrame([(0, i, None, b"k", v) for i, v in enumerate(good + bad)], "partition int, offset long, msg_time timestamp, key binary, value binary")
    got = {r.offset: r.decodable for r in decode_messages(topic).collect()}
    assert [got[i] for i in range(len(got))] == [True] * len(good) + [False] * len(bad)


def test_final_line_breaks_are_not_ignored(spark):
    rows = spark.createDataFrame([("12.5",), ("12.5\n",), ("nan\n",), ("inf\n",)], "t string").select(number_from_text(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12.5, None, None, None]
    rows = spark.createDataFrame([("2026-03-01T00:00:00Z",), ("2026-03-01T00:00:00Z\n",), ("2026-03-01T00:00:00\n",), ("1700000000\n",)], "t string").select(timestamp_from_text(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False, False]


@pytest.mark.parametrize("keep", ["false", "accepted", "not accepted"])
def test_outcomes_without_rows(spark, odd, keep):
    folder = tempfile.mkdtemp(prefix="lumenlake-outcomes-")
    records = spark.read.parquet(f"{odd}/device_records.parquet")
    ids = producer.validate_records(spark, odd).where(keep).select("record_id").distinct()
    records.join(ids, "record_id", "left_semi").select(records.columns).write.parquet(f"{folder}/device_records.parquet")
    kept = spark.read.parquet(f"{folder}/device_records.parquet").count()
    assert producer.route_records(spark, folder).count() == kept
    counts = {r.outcome: r.records for r in producer.produce_readings(spark, folder).collect()}
    assert counts == {"accepted": kept if keep == "accepted" else 0, "rejected": kept if keep == "not accepted" else 0}
    topic = spark.read.parquet(f"{odd}/meter_topic.parquet")
    offsets = consumer.consume_readings(spark, odd).select("partition", "offset")
    part = topic.limit(0) if keep == "false" else topic.join(offsets, ["partition", "offset"], "left_semi" if keep == "accepted" else "left_anti")
    part.select(topic.columns).write.parquet(f"{folder}/meter_topic.parquet")
    assert consumer.consume_readings(spark, folder).count() == (part.count() if keep == "accepted" else 0)


def test_plain_decimal_text(spark):
    values = [-1e-20, -1.5e20, -1.2345678901234567e-5, 1e7, 12345678.9, -0.001, -3.25, 0.0, -123456789012345680.0, 5e-324, -1.7976931348623157e308]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", Q.plain_decimal(F.col("x")).alias("t")).collect()
    for r in rows:
        assert float(r.t) == r.x and "E" not in r.t
        assert r.t == (lambda t: t if "." in t else t + ".0")(format(Decimal(repr(r.x)), "f")) or r.x == 5e-324


def test_gate_reports_wrong_columns(spark):
    table = spark.createDataFrame([("M", "A", "1.0"), ("", "A", "x")], "meter_id string, place string, consumption_kwh string")
    report = {r.check: r for r in Q.gate_report(table).collect()}
    assert set(report) == {"row_count", "null_ratio", "column_checks", "duplicate_keys"}
    assert report["column_checks"].value == 3 and not report["column_checks"].passed and report["row_count"].passed
    assert {(r.column, r.check, r.failure_case) for r in Q.failure_cases(table).collect()} == {("building", "type", None), ("consumption_kwh", "type", "string"), ("meter_id", "min_length_1", "")}


def test_gate_keeps_all_cases(spark):
    table = spark.createDataFrame([("M", "A", -float(i)) for i in range(30)], "meter_id string, building string, consumption_kwh double")
    path = tempfile.mkdtemp(prefix="lumenlake-gate-") + "/cases"
    with pytest.raises(Q.QualityGateError, match="30 cases in"):
        Q.evaluate_gate(table, cases_path=path)
    assert spark.read.parquet(path).count() == 30


def test_vectors_are_added_once(spark, sf001):
    store = tempfile.mkdtemp(prefix="lumenlake-store-") + "/vectors"
    assert retrieval.vector_table(spark, sf001, store).count() > 0
    assert retrieval.vector_table(spark, sf001, store).count() == 0


def test_field_drift_counts_whole_objects_only(spark):
    from lumenlake.operators.readings import extra_field_counts

    extras = ['{"a": 1, "b": {"c": 2}}', '{"a": 1} x', '{"a": 1}{"d": 2}', '[{"a": 1}]', '"a"', "", None, '{"a": null}']
    rows = extra_field_counts(spark.createDataFrame([(e,) for e in extras], "extra string")).collect()
    assert {r.field: r.records for r in rows} == {"a": 2, "b": 1}
