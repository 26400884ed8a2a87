"""Topic audits and approximate aggregates against exact computations."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd

from lumenlake.operators import messages as MSG
from lumenlake.session import read_table
from lumenlake.sources.topic import TOPIC_SCHEMA, decode_messages
import plain_rules as ref


def _accepted_pandas(folder):
    pdf = pd.read_parquet(os.path.join(folder, "meter_topic.parquet"))
    rows = []
    for rec in pdf.to_dict("records"):
        ok, f = ref.decode(rec["value"])
        if ok and not ref.errors(**f):
            rows.append((f["building"], f["meter_id"], f["kwh"]))
    return pd.DataFrame(rows, columns=["building", "meter_id", "kwh"])


def test_approx_distinct_within_ten_percent(spark, sf001):
    acc = _accepted_pandas(sf001)
    exact = acc.groupby("building").meter_id.nunique()
    n = acc.groupby("building").size()
    got = MSG.approx_distinct_meters(MSG.consume_readings(read_table(spark, sf001, "meter_topic"))).toPandas()
    for r in got.itertuples():
        assert abs(r.approx_meters - exact[r.building]) <= 0.1 * exact[r.building]
        assert r.readings == n[r.building]


def test_approx_quantiles_rank_error(spark, sf001):
    acc = _accepted_pandas(sf001)
    got = MSG.approx_consumption_quantiles(MSG.consume_readings(read_table(spark, sf001, "meter_topic"))).toPandas()
    for r in got.itertuples():
        vals = np.sort(acc[acc.building == r.building].kwh.to_numpy())
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = np.where(vals == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * len(vals))) <= 0.01 * len(vals) + 1


def test_retry_duplicates_match_pandas(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "meter_topic.parquet"))
    pdf["k"] = pdf.key.map(lambda b: b if b is not None else b"\x00null")
    pdf = pdf.sort_values(["msg_time", "partition", "offset"])
    first = pdf.groupby(["k", "value"], sort=False).head(1).set_index(["k", "value"])
    want = set()
    for r in pdf.itertuples():
        f = first.loc[(r.k, r.value)]
        if (f.partition, f.offset) != (r.partition, r.offset):
            want.add((r.partition, r.offset, f.partition, f.offset))
    got = {tuple(x) for x in MSG.producer_retry_duplicates(read_table(spark, sf001, "meter_topic")).collect()}
    assert got == want


def test_text_of_a_field_is_taken_out_of_its_message_once(spark):
    plan = decode_messages(spark.createDataFrame([], TOPIC_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    for field in ("consumption_kwh", "timestamp"):
        assert len(re.findall(rf"variant_get\([^,]*{field}[^,]*, \$, StringType", plan)) == 1


def test_only_one_object_and_nothing_behind_it_is_decodable(spark):
    # Made up for the test: braces within texts, within objects and behind the first object.
    values = {'{"a":1}': True, ' {"a":"}"}\n': True, '{"a":{"b":1}}': True, '{"a":1}{"a":2}': False, '{"a":1}}': False, '{"a":"}': False, '{"a":1} x}': False}
    topic = spark.createDataFrame([(0, n, None, bytearray(v.encode()), None) for n, v in enumerate(values)], TOPIC_SCHEMA)
    assert {row.data: row.decodable for row in decode_messages(topic).collect()} == values
