"""Text measures against plain counting, and verdicts that follow hosts."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from lumenlake.llm.host_rules import document_verdicts, host_rates, judge_by_host, measures


def _by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_by_hand(spark, odd):
    texts = ["", " \n ", "a", "a b c a b c", "a a a a", "x\x1cy z\x85q \xa0", "é#*\n\nüb |\n  \nüb |", " lead  and\ttrail \r\n", "w " * 60_000]
    assert [m[:5] for m in measures(texts)] == [_by_hand(t) for t in texts]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in document_verdicts(spark, odd).collect():
        values = _by_hand(docs[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == values
        assert r.base_failed == (values[0] < 50 or 100 * values[4] > 50 * values[0])
        assert not (r.base_failed and r.kept)


def test_bad_hosts_go_and_small_ones_get_the_benefit_of_the_doubt(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(f"fine{h}", good if i % 10 else "short") for h in range(10) for i in range(40)]
    rows += [("poor", "short" if i % 10 else good) for i in range(200)]
    rows += [("tiny", "short"), ("tiny", good), (None, good), (None, None)]
    docs = spark.createDataFrame([(i, t, s, 1) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string, kept int")
    got = {r.doc_id: r for r in judge_by_host(docs).collect()}
    assert len(got) == len(rows)
    for i, (source, text) in enumerate(rows):
        assert got[i].kept == (text == good and source != "poor"), (source, got[i])


def test_a_failing_host_stands_out_whatever_the_others_hold(spark):
    for hosts in (1, 20, 20_000):
        others = spark.range(1_000_000).select((F.col("id") % hosts).cast("string").alias("source"), (F.floor(F.col("id") / hosts) % 50 < 9).alias("failed"))
        rates = {r.source: r.rate for r in host_rates(others.union(spark.range(300).select(F.lit("bad"), F.lit(True)))).collect()}
        assert rates.pop("bad") > 0.9 and len(rates) == hosts and max(rates.values()) < 0.3, hosts


def test_empty_table(spark):
    assert judge_by_host(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
