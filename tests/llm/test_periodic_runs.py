"""Runs against a search over every period and place."""

from __future__ import annotations

import random

import numpy as np

from lumenlake.llm.periodic_runs import block_matches, periodic_runs, run_report, text_runs


def _expected(words):
    """All runs by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _texts(rng):
    for size in (0, 1, 11, 12, 13, 24, 60, 200, 500):
        for letters in (1, 2, 3, 30):
            yield " ".join(rng.choices("abcdefghijklmnopqrstuvwxyzäöüß"[:letters], k=size))
    for period in (1, 2, 3, 5, 6, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100, 127):
        for times in (1.9, 2, 2.1, 3.5):
            loop = rng.choices("abcdefgh", k=period)
            yield " ".join(rng.choices("xyz", k=rng.randrange(9)) + [loop[i % period] for i in range(int(period * times))] + rng.choices("xyz", k=rng.randrange(9)))
    word = ["a"]
    for _ in range(12):
        word, before = word + (before if len(word) > 1 else ["b"]), word
    yield " ".join(word)
    yield " ".join(["a"] * 90 + ["b"] + ["a"] * 90)
    yield " ".join((["a", "b"] * 9 + ["c"]) * 5)


def test_runs_equal_those_of_a_full_search():
    texts = list(_texts(random.Random(13)))
    for text, (words, runs) in zip(texts, text_runs(texts), strict=True):
        assert [tuple(r) for r in runs.tolist()] == _expected(words), text


def test_blocks_match_where_they_occur_again():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 2, 400).astype(np.uint64)
    words[words == 1] = 900_000_000  # squares exceed the prime
    starts = np.arange(0, 300, 8)
    got = set(zip(*map(np.ndarray.tolist, block_matches(words, starts, 8, 16, 32))))
    assert got == {(s, d) for s in starts.tolist() for d in range(16, 32) if (words[s:s + 8] == words[s + d:s + d + 8]).all()} and got


def test_collapsed_text_and_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "so it goes " * 4 + "on"), (3, "so it goes " * 4 + "on"), (None, "one\ttwo"), (4, "la " * 100_000), (5, "x" * 100_000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, runs string")
    got = periodic_runs(docs).collect()
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed_text[:20]) for r in got) == [(0, 0, "one two"), (1, 0, ""), (2, 0, ""), (3, 1, "so it goes on"), (3, 1, "so it goes on"), (4, 1, "la"), (5, 0, "x" * 20)]
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert (report[3].n_runs, report[3].start, report[3].length, report[3].period, report[3].exponent_milli) == (1, 0, 12, 3, 4000)
    assert (report[1].n_runs, report[1].start, report[1].runs_sha256) == (0, None, report[2].collapsed_sha256)


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
