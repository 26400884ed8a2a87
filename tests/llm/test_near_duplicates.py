"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from lumenlake.llm.near_duplicates import fingerprint, golay_keys, linked_prints, near_duplicates, without_near_duplicates


def test_words_two_bits_apart_share_a_key():
    rng = random.Random(5)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        rows, keys = golay_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def _components(prints):
    """Smallest reachable position for each fingerprint, comparing every pair."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_links_connect_exactly_the_near_prints(spark):
    rng = random.Random(6)
    prints = {0, 3, 7}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            prints.add(value)
            value ^= (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = linked_prints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert all(((x.a ^ x.b) & (1 << 64) - 1).bit_count() <= 4 for x in links)
    root = {p: p for p in signed}
    for _ in signed:
        for x in links:
            root[x.a] = root[x.b] = min(root[x.a], root[x.b])
    groups = {}
    for p, r in zip(signed, _components(prints)):
        groups.setdefault(r, set()).add(root[p])
    assert all(len(v) == 1 for v in groups.values()) and len({min(v) for v in groups.values()}) == len(groups)


def test_groups_of_texts(spark):
    rng = random.Random(7)
    words = [f"word{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(6)]
    texts = [None, "", " \n\t", "One", "one", "one two", "x" * 100_000]
    for b in base:
        texts += [b, b, b.upper(), b + " tail", b.replace("word7 ", "other ", 1)]
    rows = [(i + 10, t, "clash", 1) for i, t in enumerate(texts)] + [(None, base[0], "clash", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, component_id int")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [fingerprint(t or "") for t in texts]
    roots = _components(prints)
    assert len(got) == len(rows)
    for i, (p, r) in enumerate(zip(prints, roots)):
        assert (got[i + 10].fingerprint, got[i + 10].component_id) == (f"{p:016x}", r + 10)
    assert got[10].fingerprint == "0" * 16 and got[None].component_id == got[17].component_id


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0


def test_fingerprint_matches_the_engine_hash(spark):
    row = spark.createDataFrame([("ünï two three",)], "t string").select(F.xxhash64("t").alias("h")).first()
    assert fingerprint("ünï  Two\tthree") == row.h & (1 << 64) - 1


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "same words here", "a"), (2, "same words here", "b"), (2, "same words here", "b"), (9, "quite another text", "c"), (None, "no id", "d"), (None, "no id", "d"), (None, "nor here", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(r.kept for r in without_near_duplicates(docs).collect()) == ["b", "c", "d", "e"]
