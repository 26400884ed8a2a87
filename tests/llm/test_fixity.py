"""Damaged records are located, and nothing else."""

from __future__ import annotations

import hashlib

from lumenlake.llm.fixity import audit_replicas

SCHEMA = "archive string, offset long, content binary, hash string"


def test_damage_is_located(spark):
    rows = [(f"a{k}", i * 100, f"record {k} {i}".encode(), "x") for k in range(3) for i in range(2000)]
    rows += [(None, 5, b"no archive", "x"), ("a1", None, b"no offset", "x"), ("a2", 0, b"second at 0", "x"), ("a2", 0, b"third at 0", "x"), ("far", 10**12, b"far", "x"), ("e", 0, b"", "x"), ("n", 0, None, "x")]
    copy = dict(enumerate(rows))
    copy[7] = ("a0", 700, b"flipped", "x")
    del copy[2500]
    copy["new"] = ("a1", 50_050, b"new", "x")
    copy["again"] = rows[4100]
    del copy[len(rows) - 5]
    copy["e"] = ("e", 0, None, "x")
    copy["none"] = (None, 5, b"more", "x")
    left, right = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(list(copy.values()), SCHEMA)
    for size in (1000, 1 << 20):
        found = audit_replicas(left, right, size).select("archive", "offset", "damage").collect()
        assert sorted(map(tuple, found), key=str) == sorted(_expected(rows, list(copy.values())), key=str)


def test_equal_contents_at_one_place_count(spark):
    letters = sorted(range(12), key=lambda i: hashlib.sha256(b"%d" % i).hexdigest())  # least and greatest hash stay
    a, b, c, d = letters[0], letters[4], letters[7], letters[-1]
    left, right = (spark.createDataFrame([("a", 0, b"%d" % i, "x") for i in side], SCHEMA) for side in ((a, b, b, d), (a, c, c, d)))
    assert audit_replicas(left, right).count() == 1


def _expected(left, right):
    """Damage by comparing the sorted contents at every place."""
    sides = []
    for rows in (left, right):
        places = {}
        for archive, offset, content, _ in rows:
            places.setdefault((archive, offset), []).append(repr(content))
        sides.append({k: sorted(v) for k, v in places.items()})
    a, b = sides
    return [(*k, "missing" if k not in b else "added" if k not in a else "changed") for k in a.keys() | b.keys() if a.get(k) != b.get(k)]


def test_equal_and_empty_replicas(spark):
    rows = spark.createDataFrame([("a", i, b"x", "") for i in range(50)], SCHEMA)
    assert audit_replicas(rows, rows.repartition(3)).count() == 0
    assert audit_replicas(rows.limit(0), rows.limit(0)).count() == 0
    assert audit_replicas(rows, rows.limit(0)).count() == 50
