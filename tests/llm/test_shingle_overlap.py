"""Groups of overlapping documents against all pairs."""

from __future__ import annotations

import random

import numpy as np

from lumenlake.llm.shingle_overlap import _sharing_rare_shingles, match_threshold, overlapping_documents, parities


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()


def _expected(rows):
    """Smallest reachable doc_id of each row, comparing every pair."""
    sets = [_shingles(t) for _, t in rows]
    root = [i for i, _ in rows]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    return {i: (len(s), r, i == r) for (i, _), s, r in zip(rows, sets, root)}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "One", "one", "one two", "ONE  two", "one two one", "x" * 100_000, " ".join(rng.choices(words, k=30_000))]
    for size in (6, 12, 25, 60, 200):
        for _ in range(4):
            text = rng.choices(words, k=size)
            for _ in range(12):
                texts.append(" ".join(text))
                text = list(text)
                for _ in range(rng.randrange(1 + size // 12)):
                    text[rng.randrange(size)] = rng.choice(words)
    passage = " ".join(rng.choices(words, k=12))
    texts += [f"{passage} {' '.join(rng.choices(words, k=40))}" for _ in range(40)]
    rng.shuffle(texts)
    rows = [(i + 5, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, signature string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in overlapping_documents(docs).collect()}
    assert got == _expected(rows)
    assert sum(not kept for _, _, kept in got.values()) > 100


def test_loose_copies_are_not_paired(spark):
    """Sets that share rare shingles but differ in too many ranges never leave the join."""
    rng = random.Random(3)
    pool = [rng.randrange(1 << 64) for _ in range(60)]
    sets = [set(rng.sample(pool, 48)) for _ in range(60)]
    sets += [{*list(s)[1:], rng.randrange(1 << 64)} for s in sets[:10]]
    arrays = [np.array(sorted(s), np.uint64) for s in sets]
    rows = [(i, i, True, a.view(np.int64).tolist(), parities(a).tolist()) for i, a in enumerate(arrays)]
    candidates = spark.createDataFrame(rows, "node long, root long, outside boolean, shingles array<long>, parities array<long>")
    found = {(p.a, p.b) for p in _sharing_rare_shingles(candidates, 80).collect()}
    pairs = [(a, b) for b in range(len(sets)) for a in range(b)]
    linked = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(linked) >= 10 and linked <= found
    apart = {(a, b): sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(rows[a][4], rows[b][4])) for a, b in found}
    assert all(180 * n <= 20 * 96 for n in apart.values())


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "no id here"), (None, None)], "doc_id long, text string")
    got = sorted(map(str, overlapping_documents(docs).collect()))
    assert len(got) == 5 and sum("component_id=4, kept=True" in r for r in got) == 2 and sum("doc_id=None, n_shingles=3, component_id=4, kept=False" in r for r in got) == 1


def test_empty_table(spark):
    assert overlapping_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_threshold_keeps_pairs_at_the_limit():
    assert 5 <= match_threshold() <= 10 and match_threshold(32, 100) == 32
