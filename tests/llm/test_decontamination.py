"""Benchmark passages are found in spite of replaced words, and prose is left alone."""

from __future__ import annotations

import itertools
import random

from lumenlake.llm.decontamination import MASKS, benchmark_overlaps, without_benchmark, words_of

RNG = random.Random(3)
WORDS = [f"term{i}" for i in range(3000)]


def _prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def test_masks_hit_around_any_two_replaced_words():
    for wrong in itertools.combinations(range(13), 2):
        assert any(not {s + o for o in m} & set(wrong) for m in MASKS for s in range(13 - m[-1]))


def _by_hand(doc, item):
    """Equal words in the best window of 13 (or the whole item), over all alignments."""
    doc, item = words_of(doc or ""), words_of(item or "")
    n, share = min(13, len(item)), 0.8 if len(item) >= 8 else 1
    if not item:
        return False
    for shift in range(-len(item), len(doc)):
        equal = [0 <= shift + k < len(doc) and doc[shift + k] == w for k, w in enumerate(item)]
        if any(sum(equal[s:s + n]) >= share * n for s in range(len(item) - n + 1)):
            return True
    return False


def test_overlaps_match_all_alignments(spark):
    items = [_prose(n) for n in (60, 40, 30, 20, 13, 10, 8, 7, 3)] + [None, "", "法国的首都是哪里？"]
    items.append(items[0])
    docs = [None, "", _prose(13), _prose(200)]
    for item in items[:7]:
        words = item.split()
        docs.append(_prose(30) + "\n" + item.upper().replace(" ", ", ") + ". " + _prose(30))
        docs.append(item)
        if len(words) >= 13:
            part = words[:13] if len(words) < 30 else words[9:22]
            part[4], part[9] = "other", "changed"
            docs.append(_prose(40) + " " + " ".join(part) + " " + _prose(5))
            part[1] = part[6] = "more"
            docs.append(_prose(40) + " " + " ".join(part))
    docs += [items[7] + " " + items[8], "问题：法国的首都是哪里", "法国的首都", items[8]]
    for a, b in itertools.combinations(range(10), 2):
        docs.append(_prose(3) + " " + " ".join("wrong" if i in (a, b) else w for i, w in enumerate(items[5].split())))
    docs.append(_prose(50_000) + " " + items[1])
    docs.append(docs[4])
    table = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(docs)], "doc_id long, text string, item_id string, equal_words int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {(i, j) for i, d in enumerate(docs) for j, t in enumerate(items) if len(d or "") < 100_000 and _by_hand(d, t)}
    expected.add((len(docs) - 2, 1))
    for size in (1_000_000, 50):
        rows = benchmark_overlaps(table, benchmark, size).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == expected and len(rows) == len(expected)
    kept = without_benchmark(table, benchmark, 50)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(docs))) - {i for i, j in expected if j != 8}  # three words remove nothing


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(docs, benchmark).count() == 0 and without_benchmark(docs, benchmark).count() == 1
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0
