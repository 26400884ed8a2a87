"""Packed sequences give every document's ids back, with little or no padding."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from lumenlake.llm.packed_matrices import best_fit, pack_matrices
from lumenlake.llm.tiered_packing import fill_windows, pack_tiers, step_groups
from lumenlake.llm.tokens import WordIds, read_tokenizer

# Made-up texts with what real ones may hold: odd spaces, accents, contractions, special tokens, no text.
TEXTS = [None, "", "  ", "The end.", "It's a test, isn't it?", "Éà ñandú STRASSE ß é Σίσυφος.", "a<|endoftext|>b <|startoftext|>",
         "\x1c x\x85y z", "日本語 text 12345", "word, " * 5000, "x" * 30_000, "The end."]


@pytest.fixture(scope="module")
def expected():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(read_tokenizer())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, offset int")


def test_word_ids_equal_the_tokenizer(expected):
    words = WordIds(read_tokenizer())
    assert words.plain
    assert [np.frombuffer(words.text(t or ""), "<u4").tolist() + [1] for t in TEXTS] == expected


def test_tokenizers_that_keep_spaces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words = WordIds(read_tokenizer(path))
    assert not words.wordwise
    assert np.frombuffer(words.text("of the  end"), "<u4").tolist() == words.tokenizer.encode("of the  end", add_special_tokens=False).ids


def test_best_fit_is_the_tightest_place():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 300) for _ in range(500)]
    free, used = [], 0
    pieces = sorted((min(100, n - s) for n in lengths for s in range(0, n, 100)), reverse=True)
    for n in pieces:
        fits = [f for f in free if f >= n]
        if fits:
            free.remove(min(fits))
            free.append(min(fits) - n)
        else:
            free.append(100 - n)
    sequences = best_fit(lengths, 100)
    assert sorted(100 - sum(n for _, _, n in s) for s in sequences) == sorted(free)


def test_matrix_round_trip(docs, expected):
    rows = pack_matrices(docs).collect()
    found = {}
    for r in rows:
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(positions) == 2048 and r.cu_seqlens[-1] == r.n_tokens and not ids[r.n_tokens:].any()
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found.setdefault(doc, []).append((start, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    assert [sum((ids for _, ids in sorted(found[i])), []) for i in range(len(TEXTS))] == expected


def test_tier_round_trip(docs, expected):
    found, sequences = {}, {}
    for r in pack_tiers(docs).collect():
        found.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.context_length))
        assert r.doc_tokens == len(expected[r.doc_id]) and r.length == len(r.ids) // 4
    assert [sum((ids for _, ids in sorted(found[i])), []) for i in range(len(TEXTS))] == expected
    for pieces in sequences.values():
        end = 0
        for offset, length, context in sorted(pieces):
            assert offset == end
            end += length
        assert end == context and end.bit_count() == 1 and end <= 2048


def test_windows_are_full_and_groups_even():
    rng = random.Random(2)
    lengths = [int(rng.paretovariate(1) * 60) for _ in range(5000)]
    windows = fill_windows(lengths)
    short = [w for w in windows if w[0] < 256]
    assert len(short) <= 8 and all(sum(n for _, _, n in w) == size for size, w in windows)
    assert sum(size for size, _ in windows) == sum(lengths)
    groups = step_groups(windows)
    tokens = {}
    for (size, _), group in zip(windows, groups):
        tokens.setdefault((group, size), []).append(size)
    assert len({g for g, _ in tokens}) == len(tokens)
    for size in (2048, 1024):
        sums = [sum(v) for (_, s), v in tokens.items() if s == size]
        assert not sums or max(sums) - min(sums) <= size


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_matrices(docs).count() == 0 and pack_tiers(docs).count() == 0
