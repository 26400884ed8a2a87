"""Learned vectors bring texts on one topic together, and every text with a word has one."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from lumenlake.operators.word_vectors import learn_word_vectors, text_embedder

TOPICS = [[f"{topic}{i}" for i in range(40)] for topic in ("heat", "grid", "law")]


def test_texts_on_one_topic_are_close_without_a_common_word(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(topic, k=12) + rng.choices(["the", "of", "and", "is"], k=8)) for topic in TOPICS for _ in range(300)]
    learned = learn_word_vectors(spark.createDataFrame([(t, "clash") for t in texts] + [(None, ""), ("", "")], "text string, word string"))
    embed = text_embedder(learned)
    halves = embed(pd.Series([" ".join(part) for topic in TOPICS for part in (topic[:20], topic[20:])]))
    near = halves @ halves.T
    for i in range(6):
        others = [near[i, j] for j in range(6) if j // 2 != i // 2]
        assert near[i, i ^ 1] > 0.4 > 0.2 > max(others)


def test_every_text_with_a_word_has_length_one(spark):
    embed = text_embedder(learn_word_vectors(spark.createDataFrame([("a b c",), ("c d",), ("solo",)], "text string"), vocabulary=3))
    texts = ["a", "never seen", "c d", "C, D!", "solo", "é", "x" * 100_000] + [f"p{i} q{i}" for i in range(2000)]
    got = embed(pd.Series(texts))
    assert np.allclose(np.linalg.norm(got, axis=1), 1) and np.allclose(got[2], got[3])
    assert not embed(pd.Series([None, "", " \n", "..."])).any()


def test_empty_corpus(spark):
    empty = learn_word_vectors(spark.createDataFrame([], "text string"))
    assert empty.count() == 0 and np.allclose(np.linalg.norm(text_embedder(empty)(pd.Series(["word"]))), 1)
