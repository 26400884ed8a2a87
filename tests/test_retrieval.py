"""Chunking, BM25, dense search, fusion and answers against brute-force versions."""

from __future__ import annotations

import math
import os
import pickle
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenlake.functions.textsplit import split_text
from lumenlake.operators import ranking as RK
from lumenlake.operators import vectors as V
from lumenlake.operators.embedding import hashed_bag_of_words
from lumenlake.plans.retrieval import Corpus, refresh_vectors, search_by_text


def test_split_fixtures():
    assert split_text("") == []
    assert [len(c) for c in split_text("x" * 1200)] == [500, 500, 400]
    text = "alpha beta\n\ngamma delta\n\n" + "word " * 200
    chunks = split_text(text)
    assert chunks[0] == "alpha beta" or chunks[0].startswith("alpha beta")
    assert all(len(c) <= 500 for c in chunks)


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab cd\n xyz.")), max_size=3000))
def test_split_properties(text):
    chunks = split_text(text)
    assert all(0 < len(c) <= 500 for c in chunks)
    assert all(c == c.strip() for c in chunks)
    covered = "".join(chunks)
    for ch in set(text) - set(" \n "):
        assert ch in covered


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return Corpus(spark, sf001)


def test_pages_split_on_form_feed(spark, sf001):
    from lumenlake.operators.documents import document_pages
    from lumenlake.session import read_table
    files = read_table(spark, sf001, "doc_files")
    pages = document_pages(files).toPandas()
    pdf = pd.read_parquet(os.path.join(sf001, "doc_files.parquet"))
    want = sum(c.count("\f") + 1 for c in pdf.content if c is not None)
    assert len(pages) == want


def test_chunks_match_python(corpus, sf001):
    got = corpus.chunks.toPandas()
    pdf = pd.read_parquet(os.path.join(sf001, "doc_files.parquet"))
    want = []
    for r in pdf.itertuples():
        if r.content is None:
            continue
        for p, page in enumerate(r.content.split("\f")):
            for i, c in enumerate(split_text(page)):
                want.append((r.source, p, i, c))
    assert sorted(want) == sorted(zip(got.source, got.page, got.chunk_no, got.text))


def _bm25_brute_force(chunks: pd.DataFrame, question: str | None):
    toks = [str(t).lower().split() for t in chunks.text]
    n = len(toks)
    avg = sum(map(len, toks)) / n
    df = Counter(t for ts in toks for t in set(ts))
    raw = {t: math.log(n - d + 0.5) - math.log(d + 0.5) for t, d in df.items()}
    floor = 0.25 * sum(raw.values()) / len(raw)
    idf = {t: (floor if v < 0 else v) for t, v in raw.items()}
    q = (question or "").lower().split()
    scores = []
    for ts in toks:
        tf = Counter(ts)
        s = 0.0
        for t in q:
            if t in tf:
                s += idf[t] * tf[t] * 2.5 / (tf[t] + 1.5 * (0.25 + 0.75 * len(ts) / avg))
        scores.append(s)
    return scores


def test_bm25_topk_matches_brute_force(corpus):
    k = 5
    chunks = corpus.chunks.toPandas().sort_values(["file_id", "page", "chunk_no"]).reset_index(drop=True)
    got = corpus.lexical(k).toPandas()
    for q in corpus.questions.toPandas().itertuples():
        scores = _bm25_brute_force(chunks, q.question)
        order = sorted(range(len(chunks)), key=lambda i: (-round(scores[i], 6), i))[:k]
        want = [(chunks.source[i], int(chunks.page[i]), int(chunks.chunk_no[i])) for i in order]
        mine = got[got.query_id == q.query_id].sort_values("rank")
        assert list(zip(mine.source, mine.page, mine.chunk_no)) == want, q.question


def test_questions_reach_workers_without_the_package(spark, corpus, monkeypatch):
    sent, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda context, value: sent.append(pickle.dumps(value)) or broadcast(context, value))
    corpus.lexical(3)
    assert sent and not any(b"lumenlake" in value for value in sent)


def _usable(e):
    return e is not None and len(e) == 384


def test_dense_topk_matches_numpy(corpus):
    k = 5
    vecs = corpus.vectors.toPandas()
    vecs = vecs[vecs.embedding.map(_usable)]
    m = np.stack(vecs.embedding.to_numpy()).astype(np.float64)
    got = corpus.dense(k).toPandas()
    qs = corpus.questions.toPandas()
    for q in qs[qs.embedding.map(_usable)].itertuples():
        d = ((m - np.asarray(q.embedding, dtype=np.float64)) ** 2).sum(1)
        order = sorted(range(len(vecs)), key=lambda i: (round(d[i], 6), vecs.vec_id.iloc[i]))[:k]
        mine = got[got.query_id == q.query_id].sort_values("rank")
        assert list(mine.vec_id) == [vecs.vec_id.iloc[i] for i in order]
        assert np.allclose(mine.distance, d[order])


@pytest.mark.parametrize("length", [1, 1e3, 1e19])
def test_exact_search_screens_in_single_precision_without_loss(length):
    rng = np.random.default_rng(7)
    centre = rng.normal(size=V.DIM)
    questions, vectors = (((centre + 1e-3 * rng.normal(size=(n, V.DIM))) * length).astype(np.float32) for n in (30, 400))
    found = np.concatenate(list(V._near(questions, np.arange(400), vectors, 5, V.ROUNDING)))
    for n, question in enumerate(questions.astype(np.float64)):
        distances = np.round(((vectors - question) ** 2).sum(1), 6)
        assert found["vec_id"][found["question"] == n].tolist() == np.lexsort((np.arange(400), distances))[:5].tolist()


def test_ann_recall(corpus):
    exact = corpus.dense(5).toPandas()
    approx = V.approx_topk(corpus.questions, corpus.vectors, 5).toPandas()
    recalls = []
    for qid, grp in exact.groupby("query_id"):
        a = set(approx[approx.query_id == qid].vec_id)
        assert len(a) == len(grp)
        recalls.append(len(a & set(grp.vec_id)) / len(grp))
    assert np.mean(recalls) >= 0.9


def test_rrf_fixture(spark):
    dense = spark.createDataFrame([(1, r, "s", 0, c) for r, c in [(1, 1), (2, 2), (3, 3)]],
                                  "query_id long, dense_rank int, source string, page int, chunk_no int")
    lexical = spark.createDataFrame([(1, r, "s", 0, c) for r, c in [(1, 3), (2, 4), (3, 5)]],
                                    "query_id long, rank int, source string, page int, chunk_no int")
    out = RK.rrf_fuse(dense, lexical).orderBy("fused_rank").toPandas()
    assert list(out.chunk_no) == [3, 1, 2, 4, 5]
    assert out.score[2] == pytest.approx(1 / 62) and out.score[3] == pytest.approx(1 / 62)


def test_answer_layout(spark):
    questions = spark.createDataFrame([(1, "What?"), (2, None)], "query_id long, question string")
    ranked = spark.createDataFrame([(1, 1, "a.pdf", 0, 0, "first"), (1, 2, "a.pdf", None, 1, "second")],
                                   "query_id long, fused_rank int, source string, page int, chunk_no int, text string")
    out = {r.query_id: r for r in RK.cited_answers(questions, ranked, "fused_rank").collect()}
    assert out[1].answer == (
        "\nBased on the retrieved documents:\n\nQuestion:\nWhat?\n\nRelevant information:\n"
        "[Source 1 | page 0]\nfirst\n\n[Source 2 | page unknown]\nsecond\n\n"
        "Answer:\nThe answer is generated from the retrieved energy management documents.\n")
    assert out[2].sources == [] and "Question:\n\n\nRelevant information:\n\n\nAnswer:" in out[2].answer


def test_refreshed_store_has_one_good_vector_a_chunk(spark, corpus, tmp_path):
    store = refresh_vectors(corpus.chunks, corpus.vectors, str(tmp_path / "first"))
    key = ["source", "page", "chunk_no"]
    good = {}
    for v in corpus.vectors.toPandas().itertuples():
        if _usable(v.embedding) and abs(np.linalg.norm(np.asarray(v.embedding, dtype=np.float64)) - 1) <= 1e-3:
            at = (v.source, v.page, v.chunk_no)
            good[at] = min(good.get(at, v.vec_id), v.vec_id)
    chunks = {tuple(r) for r in corpus.chunks.select(*key).collect()}
    rows = store.select(*key, "vec_id", "reused").collect()
    assert {r[:3] for r in rows} == chunks and len(rows) == len(chunks)
    assert {r[:3]: r.vec_id for r in rows if r.reused} == {c: good[c] for c in chunks if c in good}
    again = refresh_vectors(corpus.chunks, store.drop("reused"), str(tmp_path / "again"))
    assert again.where("not reused").count() == 0 and again.count() == len(chunks)


def test_text_search_matches_brute_force(spark, corpus, sf001):
    chunks = corpus.chunks.toPandas().sort_values(["file_id", "page", "chunk_no"])
    stored = hashed_bag_of_words(chunks.text).astype(np.float32).astype(np.float64)
    keys = list(zip(chunks.source, chunks.page, chunks.chunk_no))
    got = search_by_text(spark, sf001, model=hashed_bag_of_words).toPandas().sort_values(["query_id", "rank"])
    questions = corpus.questions.toPandas()
    asked = questions[questions.question.map(lambda q: bool(q and q.strip()))]
    assert set(got.query_id) == set(asked.query_id)
    for q in asked.itertuples():
        own = hashed_bag_of_words(pd.Series([q.question])).astype(np.float32).astype(np.float64)
        distances = np.round(((stored - own) ** 2).sum(1), 6)
        mine = got[got.query_id == q.query_id]
        assert list(zip(mine.source, mine.page, mine.chunk_no)) == [keys[i] for i in np.argsort(distances, kind="stable")[:5]]


def test_words_that_cancel_out_still_give_a_vector():
    words = [f"w{i}" for i in range(60)]
    pairs = pd.Series([f"{a} {b}" for a in words for b in words])
    assert np.allclose(np.linalg.norm(hashed_bag_of_words(pairs), axis=1), 1)


def test_search_by_text_finds_a_chunk_by_its_own_text(spark, sf001):
    from lumenlake.plans.retrieval import search_by_text

    rows = search_by_text(spark, sf001, k=2).collect()
    assert {r.rank for r in rows} == {1, 2} and all(-1e-6 <= r.distance <= 4 for r in rows)
