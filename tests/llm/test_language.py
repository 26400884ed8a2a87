"""Language codes, and accuracy on documents that training never saw."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lumenlake.llm.language import codewords, document_languages, fit, identify, with_known_language


@pytest.mark.parametrize("classes", [2, 3, 4, 7, 12, 60])
def test_codewords_are_far_apart(classes):
    code = codewords(classes)
    distance = ((code[:, None] != code[None]).sum(axis=2) + 10**6 * np.eye(classes)).min()
    assert distance >= {2: 1, 3: 2}.get(classes, code.shape[1] // 4)
    assert (np.abs(code.sum(axis=0)) < classes).all()


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder)
    rows = found.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    english, german = "the house and the garden of the king ", "das haus und der garten des königs ist "
    labelled = [(i, (english if i % 2 else german) * (1 + i % 5), "en" if i % 2 else "de", "x") for i in range(60)]
    docs = spark.createDataFrame([*labelled, (None, None, None, None), (70, "no label", None, "x"), (71, None, "fr", "x")], "doc_id long, text string, lang string, score string")
    model = fit(docs)
    assert model.languages == ["de", "en"]
    texts = [None, "", "12 ½ ?!", "the garden of the house", "der garten ist das haus", english * 5000]
    table = spark.createDataFrame([(i, t, "zz", "x") for i, t in enumerate(texts)], docs.schema)
    got = [r.lang_pred for r in sorted(identify(table, model).collect())]
    assert got == ["und", "und", "und", "en", "de", "en"]
    assert {r.doc_id for r in with_known_language(table, model).collect()} == {3, 4, 5}
    assert identify(docs.limit(0), model).count() == 0


def test_without_or_with_one_language(spark):
    docs = spark.createDataFrame([(1, "some text", "en"), (2, "123", "en")], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in sorted(identify(docs, fit(docs)).collect())] == ["en", "und"]
    assert {r.lang_pred for r in identify(docs, fit(docs.limit(0))).collect()} == {"und"}
