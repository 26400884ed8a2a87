"""The stages take effect one after another."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] // 2
    assert docs.where(F.col("text").rlike(r"@mail\d")).count() == 0


def test_whole_run(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    by_sequence = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.first("context_length").alias("size"))
    assert by_sequence.count() > 0 and by_sequence.where("n <> size").count() == 0
