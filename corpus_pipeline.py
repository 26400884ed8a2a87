"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir) and works on what its
predecessor kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.llm import decontamination, language, near_duplicates, surrogates, tiered_packing
from lumenlake.session import new_run_dir, read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognizable language."""
    return language.with_known_language(docs, language.fit(docs.where(~language.held_out(F.col("doc_id")))))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.with_surrogates(docs, surrogates.surrogate_key(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into full windows."""
    return tiered_packing.pack_tiers(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", no_benchmark_text),
    ("personal data surrogates", no_personal_data),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
