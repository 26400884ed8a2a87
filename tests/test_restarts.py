"""Jobs that keep promises about what they store: no nulls, no second answer, vectors for all chunks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from lumenlake.plans import producer, retrieval
from lumenlake.session import new_run_dir
from lumenlake.sources.store import BRONZE_SCHEMA, Table


@pytest.fixture
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_bronze_refuses_nulls(spark, tables):
    bronze = producer.bronze_load(spark, tables)
    table = Table(spark, new_run_dir(spark, "test_bronze"), BRONZE_SCHEMA)
    with pytest.raises(Exception, match="building is null"):
        table.append(bronze.withColumn("building", F.lit(None).cast("string")))
    assert bronze.count() > 0 and not table.exists()


def test_answering_embeds_new_chunks(spark, tables):
    c = retrieval.Corpus(spark, tables)
    retrieval.index_documents_into(c, f"{c.run}/vectors")
    assert retrieval.V.missing_vectors(c.chunks, retrieval.with_appended(c.vectors, f"{c.run}/vectors")).count() == 0
