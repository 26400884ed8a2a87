"""Shared pieces: stored intermediate tables and row-wise work on whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlake.session import new_run_dir, spread

SLICE_BYTES = 8_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared work folder and read it back.

    Cuts the plan where a result is used more than once or grows over
    iterations; unlike a local checkpoint it survives the loss of executors.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_by_id(docs: DataFrame, *columns: str) -> DataFrame:
    """(doc_id: long, text, columns) over enough partitions to use every core."""
    return spread(docs.select(F.col("doc_id").cast("long"), "text", *columns))


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into slices of about ``size`` bytes of text, given with their texts.

    Null texts become empty ones.  A text is never cut, so a slice exceeds
    ``size`` only by its last text.
    """
    for batch in batches:
        texts, start = batch.column("text"), 0
        while start < len(batch):
            end, total = start, 0
            while end < len(batch) and total < size:
                total += texts[end].as_buffer().size if texts[end].is_valid else 0
                end += 1
            part = batch.slice(start, end - start)
            yield part, [t or "" for t in part.column("text").to_pylist()]
            start = end


def keep_rows(docs: DataFrame, judge: Callable[[], Callable[[list[str]], list[bool]]]) -> DataFrame:
    """Rows of ``docs`` whose text is to be kept, with all columns and no shuffle.

    ``judge`` is called once a task and returns the function that judges texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        verdicts = judge()
        for part, texts in text_slices(batches):
            yield part.filter(pa.array(verdicts(texts), pa.bool_()))

    return spread(docs).mapInArrow(run, docs.schema)
