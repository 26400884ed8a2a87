"""The vector store: validation, exact and approximate nearest-neighbour search.

The store is the large side and stays where it lies.  Questions are packed into
blocks of bounded size, and each block is sent to the tasks that scan the store.
A task compares its vectors with the block by one matrix product at a time and
keeps each question's k best, so that only those are shuffled.

The product is taken in single precision, which halves its work, and what it
leaves is measured exactly.  Exact search allows for all that rounding may do
to the product; approximate search does not.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lumenlake.session import spread

DIM = 384
UNIT_TOLERANCE = 1e-3
#: Distances are compared after rounding to six places, so this far apart they may still be equal.
TIE_WIDTH = 2e-6
#: Most that single precision may change of a squared distance, as a share of both squared lengths.
ROUNDING = (DIM + 16) * 2.0**-24
#: Squared lengths beyond this may overflow in single precision.
LARGEST_SQUARE = 1e30
VECTORS_AT_ONCE = 20_000
QUESTIONS_AT_ONCE = 256
QUESTION_BLOCK_ROWS = 20_000
TOPK_SCHEMA = "query_id long, vec_id long, distance double"


def usable(col: str = "embedding"):
    """Non-null vectors of exactly ``DIM`` values."""
    return F.col(col).isNotNull() & (F.size(col) == DIM)


def sound() -> Column:
    """Usable vectors of unit length without missing values."""
    return usable() & F.coalesce(F.abs(norm() - 1.0) <= UNIT_TOLERANCE, F.lit(False)) & ~F.isnan(norm())


def norm(col: str = "embedding"):
    """Euclidean norm in double precision."""
    return F.sqrt(F.aggregate(F.col(col), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def _packed(rows: DataFrame) -> DataFrame:
    """Rows (id, embedding) as a few rows of packed ids and packed single-precision vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(zero_copy_only=False), _matrix(batch.column(1))
            yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([vectors.astype(np.float32).tobytes()])], ["ids", "vectors"])

    return rows.mapInArrow(pack, "ids binary, vectors binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, DIM)


def question_blocks(questions: DataFrame, block_rows: int = QUESTION_BLOCK_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) of all usable questions in blocks of about ``block_rows``."""
    ids, vectors, rows = [], [], 0
    for row in _packed(questions.where(usable()).select(F.col("query_id").cast("long"), "embedding")).toLocalIterator():
        ids.append(np.frombuffer(row.ids, np.int64))
        vectors.append(np.frombuffer(row.vectors, np.float32).reshape(-1, DIM))
        rows += len(ids[-1])
        if rows >= block_rows:
            yield np.concatenate(ids), np.concatenate(vectors)
            ids, vectors, rows = [], [], 0
    if rows:
        yield np.concatenate(ids), np.concatenate(vectors)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The k first rows of each question by rounded distance, then vector id."""
    found = found[np.lexsort((found["vec_id"], np.round(found["distance"], 6), found["question"]))]
    starts = np.searchsorted(found["question"], found["question"], "left")
    return found[np.arange(len(found)) - starts < k]


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def _near(questions: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, rounding: float) -> Iterator[np.ndarray]:
    """Each question's k nearest of some vectors, for a few questions at a time."""
    squares, own_squares, m = _squares(vectors), _squares(questions), min(len(vectors), k)
    largest = max(np.fmax.reduce(squares), np.fmax.reduce(own_squares))
    precision = np.float32 if largest < LARGEST_SQUARE else np.float64
    screened, least_squares = vectors.astype(precision), ((1 - rounding) * squares).astype(precision)
    for start in range(0, len(questions), QUESTIONS_AT_ONCE):
        q = questions[start:start + QUESTIONS_AT_ONCE]
        own = own_squares[start:start + QUESTIONS_AT_ONCE, None]
        # The least that each squared distance may be, without the question's own part.
        rough = (-2 * q.astype(precision)) @ screened.T
        rough += least_squares
        kth = np.partition(rough, m - 1, axis=1)[:, m - 1:m] + (1 - rounding) * own
        # The most that the k-th may be, as no vector is longer than the question and their distance together.
        # All that may equal it after rounding are kept.  Exact distances decide.
        limit = (kth + 6 * rounding * own) / (1 - 4 * rounding) + TIE_WIDTH - (1 - rounding) * own
        row, at = np.nonzero(rough <= limit)
        found = np.empty(len(row), [("question", np.int64), ("vec_id", np.int64), ("distance", np.float64)])
        found["question"], found["vec_id"] = start + row, ids[at]
        for i in range(0, len(row), 4096):
            part = slice(i, i + 4096)
            found["distance"][part] = ((q[row[part]].astype(np.float64) - vectors[at[part]]) ** 2).sum(1)
        yield _best(found, k)


def _search(questions: DataFrame, vectors: DataFrame, k: int, rounding: float) -> DataFrame:
    spark, store = vectors.sparkSession, spread(vectors.where(usable()).select(F.col("vec_id").cast("long"), "embedding"))
    found = spark.createDataFrame([], TOPK_SCHEMA)
    for block in question_blocks(questions):
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, asked = shared.value
            best, waiting, rows = [], [], 0

            def compare() -> list[np.ndarray]:
                ids = np.concatenate([b.column(0).to_numpy(zero_copy_only=False) for b in waiting])
                new = _near(asked, ids, np.concatenate([_matrix(b.column(1)) for b in waiting]), k, rounding)
                return [_best(np.concatenate([*best, *new]), k)]

            for batch in batches:
                waiting.append(batch)
                rows += len(batch)
                if rows >= VECTORS_AT_ONCE:
                    best, waiting, rows = compare(), [], 0
            if rows:
                best = compare()
            for part in best:
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[part["question"]]), pa.array(part["vec_id"]), pa.array(part["distance"])], ["query_id", "vec_id", "distance"])

        found = found.union(store.mapInArrow(scan, TOPK_SCHEMA))
    order = Window.partitionBy("query_id").orderBy(F.round("distance", 6), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "distance")


def exact_topk(questions: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each usable question's k nearest usable vectors by squared distance.

    Ties (equal after rounding to 6 places) go to the smaller ``vec_id``.
    """
    return _search(questions, vectors, k, ROUNDING)


def approx_topk(questions: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Approximate k nearest vectors per question, reported with exact distances.

    A true neighbour is lost only where single precision ranks it behind k others.
    """
    return _search(questions, vectors, k, 0.0)


def vector_problems(vectors: DataFrame, chunk_keys: DataFrame) -> DataFrame:
    """Stored vectors that search must not use, with the first reason that applies."""
    live = chunk_keys.select("source", "page", "chunk_no").distinct().withColumn("live", F.lit(True))
    v = vectors.join(live, ["source", "page", "chunk_no"], "left")
    emb = F.col("embedding")
    reason = (
        F.when(emb.isNull(), F.lit("null_embedding"))
        .when(F.size(emb) != DIM, F.lit("wrong_dimension"))
        .when(F.abs(norm() - F.lit(1.0)) > UNIT_TOLERANCE, F.lit("not_unit_length"))
        .when(F.col("live").isNull(), F.lit("stale_chunk"))
    )
    v = v.withColumn("reason", reason)
    first_clean = (
        v.where(F.col("reason").isNull())
        .groupBy("source", "page", "chunk_no")
        .agg(F.min("vec_id").alias("first_vec"))
    )
    v = v.join(first_clean, ["source", "page", "chunk_no"], "left").withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (F.col("vec_id") != F.col("first_vec")), F.lit("duplicate_chunk"))
        .otherwise(F.col("reason")),
    )
    return v.where(F.col("reason").isNotNull()).select("vec_id", "reason")


def missing_vectors(chunks: DataFrame, vectors: DataFrame) -> DataFrame:
    """Chunks with no stored vector of the right size, to embed once."""
    have = vectors.where(usable()).select("source", "page", "chunk_no")
    return chunks.join(have, ["source", "page", "chunk_no"], "left_anti")
