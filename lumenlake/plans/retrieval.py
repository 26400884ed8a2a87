"""Retrieval jobs: indexing documents and answering tables of questions.

A :class:`Corpus` materializes the chunk table and the lexical index once per
run in the shared work folder, so the Python chunking step runs once and
later stages read plain Parquet instead of re-deriving it.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.operators import documents as D
from lumenlake.operators import lexical as X
from lumenlake.operators import ranking as RK
from lumenlake.operators import vectors as V
from lumenlake.operators.embedding import embed_column
from lumenlake.operators.word_vectors import learn_word_vectors, text_embedder
from lumenlake.session import new_run_dir, read_table, use_utc
from lumenlake.sources.store import with_appended

log = logging.getLogger(__name__)
DEFAULT_K = 5
CHUNK_OUT = ["source", "page", "chunk_no", "text"]


class Corpus:
    """The document tables of one folder, with chunks and index built on demand."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_dir: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.run = run_dir or new_run_dir(spark, "retrieval")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def files(self) -> DataFrame:
        return self.table("doc_files")

    @cached_property
    def questions(self) -> DataFrame:
        return self.table("questions")

    @cached_property
    def vectors(self) -> DataFrame:
        return self.table("passage_vectors")

    def _materialize(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.run}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def chunks(self) -> DataFrame:
        """file_id, source, page, chunk_no, text for every readable file."""
        return self._materialize(D.chunk_documents(self.files), "chunks")

    @cached_property
    def index(self) -> X.LexicalIndex:
        return X.build_index(self.chunks, self._materialize)

    def dense(self, k: int) -> DataFrame:
        return V.exact_topk(self.questions, self.vectors, k)

    def resolved(self, k: int) -> DataFrame:
        return RK.resolve_chunks(self.dense(k), self.vectors, self.chunks)

    def lexical(self, k: int) -> DataFrame:
        return X.bm25_topk(self.questions, self.chunks, self.index, k)

    def fused(self, k: int) -> DataFrame:
        return RK.rrf_fuse(self.resolved(k), self.lexical(k))

    def hybrid(self, k: int) -> DataFrame:
        return self._materialize(self.fused(k).where(F.col("fused_rank") <= k), f"hybrid_k{k}")


def document_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page; unreadable files are written to a quarantine table."""
    c = Corpus(spark, tables_dir)
    D.unreadable_files(c.files).write.parquet(f"{c.run}/quarantine")
    return D.document_pages(c.files).select("file_id", "source", "page", "text")


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping chunks of at most 500 characters per page."""
    return Corpus(spark, tables_dir).chunks.select(*CHUNK_OUT)


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return D.corpus_counts(c.files, c.chunks)


def duplicate_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.duplicate_chunks(Corpus(spark, tables_dir).chunks)


def bm25_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term statistics of all chunks; postings and lengths are stored beside them."""
    return X.index_table(Corpus(spark, tables_dir).index)


def corpus_model(c: Corpus):
    """An embedding model learned from the chunks of a corpus; its word vectors are stored with the run."""
    return text_embedder(c._materialize(learn_word_vectors(c.chunks), "word_vectors"))


def new_vectors(chunks: DataFrame, model=None) -> DataFrame:
    """Rows of the vector store for chunks, embedded by ``model``."""
    return chunks.select(
        F.xxhash64("source", "page", "chunk_no").alias("vec_id"),
        "source", "page", "chunk_no",
        F.lit("hashed-bow-384" if model is None else getattr(model, "__name__", "model")).alias("model"),
        embed_column(F.col("text"), model).alias("embedding"),
    )


def append_vectors(spark: SparkSession, store_dir: str, chunks: DataFrame, model=None) -> DataFrame:
    """Embed chunks and append them to the vector store folder; returns the new rows."""
    new = new_vectors(chunks, model)
    new.write.mode("append").parquet(store_dir)
    return new


def vector_table(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Chunks the vector store lacks; they are embedded and appended once.

    ``store_dir`` keeps appended vectors between runs, so running again with the
    same folder returns no rows; by default each run starts a new one.
    """
    c = Corpus(spark, tables_dir)
    store_dir = store_dir or f"{c.run}/vector_store"
    store = with_appended(c.vectors, store_dir)
    listed = c._materialize(V.missing_vectors(c.chunks, store).select(*CHUNK_OUT), "missing")
    append_vectors(spark, store_dir, listed)
    return listed


def index_documents_into(c: Corpus, store_dir: str) -> None:
    """Quarantine unreadable files, store chunks and term statistics, and embed chunks that the store lacks."""
    D.unreadable_files(c.files).write.parquet(f"{c.run}/quarantine")
    c.index  # writes postings, term statistics and corpus statistics
    missing = V.missing_vectors(c.chunks, with_appended(c.vectors, store_dir))
    append_vectors(c.spark, store_dir, c._materialize(missing, "missing"))


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexing job: quarantine, chunks, term statistics and vectors for new chunks.

    Vectors are appended only for chunks without one, so a second run over
    the same files adds nothing.
    """
    c = Corpus(spark, tables_dir)
    index_documents_into(c, f"{c.run}/vector_store")
    counts = c.chunks.agg(F.count_distinct("file_id", "page").alias("pages"), F.count(F.lit(1)).alias("chunks")).first()
    log.info("indexed %s pages into %s chunks", counts["pages"], counts["chunks"])
    return c.chunks.select(*CHUNK_OUT)


def refresh_vectors(chunks: DataFrame, store: DataFrame, path: str, model=None) -> DataFrame:
    """Store exactly one vector for each chunk at ``path``: a good one of ``store``, else a new one.

    Copies, unusable vectors and those of chunks that no longer exist are left
    behind.  Returns the new store with the column ``reused``.
    """
    key = ["source", "page", "chunk_no"]
    first = store.where(V.sound()).groupBy(*key).agg(F.min("vec_id").alias("vec_id"))
    chosen = chunks.select(*key).join(first, key).select("vec_id")
    reused = store.join(chosen, "vec_id", "left_semi").withColumn("reused", F.lit(True))
    made = new_vectors(chunks.join(first, key, "left_anti"), model).withColumn("reused", F.lit(False))
    reused.select(*made.columns).unionByName(made).write.parquet(path)
    return chunks.sparkSession.read.parquet(path)


def vector_store_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One good vector per current chunk; vec_id is null where the chunk was embedded anew."""
    c = Corpus(spark, tables_dir)
    store = refresh_vectors(c.chunks, c.vectors, f"{c.run}/refreshed_vectors")
    return store.select("source", "page", "chunk_no", F.when(F.col("reused"), F.col("vec_id")).alias("vec_id"), "reused")


def search_by_text(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, model=None) -> DataFrame:
    """The k nearest chunks of each question text, both embedded by ``model``.

    By default the model is learned from the chunks.  Chunk vectors are stored once, numbered in corpus order, which decides ties.
    Blank questions have no rows.
    """
    c = Corpus(spark, tables_dir)
    model = model or corpus_model(c)
    in_order = c.chunks.orderBy(*D.CORPUS_ORDER).withColumn("vec_id", F.monotonically_increasing_id())
    chunks = c._materialize(in_order.withColumn("embedding", embed_column(F.col("text"), model)).drop("text"), "chunk_vectors")
    asked = c.questions.where(~F.coalesce(F.col("question").rlike(r"^(?U)\s*$"), F.lit(True)))
    questions = c._materialize(asked.select("query_id", embed_column(F.col("question"), model).alias("embedding")), "question_vectors")
    nearest = V.exact_topk(questions, chunks, k)
    return nearest.join(chunks.drop("embedding"), "vec_id").select("query_id", "rank", "source", "page", "chunk_no", "distance")


def pdf_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every page of the uploaded PDF files; unreadable files are written to a quarantine table."""
    c = Corpus(spark, tables_dir)
    read = c._materialize(D.read_pdf_files(c.table("pdf_files")), "pdf_texts")
    read.where("pages is null").select("file_id", "source", "problem").write.parquet(f"{c.run}/quarantine")
    return read.select("file_id", "source", F.posexplode("pages").alias("page", "text"))


def vector_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return V.vector_problems(c.vectors, c.chunks)


def embed_chunks(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Vectors of every chunk and every question text, from ``model`` or one learned from the chunks."""
    c = Corpus(spark, tables_dir)
    model = model or corpus_model(c)
    chunk_vecs = c.chunks.select(
        F.lit("chunk").alias("item"), F.lit(None).cast("long").alias("query_id"),
        "source", "page", "chunk_no", embed_column(F.col("text"), model).alias("embedding"))
    question_vecs = c.questions.select(
        F.lit("question").alias("item"), "query_id", F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("chunk_no"),
        embed_column(F.col("question"), model).alias("embedding"))
    return chunk_vecs.unionByName(question_vecs)


def bm25_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return X.bm25_scores(c.questions, c.index).select("query_id", "source", "page", "chunk_no", "score")


def bm25_topk(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    return Corpus(spark, tables_dir).lexical(k).select("query_id", "rank", "source", "page", "chunk_no", "score")


def dense_topk(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    return Corpus(spark, tables_dir).dense(k)


def ann_dense_topk(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return V.approx_topk(c.questions, c.vectors, k)


def resolve_chunks(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    return Corpus(spark, tables_dir).resolved(k).select("query_id", "dense_rank", *CHUNK_OUT)


def rrf_fuse(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    return Corpus(spark, tables_dir).fused(k)


def hybrid_search(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    return Corpus(spark, tables_dir).hybrid(k)


def rerank(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, model=None) -> DataFrame:
    """Hybrid candidates of each question reordered by the relevance model."""
    c = Corpus(spark, tables_dir)
    return RK.rerank(c.hybrid(k), c.questions, c.chunks, c.index, model).drop("text")


def cited_answer(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Each question's answer from its top three hybrid chunks, with page citations."""
    c = Corpus(spark, tables_dir)
    ranked = c.hybrid(k).join(c.chunks.select("source", "page", "chunk_no", "text"),
                              ["source", "page", "chunk_no"], "inner")
    return RK.cited_answers(c.questions, ranked, "fused_rank")


def answer_questions(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, model=None) -> DataFrame:
    """Retrieval job: index, hybrid candidates, rerank only those, write cited answers."""
    c = Corpus(spark, tables_dir)
    index_documents_into(c, f"{c.run}/vector_store")
    candidates = c.hybrid(k)
    reranked = RK.rerank(candidates, c.questions, c.chunks, c.index, model)
    answers = RK.cited_answers(c.questions, reranked, "rerank_rank")
    cands = RK.candidate_lists(candidates, "fused_rank")
    out = (
        answers.join(cands, "query_id", "left")
        .select("query_id",
                F.coalesce("refs", F.array().cast("array<struct<source:string,page:int,chunk_no:int>>"))
                .alias("candidates"),
                "sources", "answer")
    )
    return c._materialize(out, "answers")

