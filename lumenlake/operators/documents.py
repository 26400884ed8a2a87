"""Document files to pages and chunks, and audits of the chunk table.

Pages come from splitting on form feeds with built-ins.  Chunking is the one
Python step: an Arrow-batched pandas UDF maps each page's text to its list of
chunks, and ``posexplode`` numbers them, so Spark partitions the work by page.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.functions.pdf import DamagedPdf, page_texts
from lumenlake.functions.textsplit import CHUNK_OVERLAP, CHUNK_SIZE, split_text
from lumenlake.session import spread, stored

CHUNK_KEY = ["source", "page", "chunk_no"]
# Corpus order of chunks: file, then page, then chunk.
CORPUS_ORDER = ["file_id", "page", "chunk_no"]


def document_pages(files: DataFrame) -> DataFrame:
    """One row per page: content split at every form feed, pages from 0."""
    return files.where(F.col("content").isNotNull()).select(
        "file_id", "source",
        F.posexplode(F.split(F.col("content"), "\f", -1)).alias("page", "text"),
    )


def read_pdf_files(files: DataFrame, extract: Callable[[bytes], list[str]] = page_texts) -> DataFrame:
    """Page texts of each PDF file: file_id, source, pages and problem.

    ``pages`` is null, and ``problem`` says why, for missing, damaged and other
    files.  ``extract`` gives a file's page texts, or raises :class:`DamagedPdf`.
    """
    @F.pandas_udf("pages array<string>, problem string")
    def read(contents: pd.Series) -> pd.DataFrame:
        rows = []
        for content in contents:
            try:
                rows.append((extract(content or b""), None))
            except DamagedPdf as error:
                rows.append((None, str(error)))
        return pd.DataFrame(rows, columns=["pages", "problem"])

    return spread(files.select("file_id", "source", "content")).select("file_id", "source", read("content").alias("r")).select("file_id", "source", "r.pages", "r.problem")


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files whose content could not be extracted (null), for quarantine."""
    return files.where(F.col("content").isNull()).select("file_id", "source", "modified_at")


def _chunker(size: int, overlap: int):
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def chunk_text(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: split_text(t, size, overlap))
    return chunk_text


def chunk_pages(pages: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Chunks of every page with ``file_id``, ``source``, ``page``, ``chunk_no``, ``text``."""
    chunked = spread(pages).select(
        "file_id", "source", "page", _chunker(size, overlap)(F.col("text")).alias("chunks"))
    return chunked.select(
        "file_id", "source", "page", F.posexplode("chunks").alias("chunk_no", "text"))


def chunk_documents(files: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Chunks of all readable files."""
    return chunk_pages(document_pages(files), size, overlap)


def corpus_counts(files: DataFrame, chunks: DataFrame | None = None) -> DataFrame:
    """Per file: pages, blank pages and chunks (zero for unreadable files)."""
    pages = document_pages(files)
    per_file_pages = pages.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("text").rlike(r"^(?U)\s*$")).alias("empty_pages"),
    )
    chunks = chunks if chunks is not None else chunk_pages(pages)
    per_file_chunks = chunks.groupBy("file_id").agg(F.count(F.lit(1)).alias("chunks"))
    return (
        files.select("file_id", "source")
        .join(per_file_pages, "file_id", "left")
        .join(per_file_chunks, "file_id", "left")
        .select(
            "file_id", "source",
            F.coalesce("pages", F.lit(0)).alias("pages"),
            F.coalesce("empty_pages", F.lit(0)).alias("empty_pages"),
            F.coalesce("chunks", F.lit(0)).alias("chunks"),
        )
    )


def duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks whose exact text appeared earlier in corpus order, with that first chunk.

    Texts are reduced to their first chunk and copy count map-side; only texts
    with copies join back.  They are stored before, which lets Spark split the
    chunks of a boilerplate text that many files share.
    """
    first = F.min(F.struct(*[F.col(c) for c in CORPUS_ORDER], F.col("source"))).alias("first")
    groups = stored(chunks.groupBy("text").agg(first, F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated_texts")
    joined = chunks.alias("c").join(groups.alias("g"), F.col("c.text") == F.col("g.text"), "inner")
    is_first = (
        (F.col("c.file_id") == F.col("g.first.file_id"))
        & (F.col("c.page") == F.col("g.first.page"))
        & (F.col("c.chunk_no") == F.col("g.first.chunk_no"))
    )
    return joined.where(~is_first).select(
        F.col("c.source").alias("source"), F.col("c.page").alias("page"), F.col("c.chunk_no").alias("chunk_no"),
        F.col("g.first.source").alias("first_source"), F.col("g.first.page").alias("first_page"),
        F.col("g.first.chunk_no").alias("first_chunk_no"),
    )
