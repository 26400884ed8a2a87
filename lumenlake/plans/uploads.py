"""A document index that follows a folder of uploaded PDF and text files."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.functions.pdf import page_texts
from lumenlake.operators import documents as D
from lumenlake.operators import lexical as X
from lumenlake.plans.retrieval import new_vectors
from lumenlake.session import use_utc
from lumenlake.sources.store import Table, path_exists

FILES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("run", T.IntegerType()),
])
CHUNKS_SCHEMA = "file_id long, source string, page int, chunk_no int, text string, run int"


def _full_path(spark: SparkSession, folder: str) -> str:
    """The folder as Spark names it in the paths of its files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _literal(path: str) -> str:
    """A path whose brackets, stars and question marks Spark takes as they are."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def read_files(spark: SparkSession, folder: str, names: list[str], extract: Callable[[bytes], list[str]] = page_texts) -> DataFrame:
    """(file_id, source, pages, problem) of the named files of a folder; no other file is opened."""
    root = _full_path(spark, folder)
    source = F.substring("path", len(root) + 2, 1 << 20)
    files = spark.read.format("binaryFile").load([_literal(f"{root}/{name}") for name in names]).select(F.xxhash64(source).alias("file_id"), source.alias("source"), "content")
    is_pdf, text = F.lower("source").endswith(".pdf"), F.col("content").cast("string")
    valid = F.is_valid_utf8(text)
    texts = files.where(~is_pdf).select("file_id", "source", F.when(valid, F.split(text, "\f", -1)).alias("pages"), F.when(~valid, "not UTF-8 text").alias("problem"))
    return texts.unionByName(D.read_pdf_files(files.where(is_pdf), extract))


class UploadIndex:
    """Chunks, term statistics and vectors of the files in a folder, kept in ``path`` from run to run.

    A run reads the files that are new or have another time or size, and stores
    their chunks and vectors as its own part.  The list of files says which run
    read each file last; what other runs stored of it no longer counts.  The list
    is written last, so a run that was cut off is simply made again.
    """

    def __init__(self, spark: SparkSession, path: str):
        use_utc(spark)
        self.spark, self.path = spark, path.rstrip("/")
        self.files = Table(spark, f"{self.path}/files", FILES_SCHEMA)

    def _current(self, name: str, schema: str, files: DataFrame) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/{name}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        return rows.join(files.select(F.col("file").alias("source"), "run"), ["source", "run"], "left_semi")

    def chunks(self) -> DataFrame:
        """file_id, source, page, chunk_no, text and run of each current chunk."""
        return self._current("chunks", CHUNKS_SCHEMA, self.files.read())

    def vectors(self) -> DataFrame:
        """One vector for each current chunk."""
        return self._current("vectors", "vec_id long, source string, page int, chunk_no int, model string, embedding array<float>, run int", self.files.read())

    def update(self, folder: str, extract: Callable[[bytes], list[str]] = page_texts, model=None) -> list[str]:
        """Bring the index in line with the folder; returns the files that were read.

        Unreadable files are listed in ``quarantine`` and not tried again until
        they change.  Spark leaves out files without content, so they count as
        deleted.  If nothing has changed, nothing is written.
        """
        root, known, run = _full_path(self.spark, folder), self.files.read(), self.files.next_version()
        # Without the content column, Spark lists files but opens none.
        there = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(_literal(root)).select(
            F.substring("path", len(root) + 2, 1 << 20).alias("file"), F.col("modificationTime").alias("modified_at"), "length")
        listed = there.join(known, ["file", "modified_at", "length"], "left").withColumn("run", F.coalesce("run", F.lit(run)))
        # Spark keeps the list of a source's files on the driver, so these names fit there, too.
        changed = sorted(r.file for r in listed.where(F.col("run") == run).select("file").collect())
        gone = known.join(there, "file", "left_anti").limit(1).count()
        if not changed and not gone:
            return []
        if changed:
            part = f"run={run}"
            read_files(self.spark, folder, changed, extract).write.mode("overwrite").parquet(f"{self.path}/pages/{part}")
            read = self.spark.read.parquet(f"{self.path}/pages/{part}")
            read.where("pages is null").select("source", "problem").write.mode("overwrite").parquet(f"{self.path}/quarantine/{part}")
            D.chunk_pages(read.select("file_id", "source", F.posexplode("pages").alias("page", "text"))).write.mode("overwrite").parquet(f"{self.path}/chunks/{part}")
            new_vectors(self.spark.read.parquet(f"{self.path}/chunks/{part}"), model).write.mode("overwrite").parquet(f"{self.path}/vectors/{part}")

        def keep(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{self.path}/terms/run={run}/{name}")
            return self.spark.read.parquet(f"{self.path}/terms/run={run}/{name}")

        files = keep(listed, "files")
        X.build_index(self._current("chunks", CHUNKS_SCHEMA, files).drop("run"), keep)
        self.files.overwrite(files.select(*FILES_SCHEMA.fieldNames()), run)
        return changed
