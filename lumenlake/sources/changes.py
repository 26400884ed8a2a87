"""Batches of changes that are committed at once and merged into a table later.

Rewriting a large table for every small batch takes far longer than the changes
themselves.  A log stores many batches by one write and then commits them one
after another, each by an empty file that names it.  Committed batches count as part
of the table: whoever merges the log into it takes all of them.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.sources.store import path_exists


class ChangeLog:
    """Changes with a ``batch_id``, committed in its order, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _commits(self) -> dict[str, int]:
        """The last committed batch of each write that has one."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits")
        last: dict[str, int] = {}
        if path_exists(self.spark, f"{self.path}/commits"):
            for status in folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder):
                write, batch = status.getPath().getName().split("_")
                last[write] = max(int(batch), last.get(write, int(batch)))
        return last

    def last(self) -> int | None:
        """The last committed batch."""
        return max(self._commits().values(), default=None)

    def commit(self, changes: DataFrame) -> None:
        """Store all batches of ``changes``, then commit each, in ascending order."""
        write = uuid.uuid4().hex
        changes.write.parquet(f"{self.path}/changes/write={write}")
        stored = self.spark.read.schema(changes.schema).parquet(f"{self.path}/changes/write={write}")
        for (batch,) in stored.select("batch_id").distinct().orderBy("batch_id").collect():
            self._mark(write, batch)

    def _mark(self, write: str, batch: int) -> None:
        file = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits/{write}_{batch}")
        file.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(file).close()

    def after(self, batch: int | None) -> DataFrame | None:
        """The changes of all committed batches after ``batch``; None if there are none."""
        writes = {w: last for w, last in self._commits().items() if batch is None or last > batch}
        if not writes:
            return None
        rows = self.spark.read.option("basePath", f"{self.path}/changes").parquet(*[f"{self.path}/changes/write={w}" for w in writes])
        committed = reduce(or_, [(F.col("write") == w) & (F.col("batch_id") <= last) for w, last in writes.items()])
        return rows.where(committed if batch is None else committed & (F.col("batch_id") > batch)).drop("write")
