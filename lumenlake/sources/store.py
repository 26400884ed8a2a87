"""Stored tables of files, Parquet by default, with a declared schema.

A table is a folder of versions (``v00001``, ``v00002``, ...).  An overwrite
writes a new version and readers take the newest complete one (with Spark's
``_SUCCESS`` marker), so a table can be replaced by a DataFrame computed
from it and a failed write never exposes half a table.  Appends add files to
the newest version.  Files accept any schema, so names and types are
checked here before every write.  A null in a field declared without nulls
fails the write; other rules on values are left to the quality gate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READING_SCHEMA = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("consumption_kwh", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])


GOLD_SCHEMA = T.StructType([
    T.StructField("building", T.StringType()),
    T.StructField("total_readings", T.LongType()),
    T.StructField("average_consumption", T.DoubleType()),
    T.StructField("total_consumption", T.DoubleType()),
    T.StructField("max_consumption", T.DoubleType()),
    T.StructField("min_consumption", T.DoubleType()),
])


BRONZE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    *[T.StructField(f.name, f.dataType, nullable=False) for f in READING_SCHEMA],
])

LETTERS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("failed_at", T.TimestampType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def with_appended(base: DataFrame, folder: str) -> DataFrame:
    """``base`` and the rows appended to ``folder`` so far, with the columns of ``base``."""
    if not path_exists(base.sparkSession, folder):
        return base
    return base.unionByName(base.sparkSession.read.parquet(folder).select(*base.columns))


class SchemaMismatchError(ValueError):
    """A write whose columns do not match the declared schema."""


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    """Raise unless ``df`` has exactly the declared column names and types."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    extra = sorted(set(have) - set(want))
    missing = sorted(set(want) - set(have))
    wrong = sorted(n for n in set(have) & set(want) if have[n] != want[n])
    if extra or missing or wrong:
        raise SchemaMismatchError(
            f"schema mismatch: extra columns {extra}, missing columns {missing}, "
            f"wrong types {[(n, have[n].simpleString(), want[n].simpleString()) for n in wrong]}")


class Table:
    """A versioned table at ``path`` with a declared schema, stored in any file format of Spark."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = READING_SCHEMA,
                 fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fmt = fmt
        self.options = options or {}

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p, jvm

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return [n for n, complete in self._folders() if complete]

    def next_version(self) -> int:
        """A number that no version has, not even one left by a failed write."""
        return max((n for n, _ in self._folders()), default=0) + 1

    def _folders(self) -> list[tuple[int, bool]]:
        fs, p, jvm = self._fs()
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                out.append((int(name[1:]), fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))))
        return sorted(out)

    def _version_path(self, n: int) -> str:
        return f"{self.path}/v{n:05d}"

    def _write(self, df: DataFrame, mode: str, version: int) -> None:
        rows = df.select(*[F.col(f.name) if f.nullable else F.coalesce(f.name, F.raise_error(F.lit(f"{f.name} is null"))).alias(f.name) for f in self.schema])
        rows.write.format(self.fmt).options(**self.options).mode(mode).save(self._version_path(version))

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        """The newest complete version, with the declared column order."""
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.format(self.fmt).options(**self.options).schema(self.schema).load(self._version_path(vs[-1]))

    def overwrite(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the contents after a schema check; returns the new contents.

        ``version`` may name the new version, as given by :meth:`next_version`.
        """
        check_schema(df, self.schema)
        n = version or self.next_version()
        self._write(df, "errorifexists", n)
        return self.read()

    def append(self, df: DataFrame) -> DataFrame:
        """Add rows after a schema check; a refused append changes nothing."""
        check_schema(df, self.schema)
        vs = self.versions()
        if not vs:
            return self.overwrite(df)
        self._write(df, "append", vs[-1])
        return self.read()

    def update(self, change: Callable[[DataFrame], DataFrame], keys: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the contents by ``change`` of them, which may alter only rows that share a key with ``keys``."""
        return self.overwrite(change(self.read()), version)


def buckets_for(df: DataFrame, rows_each: int = 1_000_000) -> int:
    """Buckets for a table like ``df``: at least four, of about ``rows_each`` rows."""
    return max(4, -(-df.count() // rows_each))


class BucketedTable(Table):
    """A Parquet table in buckets by a hash of its key column, of which an update rewrites only some.

    A version holds the buckets that it wrote; a bucket's rows are those of the
    newest complete version that has it.  Buckets left alone keep their files.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "meter_id", buckets: int = 16, schema: T.StructType = READING_SCHEMA):
        super().__init__(spark, path, schema)
        self.key, self.buckets = key, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _write(self, df: DataFrame, mode: str, version: int, whole: bool = True) -> None:
        rows = df.select(*self.schema.fieldNames(), F.lit("all" if whole else "some").alias("part"), self._bucket().alias("bucket"))
        rows.hint("rebalance", "bucket").write.mode(mode).partitionBy("part", "bucket").parquet(self._version_path(version))

    def bucket_folders(self) -> dict[int, str]:
        """The folder that holds each bucket's current rows."""
        fs, _, jvm = self._fs()
        found: dict[int, str] = {}
        for version in reversed(self.versions()):
            parts = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self._version_path(version))) if s.isDirectory()]
            for status in (s for part in parts for s in fs.listStatus(part)):
                found.setdefault(int(status.getPath().getName().split("=")[1]), status.getPath().toString())
            if not any(part.getName() == "part=some" for part in parts):
                break
        return found

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of the given ones."""
        folders = [f for b, f in self.bucket_folders().items() if buckets is None or b in buckets]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(self, df: DataFrame) -> DataFrame:
        """Add rows after a schema check, rewriting the buckets that they belong to."""
        return self.update(lambda rows: rows.unionByName(df.select(*rows.columns)), df) if self.exists() else self.overwrite(df)

    def update(self, change: Callable[[DataFrame], DataFrame], keys: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the buckets that hold keys of ``keys`` by ``change`` of their rows."""
        touched = {r.bucket for r in keys.select(self._bucket().alias("bucket")).distinct().collect()}
        changed = change(self.read(touched))
        check_schema(changed, self.schema)
        self._write(changed, "errorifexists", version or self.next_version(), whole=False)
        return self.read()
