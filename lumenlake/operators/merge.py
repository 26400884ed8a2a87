"""Upserts into Silver on Parquet, with the semantics of a strict MERGE.

The target table is large and a batch of updates is small, so every join here
streams the target past the (size-checked) batch: the target is never shuffled.
Keys compare exactly and null keys never match.  Two different source rows
for one key that exists in the target make the merge ambiguous: it fails and
nothing changes.  Unmatched source rows are all inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlake.operators.readings import READING_COLUMNS
from lumenlake.plans.sizing import small_enough

# Batches up to this many distinct rows are broadcast to the target's tasks.
BROADCAST_BATCH_ROWS = 2_000_000


class AmbiguousMergeError(RuntimeError):
    """Two different source rows match one target row."""


def _side(df: DataFrame, broadcast: bool) -> DataFrame:
    return F.broadcast(df) if broadcast else df


def ambiguous_keys(target: DataFrame, source: DataFrame, keys: list[str], broadcast: bool) -> DataFrame:
    """Keys given by two or more distinct source rows that exist in the target."""
    multi = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows")).where("source_rows > 1")
    present = target.select(*keys).join(_side(multi.select(*keys), broadcast), keys, "inner")
    return present.distinct()


def merge(target: DataFrame, source: DataFrame, keys: list[str] | None = None,
          check: bool = True, broadcast: bool | None = None) -> DataFrame:
    """Upsert ``source`` into ``target``: update every matching row, insert the rest.

    ``keys`` defaults to ``["meter_id"]``, so one source row rewrites all of a
    meter's readings; pass ``["meter_id", "timestamp"]`` to keep history.
    Exact repeated source rows count once.  Raises :class:`AmbiguousMergeError`
    when ``check`` is on and a target key has two different source rows.
    """
    keys = keys or ["meter_id"]
    target = target.select(*READING_COLUMNS)
    source = source.select(*READING_COLUMNS).distinct()
    if broadcast is None:
        broadcast = small_enough(source, BROADCAST_BATCH_ROWS)
    if check and ambiguous_keys(target, source, keys, broadcast).limit(1).count() > 0:
        raise AmbiguousMergeError(f"two different source rows match one target row on {keys}")
    return _upsert(target, source.withColumn("copies", F.lit(1)), keys, broadcast)


def merge_batches(target: DataFrame, updates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The result of merging all batches of ``updates`` in order, from one pass over ``target``.

    A key ends with the values of its last batch.  If it is new, it has as many
    rows as its first batch gave it.  No batch may be ambiguous; see
    :func:`first_ambiguous_batch`.
    """
    keys = keys or ["meter_id"]
    rows = updates.select("batch_id", *READING_COLUMNS).distinct()
    sizes = rows.groupBy(*keys, "batch_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    spans = sizes.groupBy(*keys).agg(F.min(F.struct("batch_id", "n")).alias("first"), F.max("batch_id").alias("last"))
    copies = F.when(F.col("first.batch_id") < F.col("last"), F.col("first.n")).otherwise(1).alias("copies")
    final = rows.join(spans, keys).where(F.col("batch_id") == F.col("last")).select(*READING_COLUMNS, copies)
    keyless = rows.where(" or ".join(f"{k} is null" for k in keys)).select(*READING_COLUMNS, F.lit(1).alias("copies"))
    source = final.unionByName(keyless)
    return _upsert(target.select(*READING_COLUMNS), source, keys, small_enough(source, BROADCAST_BATCH_ROWS))


def _upsert(target: DataFrame, source: DataFrame, keys: list[str], broadcast: bool) -> DataFrame:
    """Give matching rows the values of ``source``; insert its other rows, each ``copies`` times."""
    values = [c for c in READING_COLUMNS if c not in keys]
    incoming = source.select(*keys, *[F.col(c).alias(f"src_{c}") for c in values]).withColumn(
        "src_hit", F.lit(True))
    updated = target.join(_side(incoming, broadcast), keys, "left").select(
        *[F.col(k) for k in keys],
        *[F.when(F.col("src_hit"), F.col(f"src_{c}")).otherwise(F.col(c)).alias(c) for c in values],
    ).select(*READING_COLUMNS)
    matched = target.select(*keys).join(_side(source.select(*keys).distinct(), broadcast), keys, "inner").distinct()
    inserts = source.join(matched, keys, "left_anti").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*READING_COLUMNS)
    return updated.unionByName(inserts)


def ambiguity_report(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Per (batch_id, meter_id) given more than once: rows, distinct rows, target rows."""
    per_key = (
        updates.groupBy("batch_id", "meter_id")
        .agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.count_distinct(F.struct(*READING_COLUMNS)).alias("distinct_rows"),
        )
        .where("source_rows >= 2")
    )
    in_target = target.groupBy("meter_id").agg(F.count(F.lit(1)).alias("target_rows"))
    return per_key.join(in_target, "meter_id", "left").select(
        "batch_id", "meter_id", "source_rows", "distinct_rows",
        F.coalesce(F.col("target_rows"), F.lit(0)).alias("target_rows"),
    )


def first_ambiguous_batch(target: DataFrame, updates: DataFrame, keys: list[str] | None = None) -> int | None:
    """The first batch a strict merge in batch order would refuse, or None.

    A batch is refused when a key it gives with two different rows already
    exists: in the target, or inserted or updated by an earlier batch.  One
    pass over all batches answers for every batch at once.
    """
    keys = keys or ["meter_id"]
    rows = updates.select("batch_id", *READING_COLUMNS).distinct()
    multi = rows.groupBy("batch_id", *keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    earliest = rows.groupBy(*keys).agg(F.min("batch_id").alias("first_batch"))
    multi_keys = multi.select(*keys).distinct()
    # Only the few keys given twice are looked up, streaming the target past them.
    probe = F.broadcast(multi_keys) if small_enough(multi_keys, BROADCAST_BATCH_ROWS) else multi_keys
    in_target = target.select(*keys).join(probe, keys, "inner").distinct().withColumn("in_target", F.lit(True))
    bad = (
        multi.join(earliest, keys, "left")
        .join(in_target, keys, "left")
        .where(F.col("in_target").isNotNull() | (F.col("first_batch") < F.col("batch_id")))
    )
    return bad.agg(F.min("batch_id")).first()[0]
