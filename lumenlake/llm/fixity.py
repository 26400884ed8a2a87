"""Fixity audit of archive replicas with Merkle trees.

Records of an archive are hashed and their hashes combined by ranges of offsets,
then ranges by groups of 64, up to one root per archive.  Two replicas are equal
where their roots are; elsewhere only the children of differing nodes are
compared, level by level, down to the records that were changed, lost or added.
Contents are read once to be hashed and never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlake.llm.common import stored

RANGE_BYTES = 1 << 20
CHILDREN = 64


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, hash): one hash for what is stored at each offset.

    An offset should hold one record.  If it holds more, the hash covers their
    number and all their contents in any order, in constant memory.
    """
    content = F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("null"))
    at = records.select(F.col("archive").cast("string"), F.col("offset").cast("long"), content.alias("content"))
    found = at.groupBy("archive", "offset").agg(F.count("*").alias("n"), F.min("content").alias("first"), F.max("content").alias("last"), F.sum(F.xxhash64("content").cast("decimal(20,0)")).cast("string").alias("all"))
    return found.select("archive", "offset", F.when(F.col("n") == 1, F.col("first")).otherwise(F.sha2(F.concat_ws(",", "n", "first", "last", "all"), 256)).alias("hash"))


def _parents(nodes: DataFrame, position: str, size: int) -> DataFrame:
    """Combine nodes whose positions share a multiple of ``size``, in order of position."""
    at = F.floor(F.coalesce(F.col(position), F.lit(-1)) / size).alias("node")
    parts = F.array_sort(F.collect_list(F.struct(F.coalesce(F.col(position), F.lit(-1)).alias("at"), "hash")))
    joined = F.concat_ws(",", F.transform(parts, lambda p: F.concat_ws(":", p["at"], p["hash"])))
    return nodes.groupBy("archive", at).agg(F.sha2(joined, 256).alias("hash"))


def merkle_levels(hashes: DataFrame, height: int, range_bytes: int = RANGE_BYTES) -> list[DataFrame]:
    """Nodes (archive, node, hash) of the trees from the offset ranges up to the roots."""
    levels = [stored(_parents(hashes, "offset", range_bytes), "merkle")]
    for _ in range(height):
        levels.append(stored(_parents(levels[-1], "node", CHILDREN), "merkle"))
    return levels


def _differing(left: DataFrame, right: DataFrame, position: str) -> DataFrame:
    """Positions at which two sides hold different hashes, or only one holds any."""
    a, b = (side.select("archive", position, F.col("hash").alias(name)) for side, name in ((left, "expected"), (right, "found")))
    same = a["archive"].eqNullSafe(b["archive"]) & a[position].eqNullSafe(b[position])
    both = a.join(b, same, "full").where(~F.col("expected").eqNullSafe(F.col("found")))
    return both.select(F.coalesce(a["archive"], b["archive"]).alias("archive"), F.coalesce(a[position], b[position]).alias(position), "expected", "found")


def _below(nodes: DataFrame, position: str, size: int, above: DataFrame) -> DataFrame:
    """Nodes whose parent is listed in ``above``."""
    parent = F.floor(F.coalesce(nodes[position], F.lit(-1)) / size)
    return nodes.join(above, nodes["archive"].eqNullSafe(above["archive"]) & (parent == above["node"]), "left_semi")


def audit_replicas(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records in which ``replica`` differs from ``original``.

    Both have the columns archive, offset (of the record in the archive, in
    bytes) and content.  Returns archive, offset, damage (``changed``,
    ``missing`` or ``added``) and the two hashes.  A null archive or offset is a
    place of its own; null and empty contents differ; a record stored more often
    in one replica counts as changed.  Equal or empty tables give no rows.
    """
    hashes = [stored(record_hashes(side), "record_hashes") for side in (original, replica)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in hashes) // range_bytes
    height = 1
    while last >= CHILDREN:
        last, height = last // CHILDREN, height + 1
    trees = [merkle_levels(side, height, range_bytes) for side in hashes]
    suspects = _differing(trees[0][-1], trees[1][-1], "node")
    for level in range(height - 1, -1, -1):
        suspects = _differing(*(_below(tree[level], "node", CHILDREN, suspects) for tree in trees), "node")
    damaged = _differing(*(_below(side, "offset", range_bytes, suspects) for side in hashes), "offset")
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return damaged.select("archive", "offset", damage.alias("damage"), "expected", "found")
