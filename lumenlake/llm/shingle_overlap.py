"""Near-duplicate documents by shared word pairs: a join on MinHash coordinates.

Two documents are linked when the sets of their two-word shingles overlap by
at least 80 per cent.  Each coordinate of a document's signature is made of two
minima of the hashed set, so unrelated documents hardly ever agree in one, while
linked ones agree in more than half of them.

1. **Lists.** Every distinct set is posted under its coordinate-value pairs.
   Lists with one entry link nothing; sets with fewer longer lists than the
   match threshold have no partner.  Both are set aside.
2. **First links.** Each list names its most central set, the one whose lists
   are the longest.  A set that meets the same central one in enough lists is
   compared with it.  This joins groups of thousands of copies without looking
   at the pairs inside.
3. **All other links.** Of each set's lists, the longest are skipped, one fewer
   than the threshold: sets that agree often enough still meet in a shorter
   one.  Where different groups meet, the sets outside the largest one need more
   comparisons.  Two sets can only be linked if they share one of the rarest
   shingles of both, as the others are too few for the overlap.  Such pairs are kept if
   their whole signatures agree often enough.

Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlake.llm.common import stored, text_slices, texts_by_id
from lumenlake.llm.components import connected_components
from lumenlake.session import read_table, spread

SHINGLE_WORDS = 2
OVERLAP_PERCENT = 80
COORDINATES = 32
#: Chance that a pair exactly at the limit agrees in too few coordinates to be compared.
MISS_CHANCE = 1e-6
#: Ids up to this number (8 bytes each) are broadcast when texts are looked up; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def match_threshold(coordinates: int = COORDINATES, percent: int = OVERLAP_PERCENT, miss: float = MISS_CHANCE) -> int:
    """The most matches that a pair with the given overlap reaches but for a chance of ``miss``."""
    agree, below, matches = (percent / 100) ** 2, 0.0, 0
    while True:
        below += comb(coordinates, matches) * agree**matches * (1 - agree) ** (coordinates - matches)
        if below > miss:
            return max(matches, 1)
        matches += 1


class WordHashes(dict):
    """Hash of each word, computed when it is first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str, hashes: dict[bytes, int], words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; of all its words if they are fewer."""
    tokens = text.encode().lower().split()
    values = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    if not tokens:
        return values
    length = min(words, len(tokens))
    mixed = np.full(len(tokens) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ values[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One number per pair of factors, made of the two least products with the set."""
    least = np.array([(shingles * f).min() for f in factors])
    return (least[::2] * np.uint64(0x9E3779B97F4A7C15) ^ least[1::2]).view(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 1,024 ranges of hashes holds an odd number of shingles, as 16 numbers of 64 bits.

    Each range that differs between two sets holds a shingle that they don't share.
    """
    return np.packbits(np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=1024).astype(np.uint8) & 1).view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signatures(docs: DataFrame, words: int = SHINGLE_WORDS, coordinates: int = COORDINATES) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature) for every row; the signature of an empty set is null."""
    factors = np.random.default_rng(42).integers(1, 1 << 63, 2 * coordinates, np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            hashes = WordHashes()
            sets = [shingle_set(t, hashes, words) for t in texts]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) for s in sets], pa.binary()),
                pa.array([signature(s, factors) if len(s) else None for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "signature"])

    return texts_by_id(docs).mapInArrow(run, "doc_id long, n_shingles long, set_key binary, signature array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(node, shingles, parities) for the given (node, set_key, low), read again from their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            hashes = WordHashes()
            for text in texts:
                found = shingle_set(text, hashes, words)
                yield pa.RecordBatch.from_arrays([pa.array([_set_key(found)]), pa.array([found.view(np.int64)], pa.list_(pa.int64())), pa.array([parities(found)], pa.list_(pa.int64()))], ["set_key", "shingles", "parities"])

    ids = nodes.select(F.col("low").alias("id")).distinct()
    if nodes.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = texts_by_id(docs).join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    return texts.mapInArrow(run, "set_key binary, shingles array<long>, parities array<long>").join(nodes, "set_key").select("node", "shingles", "parities").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets overlap enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                x, y = one.values.to_numpy(), other.values.to_numpy()
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
    return stored(spread(sides).mapInArrow(run, "a long, b long"), "links")


def _ranges_apart(one: Column, other: Column) -> Column:
    """The number of ranges in which two sets' :func:`parities` differ."""
    differing = F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)


def _sharing_rare_shingles(candidates: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups, one of them ``outside``, that may overlap enough.

    ``candidates`` has node, root, outside, shingles and parities.  If a set of n shingles
    overlaps enough with one of m, they share at least percent * (n + m) /
    (100 + percent).  All of these are as common as their rarest one or more so,
    in both sets, so a shingle with fewer of those behind it links nothing.  They
    differ in (100 - percent) * (n + m) / (100 + percent) at most.  The join itself tests
    that by the parities, as most sets of a large group of loose copies differ in more.
    """
    held = candidates.select("node", "root", "outside", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    holders = stored(held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("n").alias("least_m")).where("holders > 1"), "shingle_holders")
    # Counted from the most common shingle, the rank of each bounds what it can share with its like.
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle"))).cast("long")
    ranked = held.join(holders, "shingle").withColumn("most", (100 + percent) * rank)
    rarest = ranked.where(percent * (F.col("n") + F.col("least_m")) <= F.col("most")).join(candidates.select("node", "parities"), "node")
    rarest = stored(rarest.select("node", "root", "outside", "n", "most", "parities", "shingle"), "rarest_shingles")
    one = rarest.where("outside").select(*[F.col(c).alias(f"one_{c}") for c in ("node", "root", "n", "most", "parities")], "shingle")
    pairs = one.join(rarest, "shingle").where(percent * (F.col("one_n") + F.col("n")) <= F.least("one_most", "most"))
    pairs = pairs.where((F.col("root") != F.col("one_root")) & (~F.col("outside") | (F.col("one_node") < F.col("node"))))
    pairs = pairs.where((100 + percent) * _ranges_apart(F.col("one_parities"), F.col("parities")) <= (100 - percent) * (F.col("one_n") + F.col("n")))
    return pairs.select(F.least("one_node", "node").alias("a"), F.greatest("one_node", "node").alias("b")).distinct()


def linked_sets(nodes: DataFrame, docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = OVERLAP_PERCENT, coordinates: int = COORDINATES) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (node, set_key, low, signature) with enough overlap."""
    least, place = match_threshold(coordinates, percent), ["place", "value"]
    posted = nodes.select("node", F.posexplode("signature").alias(*place))
    lists = stored(posted.groupBy(*place).agg(F.count("*").alias("entries")).where("entries > 1"), "lists")
    met = posted.join(lists, place).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("entries", *place))).alias("lists"))
    met = stored(met.where(F.size("lists") >= least), "met")
    sets = stored(_full_sets(docs, stored(nodes.join(met.select("node"), "node").select("node", "set_key", "low"), "set_ids"), words), "shingle_sets")

    entries = met.select("node", F.expr("aggregate(lists, 0L, (sum, l) -> sum + l.entries)").alias("weight"), F.explode("lists").alias("l")).select("node", "weight", "l.place", "l.value")
    heads = stored(entries.groupBy(*place).agg(F.max(F.struct("weight", "node")).alias("head")).select(*place, F.col("head.node").alias("head")), "heads")
    firsts = entries.join(heads, place).where("node <> head").groupBy("node", "head").count().where(F.col("count") >= least)
    links = _confirmed(stored(firsts.select(F.col("node").alias("a"), F.col("head").alias("b")), "pairs"), sets, percent)

    groups = connected_components(links)
    short = met.select("node", F.explode(F.slice("lists", F.lit(1), F.size("lists") - (least - 1))).alias("l")).select("node", "l.place", "l.value")
    short = stored(short.join(groups, "node", "left").select("node", *place, F.coalesce("root", "node").alias("root")), "short_lists")
    shares = short.groupBy(*place, "root").count().groupBy(*place).agg(F.count("*").alias("groups"), F.max(F.struct("count", "root")).alias("most"))
    mixed = stored(shares.where("groups > 1").select(*place, F.col("most.root").alias("main")), "mixed_lists")
    candidates = short.join(mixed, place).groupBy("node", "root").agg(F.bool_or(F.col("root") != F.col("main")).alias("outside"))
    pairs = _sharing_rare_shingles(stored(candidates.join(sets, "node"), "candidates"), percent)
    marks = stored(nodes.join(met.select("node"), "node").select("node", "signature"), "marks")
    one, other = (marks.select(F.col("node").alias(side), F.col("signature").alias(f"signature_{side}")) for side in "ab")
    matches = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    pairs = stored(pairs.join(one, "a").join(other, "b").where(matches >= least).select("a", "b"), "pairs")
    return links.union(_confirmed(pairs, sets, percent))


def overlapping_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = OVERLAP_PERCENT, coordinates: int = COORDINATES) -> DataFrame:
    """Group documents linked by overlapping shingle sets, over any number of steps.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept, true for the document of that id.
    Rows with equal sets form one group.  Null and blank texts have an empty set
    and each stand alone.  Rows with a null doc_id belong to a group but never
    name it: a group of such rows only has a null component_id and keeps all.
    Other columns of ``docs`` are ignored.
    """
    rows = stored(signatures(docs, words, coordinates), "signatures")
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("low"), F.first("signature").alias("signature"))
    nodes = stored(sets.select(F.monotonically_increasing_id().alias("node"), "*"), "distinct_sets")
    roots = connected_components(linked_sets(nodes, docs, words, percent, coordinates))
    rooted = stored(nodes.join(roots, "node", "left").select("set_key", "low", F.coalesce("root", "node").alias("root")), "rooted_sets")
    groups = stored(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "groups")
    named = stored(rooted.join(groups, "root").select("set_key", "component_id"), "named_sets")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(named, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stored documents that share four fifths of their word pairs."""
    return overlapping_documents(read_table(spark, tables_dir, "documents"))
