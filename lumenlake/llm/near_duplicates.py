"""Near-duplicate documents: SimHash fingerprints joined on Golay-code keys.

A fingerprint is a 64-bit majority vote over word shingles, and two documents
are linked when their fingerprints differ in at most two bits.  Finding such
pairs takes three steps, none of which compares all members of a group:

1. **Keys.** Cut 63 of the 64 bits into three segments.  Two errors leave at
   least one segment untouched, so its 21 bits are compared exactly.  The 23
   bits beside it may hold both errors; they are decoded with the binary Golay
   code, which has one codeword within three bits of any word.  Decoding the
   word and its 23 single-bit variants gives one or six codeword indices, and
   words at most two bits apart always have one in common.
2. **Join.** Fingerprints that share no key with another one have no
   neighbour and are set aside.
3. **Verify.** Fingerprints differ in at most two bits exactly when some word is
   at most one bit from both.  Each candidate is listed under its 65 such words
   and linked to the smallest fingerprint there, so a link is exact and a group
   of thousands of near copies costs 65 rows a member, not a row a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.llm.common import stored, text_slices, texts_by_id
from lumenlake.llm.components import connected_components
from lumenlake.session import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
GOLAY_POLYNOMIAL = 0b101011100011  # generator of the perfect [23, 12] code


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 if it has no word."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    n = min(words, len(tokens))
    shingles = zip(*(tokens[i:] for i in range(n)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        votes += np.unpackbits(hashes[part:part + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Parity of each 12-bit message, and the error that each 11-bit syndrome points to."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_POLYNOMIAL << (bit - 11)
        return word

    parity = np.array([remainder(m << 11) for m in range(4096)], np.int64)
    single = [1 << i for i in range(23)]
    errors = np.zeros(2048, np.int64)
    for i, a in enumerate(single):
        errors[remainder(a)] = a
        for j, b in enumerate(single[:i]):
            errors[remainder(a | b)] = a | b
            for c in single[:j]:
                errors[remainder(a | b | c)] = a | b | c
    return parity, errors


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned 64-bit fingerprints: (row numbers, keys)."""
    parity, errors = _golay_tables()
    flips = np.array([0] + [1 << i for i in range(23)], np.int64)
    rows, keys = [], []
    for segment in range(3):
        turn = np.uint64(21 * segment)
        turned = prints if not segment else (prints << turn) | (prints >> (np.uint64(64) - turn))
        exact = (turned >> np.uint64(43)).astype(np.int64)
        words = (turned >> np.uint64(20)).astype(np.int64)[:, None] & (1 << 23) - 1 ^ flips
        index = (words ^ errors[parity[words >> 11] ^ words & 2047]) >> 11
        index.sort(axis=1)
        first = np.ones(index.shape, bool)
        first[:, 1:] = index[:, 1:] != index[:, :-1]
        row, column = np.nonzero(first)
        rows.append(row)
        keys.append((segment << 33 | exact[row] << 12) + index[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print: long) for every row of ``docs``; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            values = np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values)], ["doc_id", "print"])

    return texts_by_id(docs).mapInArrow(run, "doc_id long, print long")


def _keyed(prints: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = golay_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(values[rows]), pa.array(keys)], ["print", "key"])

    return prints.mapInArrow(run, "print long, key long")


def linked_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values at most two bits apart."""
    keyed = _keyed(prints)
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    near = keyed.join(shared, "key", "left_semi").select("print").distinct()
    bits = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    around = near.select("print", F.explode(bits).alias("bit")).select("print", F.col("print").bitwiseXOR(F.col("bit")).alias("middle"))
    met = around.groupBy("middle").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return met.select(F.explode("prints").alias("a"), F.array_min("prints").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most two bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group (its own if it is alone).
    Null and blank texts have fingerprint 0 and group like any other; rows with
    a null doc_id belong to a group but never name it.  Other columns of
    ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("low")), "distinct_prints")
    roots = connected_components(linked_prints(distinct.select("print")))
    rooted = distinct.join(roots, distinct.print == roots.node, "left").select("print", "low", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    All columns stay.  Repeats of that row go too.  Rows without a doc_id cannot
    stand for a group or be dropped for one; only exact repeats of their text go.
    """
    groups = near_duplicates(docs, words)
    first = groups.where("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["kept"]), "left_semi").dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
