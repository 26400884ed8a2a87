"""Fixed-length training sequences by best-fit-decreasing packing, as id matrices.

Every document becomes token ids and an end-of-document id.  Documents longer
than a sequence are split into full sequences and a remainder; pieces are then
placed, longest first, in the open sequence with the least space that still
holds them.  A segment tree over free space finds that sequence in a number of
steps that depends on the sequence length alone.

Packing runs within each input partition, over blocks of a few thousand
sequences: token ids are never shuffled, memory is bounded, and a block that
large leaves next to no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lumenlake.llm.common import texts_by_id
from lumenlake.llm.tokens import read_tokenizer, token_blocks
from lumenlake.session import read_table

SEQUENCE_TOKENS = 2048
PADDING = 0
ROWS_PER_BATCH = 256
SCHEMA = ("sequence_id long, n_tokens int, doc_ids array<long>, doc_starts array<long>, cu_seqlens array<int>, "
          "input_ids binary, position_ids binary")


class FreeSpace:
    """Segment tree over amounts of free space, counting the open sequences with each."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def change(self, space: int, by: int) -> None:
        node = self.leaves + space
        while node:
            self.counts[node] += by
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The smallest free space of at least ``length``."""
        node, counts = self.leaves + length, self.counts
        if counts[node]:
            return length
        while node > 1:
            if not node & 1 and counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if counts[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def best_fit(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of at most ``size`` tokens as lists of (document, start, length)."""
    pieces = [(min(size, n - start), i, start) for i, n in enumerate(lengths) for start in range(0, n, size)]
    pieces.sort(key=lambda p: -p[0])
    sequences, tree, open_by_space = [], FreeSpace(size), [[] for _ in range(size + 1)]
    for length, i, start in pieces:
        space = tree.tightest(length)
        if space is None:
            space, sequence = size, []
            sequences.append(sequence)
        else:
            tree.change(space, -1)
            sequence = open_by_space[space].pop()
        sequence.append((i, start, length))
        if space > length:
            tree.change(space - length, 1)
            open_by_space[space - length].append(sequence)
    return sequences


def pack_matrices(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, padding: int = PADDING) -> DataFrame:
    """Pack all documents into rows of a token matrix.

    Returns one row per sequence: sequence_id; n_tokens without padding; for
    each document piece its doc_ids and doc_starts (ids of the document before
    it) entry; cu_seqlens, the pieces' bounds in the sequence from 0 to
    n_tokens; input_ids, ``size`` ids; position_ids, which restart at 0 with
    each piece and in the padding.  Both id columns hold little-endian unsigned
    32-bit numbers, so joining them gives a matrix of ``size`` columns.

    Each id of each document lies in exactly one piece.  Null and empty texts
    are documents of one end-of-document id; repeated rows are packed each; a
    null doc_id is kept.  Other columns of ``docs`` are ignored.
    """
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        names = ["sequence_id", "n_tokens", "doc_ids", "doc_starts", "cu_seqlens", "input_ids", "position_ids"]
        types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        counter = np.arange(size, dtype="<u4").tobytes()
        for block in token_blocks(batches, definition):
            sequences = best_fit([len(ids) // 4 for _, ids in block], size)
            for first in range(0, len(sequences), ROWS_PER_BATCH):
                rows = []
                for sequence in sequences[first:first + ROWS_PER_BATCH]:
                    bounds = [0]
                    for _, _, length in sequence:
                        bounds.append(bounds[-1] + length)
                    spare = size - bounds[-1]
                    rows.append((
                        number, bounds[-1], [block[i][0] for i, _, _ in sequence], [start for _, start, _ in sequence], bounds,
                        b"".join(block[i][1][4 * start:4 * (start + n)] for i, start, n in sequence) + np.full(spare, padding, "<u4").tobytes(),
                        b"".join(counter[:4 * n] for _, _, n in sequence) + counter[:4 * spare],
                    ))
                    number += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return texts_by_id(docs).mapInArrow(run, SCHEMA)


def document_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 2048 tokens."""
    return pack_matrices(read_table(spark, tables_dir, "documents"))
