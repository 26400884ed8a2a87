"""Packing for several context lengths at once, without padding.

Full windows of the longest context are cut off long documents; what remains of
each document is routed to the shortest context that holds it.  Contexts are
packed from the longest down: each of a context's documents opens a window, and
the gap beside it is filled with documents of shorter contexts, largest first.
Where none fits, the next larger one is cut, so that windows are always full.
Only the last few windows of a block hold less; their lengths are powers of two,
which train without padding as well.

Windows of one context are dealt to step groups of about equal token counts and
attention cost, so that data-parallel workers finish a step together.  Packing
runs within each input partition over bounded blocks; ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.llm.common import texts_by_id
from lumenlake.llm.tokens import read_tokenizer, token_blocks
from lumenlake.session import read_table

CONTEXTS = (2048, 1024, 512, 256)
STEP_TOKENS = 32_768
ROWS_PER_BATCH = 2_000
COLUMNS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "context_length": pa.int32(), "step_group": pa.int64(),
}
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context_length int, step_group long")


class Pieces:
    """Unplaced document pieces by length; a bit mask marks the lengths that occur."""

    def __init__(self):
        self.by_length: dict[int, list[tuple[int, int]]] = {}
        self.mask = 0

    def add(self, length: int, piece: tuple[int, int]) -> None:
        self.by_length.setdefault(length, []).append(piece)
        self.mask |= 1 << length

    def take(self, length: int) -> tuple[int, int]:
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            self.mask ^= 1 << length
        return piece

    def largest(self, most: int) -> int:
        """The greatest length of at most ``most``; 0 if there is none."""
        return max(0, (self.mask & (2 << most) - 1).bit_length() - 1)

    def next_above(self, length: int) -> int:
        """The smallest length over ``length``; 0 if there is none."""
        above = self.mask >> length + 1
        return length + (above & -above).bit_length() if above else 0


def fill_windows(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Full windows as (context length, list of (document, start, length))."""
    longest, windows, pieces = contexts[0], [], Pieces()
    for i, n in enumerate(lengths):
        whole = n - n % longest
        windows += [(longest, [(i, start, longest)]) for start in range(0, whole, longest)]
        if n > whole:
            pieces.add(n - whole, (i, whole))
    for context, shorter in zip(contexts, (*contexts[1:], 0)):
        while (seed := pieces.largest(context)) > shorter:
            window, gap = [(*pieces.take(seed), seed)], context - seed
            while gap and pieces.mask:
                if length := pieces.largest(gap):
                    window.append((*pieces.take(length), length))
                else:
                    length = pieces.next_above(gap)
                    i, start = pieces.take(length)
                    window.append((i, start, gap))
                    pieces.add(length - gap, (i, start + gap))
                    length = gap
                gap -= length
            windows += [(context, window)] if not gap else _in_powers_of_two(window)
    return windows


def _in_powers_of_two(window: list[tuple[int, int, int]]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Cut an unfinished window into windows whose lengths are powers of two."""
    total, parts, rest = sum(n for _, _, n in window), [], window[::-1]
    while total:
        size = room = 1 << total.bit_length() - 1
        part = []
        while room:
            i, start, n = rest.pop()
            part.append((i, start, min(n, room)))
            if n > room:
                rest.append((i, start + room, n - room))
            room -= part[-1][2]
        parts.append((size, part))
        total -= size
    return parts


def step_groups(windows: list[tuple[int, list[tuple[int, int, int]]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group number for each window: one context a group, even in tokens and in attention cost."""
    groups, used, by_context = [0] * len(windows), 0, {}
    for number, (context, _) in enumerate(windows):
        by_context.setdefault(context, []).append(number)
    for context, numbers in by_context.items():
        count = -(-len(numbers) * context // step_tokens)
        numbers.sort(key=lambda w: -sum(n * n for _, _, n in windows[w][1]))
        for turn, number in enumerate(numbers):
            place = turn % (2 * count)
            groups[number] = used + min(place, 2 * count - 1 - place)
        used += count
    return groups


def pack_tiers(docs: DataFrame, tokenizer: str | None = None, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack all documents into full windows of several context lengths.

    Returns one row per document piece: doc_id; start, the document's ids before
    it; length; ids (little-endian unsigned 32-bit numbers); doc_tokens with the
    end-of-document id; sequence_id and the piece's offset there, without gaps
    from 0; context_length of the sequence; step_group.

    ``contexts`` are powers of two in descending order.  Each id lies in exactly
    one piece.  Null and empty texts are documents of one end-of-document id;
    repeated rows are packed each; a null doc_id is kept.  Other columns of
    ``docs`` are ignored.
    """
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = group = TaskContext.get().partitionId() << 40
        for block in token_blocks(batches, definition):
            windows = fill_windows([len(ids) // 4 for _, ids in block], contexts)
            groups, rows = step_groups(windows, step_tokens), []
            for (context, window), own in zip(windows, groups):
                offset = 0
                for i, start, length in window:
                    key, ids = block[i]
                    rows.append((key, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence, offset, context, group + own))
                    offset += length
                sequence += 1
                if len(rows) >= ROWS_PER_BATCH:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)
            group += max(groups) + 1

    return texts_by_id(docs).mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), COLUMNS.values())], list(COLUMNS))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of all stored documents lies, with a checksum of its ids."""
    pieces = pack_tiers(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context_length", "step_group")
