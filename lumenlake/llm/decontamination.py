"""Documents that hold passages of a benchmark, found with spaced seeds.

A seed is five words at fixed positions of a six-word span; the position between
them is ignored.  Seeds of benchmark items and documents are hashed and joined,
and each hit is verified: words around it are compared one by one, and a
passage counts if at least 80% of some 13 consecutive words are equal.  The two
masks hit every such passage, wherever two of its words were replaced, which
plain n-grams of that strictness would miss.  In items of ten to twelve words a
third, shorter mask finds what the two would miss.  Items under eight words are
found only as exact sequences of words.

The benchmark is the small side.  It is sent to the tasks in blocks of bounded
size, each joined with all documents in one scan, so documents are never
shuffled and one passage shared by millions of them is no hot key.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.llm.common import keep_rows, text_slices, texts_by_id
from lumenlake.session import read_table

MASKS = ((0, 1, 2, 3, 5), (0, 2, 3, 4, 5))
SHORT_ITEM_MASK, SHORT_ITEM = (0, 1, 4, 5), range(10, 13)
WINDOW_WORDS = 13
EXACT_BELOW = 8  # items of fewer words are compared exactly
REMOVE_FROM = 4  # ordinary prose holds items of fewer words, so they remove no document
#: Scripts written without spaces: each character counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
SHARE_EQUAL = 0.8
BLOCK_WORDS = 1_000_000
PAIRS_AT_ONCE = 100_000
GUARD = 2 * WINDOW_WORDS
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
SCHEMA = "doc_id long, item_id long, first_word long, equal_words int"


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters and digits, and single characters of scripts without spaces."""
    return re.findall(rf"[{UNSPACED}]|[^\W{UNSPACED}]+", text.lower())


def _joined(rows: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in one array with room of value ``gap`` around each, and where each row starts."""
    starts = np.cumsum([GUARD] + [len(r) + GUARD for r in rows])
    flat = np.full(starts[-1], gap, np.int32)
    for start, row in zip(starts, rows):
        flat[start:start + len(row)] = row
    return flat, starts[:-1]


def _seeds(flat: np.ndarray, mask: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of seeds without unknown words, and their hashes."""
    ends = len(flat) - mask[-1]
    known = np.ones(ends, bool)
    for offset in mask:
        known &= flat[offset:ends + offset] >= 0
    at = np.nonzero(known)[0]
    hashes = np.zeros(len(at), np.uint64)
    for offset, multiplier in zip(mask, MULTIPLIERS):
        hashes += (flat[at + offset].astype(np.uint64) + np.uint64(1)) * multiplier
        hashes ^= hashes >> np.uint64(29)
    return at, hashes


class BenchmarkIndex:
    """Seeds of a block of benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int | None, list[str]]]):
        self.vocabulary: dict[str, int] = {}
        self.item_ids = [i for i, _ in items]
        rows = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words], np.int32) for _, words in items]
        self.flat, self.starts = _joined(rows, -2)
        sizes = np.array([len(r) for r in rows])
        self.needed = np.where(sizes < EXACT_BELOW, sizes, np.ceil(SHARE_EQUAL * np.minimum(WINDOW_WORDS, sizes)).astype(int))
        self.seeds, self.exact = [], []
        for mask in (*MASKS, SHORT_ITEM_MASK):
            at, hashes = _seeds(self.flat, mask)
            size = sizes[self._item(at)]
            self._index(self.seeds, mask, at, hashes, size >= EXACT_BELOW if mask in MASKS else np.isin(size, SHORT_ITEM))
        for size in range(1, EXACT_BELOW):
            at, hashes = _seeds(self.flat, range(size))
            self._index(self.exact, range(size), at, hashes, (sizes[self._item(at)] == size) & np.isin(at, self.starts))

    def _item(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, at, "right") - 1

    @staticmethod
    def _index(lists: list, mask: Sequence[int], at: np.ndarray, hashes: np.ndarray, chosen: np.ndarray) -> None:
        if chosen.any():
            at, hashes = at[chosen], hashes[chosen]
            order = np.argsort(hashes, kind="stable")
            lists.append((mask, hashes[order], at[order]))

    def _hits(self, flat: np.ndarray, mask: Sequence[int], hashes: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in the texts and in the items with equal seeds, in blocks."""
        at, own = _seeds(flat, mask)
        low, high = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
        hit = high > low
        at, low, counts = at[hit], low[hit], (high - low)[hit]
        ends = np.cumsum(counts)
        for first in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
            pair = np.arange(first, min(first + PAIRS_AT_ONCE, ends[-1]))
            hit = np.searchsorted(ends, pair, "right")
            yield at[hit], places[low[hit] + pair - (ends - counts)[hit]]

    def overlaps(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """(text number, item number, first word, equal words) of the best overlap of each pair that has one."""
        find = self.vocabulary.get
        rows = [np.array([find(w, -1) for w in words_of(t)], np.int32) for t in texts]
        flat, starts = _joined(rows, -1)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for mask, hashes, places in self.seeds:
            for at, place in self._hits(flat, mask, hashes, places):
                self._verify(flat, starts, at, place, best)
        for mask, hashes, places in self.exact:
            for at, place in self._hits(flat, mask, hashes, places):
                same = (flat[at[:, None] + np.array(mask)] == self.flat[place[:, None] + np.array(mask)]).all(axis=1)
                text, item = np.searchsorted(starts, at[same], "right") - 1, self._item(place[same])
                pairs, first = np.unique(np.stack([text, item]), axis=1, return_index=True)
                for i, j, word in zip(*pairs.tolist(), (at[same] - starts[text])[first].tolist()):
                    best.setdefault((i, j), (len(mask), word))
        return [(i, j, first, equal) for (i, j), (equal, first) in best.items()]

    def _verify(self, flat: np.ndarray, starts: np.ndarray, at: np.ndarray, place: np.ndarray, best: dict) -> None:
        around = np.arange(1 - WINDOW_WORDS, WINDOW_WORDS + MASKS[0][-1])
        equal = np.cumsum(np.pad(flat[at[:, None] + around] == self.flat[place[:, None] + around], ((0, 0), (1, 0))), axis=1, dtype=np.int16)
        sums = equal[:, WINDOW_WORDS:] - equal[:, :-WINDOW_WORDS]
        most, window = sums.max(axis=1), sums.argmax(axis=1)
        item = self._item(place)
        for k in np.nonzero(most >= self.needed[item])[0]:
            text = int(np.searchsorted(starts, at[k], "right")) - 1
            found = (int(most[k]), max(0, int(at[k] + around[0] + window[k] - starts[text])))
            key = (text, int(item[k]))
            if key not in best or (found[0], -found[1]) > (best[key][0], -best[key][1]):
                best[key] = found


def benchmark_indexes(benchmark: DataFrame, block_words: int = BLOCK_WORDS, least_words: int = 1) -> Iterator[BenchmarkIndex]:
    """Index the items of a benchmark that have ``least_words``, in blocks of about ``block_words`` words."""
    block, total = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        words = words_of(row.text)
        if len(words) >= least_words:
            block.append((row.item_id, words))
            total += len(words)
        if total >= block_words:
            yield BenchmarkIndex(block)
            block, total = [], 0
    if block:
        yield BenchmarkIndex(block)


def _shared(spark: SparkSession, index: BenchmarkIndex) -> Broadcast:
    """The index for all tasks, with its class, which executors need not have installed."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(index))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents and the benchmark items of which they hold a passage.

    Returns one row per pair: doc_id, item_id, first_word (number of words before
    the passage) and equal_words (of 13, in its best window).  Null and empty
    texts hold nothing; repeated documents or items give their pair once, and so do
    all documents without an id together; an empty benchmark gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], SCHEMA)
    for index in benchmark_indexes(benchmark, block_words):
        shared = _shared(spark, index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = pickle.loads(shared.value)
            for part, texts in text_slices(batches):
                keys = part.column("doc_id").to_pylist()
                rows = [(keys[i], index.item_ids[j], first, equal) for i, j, first, equal in index.overlaps(texts)]
                if rows:
                    types = pa.int64(), pa.int64(), pa.int64(), pa.int32()
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "item_id", "first_word", "equal_words"])

        found = found.union(texts_by_id(docs).mapInArrow(run, SCHEMA))
    best = F.max(F.struct("equal_words", (-F.col("first_word")).alias("back")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.equal_words")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a passage of ``benchmark``; all columns stay.

    Items of fewer than four words do not count, as any text may hold them.
    """
    for index in benchmark_indexes(benchmark, block_words, REMOVE_FROM):
        shared = _shared(docs.sparkSession, index)

        def judge(shared=shared) -> Callable[[list[str]], list[bool]]:
            index = pickle.loads(shared.value)

            def clean(texts: list[str]) -> list[bool]:
                tainted = {i for i, *_ in index.overlaps(texts)}
                return [i not in tainted for i in range(len(texts))]

            return clean

        docs = keep_rows(docs, judge)
    return docs


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all stored documents."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
