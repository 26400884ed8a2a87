"""Periodic runs: stretches of words that repeat themselves with a fixed period.

Looping generators, copied menus and stuck templates write the same words over
and over.  A run is a stretch at least two periods long that cannot be extended.

The words of many documents are numbered and laid end to end, with a mark of
its own between two documents.  Periods are searched by scale, from one power
of two to the next.  At each scale the words are cut into blocks so short that
every run of such a period holds a whole block and its copy one period later.

* **Seeds.** The sum of squared differences between a block and each place in
  the window after it comes from one convolution, a number-theoretic transform
  in exact integers.  Where it is zero, the block occurs again.
* **Runs.** The distance to that place is a possible period.  It is followed in
  both directions as far as the words agree.

Blocks with words that do not return within the window are not transformed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlake.llm.common import text_slices, texts_by_id

SHORTEST_RUN = 12
GRAM = 4  # words that must return together for a block to be transformed
PRIME, ROOT = 998_244_353, 3  # 119 * 2**23 + 1, with a generator of its units
CHUNK_WORDS = 1 << 20  # words transformed at once
SLICE_BYTES = 4_000_000
HASH_PRIMES = (2_147_483_647, 2_147_483_629)


@lru_cache(maxsize=64)
def _twiddles(size: int, inverse: bool) -> np.ndarray:
    """The first ``size`` / 2 powers of a root of unity of order ``size``."""
    base = pow(ROOT, (PRIME - 1) // size, PRIME)
    if inverse:
        base = pow(base, -1, PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the inverse leaves out the division by the row length."""
    count, size = rows.shape
    prime, done = np.uint64(PRIME), rows.reshape(count, 1, size)
    while done.shape[2] > 1:  # decimation in frequency, each pass writing its halves in final order
        half = done.shape[2] // 2
        low, high = done[:, :, :half], done[:, :, half:]
        total = low + high
        total -= prime * (total >= prime)
        turned = (low + (prime - high)) * _twiddles(2 * half, inverse) % prime
        done = np.concatenate([total, turned], axis=1)
    return done.reshape(count, size)


def block_matches(words: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks at ``starts`` occur again ``low`` to ``high`` - 1 words later: (starts, distances)."""
    size = 1 << (high - low + block - 2).bit_length()
    prime, places, distances = np.uint64(PRIME), [], []
    padded = np.concatenate([words, np.full(high + block, words.max(initial=0) + np.uint64(1))])
    for first in range(0, len(starts), max(1, CHUNK_WORDS // size)):
        part = starts[first:first + max(1, CHUNK_WORDS // size)]
        pattern = np.zeros((len(part), size), np.uint64)
        pattern[:, :block] = padded[part[:, None] + np.arange(block - 1, -1, -1)]
        window = np.zeros((len(part), size), np.uint64)
        window[:, :high - low + block - 1] = padded[part[:, None] + np.arange(low, high + block - 1)]
        product = transform(transform(pattern) * transform(window) % prime, inverse=True)[:, block - 1:block - 1 + high - low]
        squares = np.cumsum(np.pad(window * window % prime, ((0, 0), (1, 0))), axis=1)
        there = (squares[:, block:block + high - low] - squares[:, :high - low]) % prime
        here = (pattern * pattern % prime).sum(axis=1, keepdims=True) % prime
        share = np.uint64(2 * pow(size, -1, PRIME) % PRIME)
        row, distance = np.nonzero((here + there) % prime == product * share % prime)
        places.append(part[row])
        distances.append(distance + low)
    return (np.concatenate(places), np.concatenate(distances)) if places else (starts[:0], starts[:0])


class Agreement:
    """How far the words from two places on, or before them, agree: binary search over hashes of prefixes."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers, self.size = [], [], len(words)
        for prime in HASH_PRIMES:
            powers = np.ones(1, np.uint64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * np.uint64(pow(1_000_003, len(powers), prime)) % np.uint64(prime)])
            terms = (words + np.uint64(1)) * powers[:len(words)] % np.uint64(prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)]))
            self.powers.append(powers)

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(a), bool)
        for prime, sums, powers in zip(HASH_PRIMES, self.sums, self.powers):
            p = np.uint64(prime)
            same &= (sums[a + length] - sums[a]) % p * powers[b - a] % p == (sums[b + length] - sums[b]) % p
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """For places a < b: the number of equal words from them on, or just before them."""
        fits, most = np.zeros(len(a), np.int64), self.size - b if forward else a
        for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            longer = fits + (1 << bit)
            tried = np.nonzero(longer <= most)[0]
            n = longer[tried]
            back = 0 if forward else n
            good = tried[self._equal(a[tried] - back, b[tried] - back, n)]
            fits[good] = longer[good]
        return fits


def _returns(words: np.ndarray) -> np.ndarray:
    """Distance from each place to the next one with the same ``GRAM`` words; the largest number if there is none."""
    grams = np.zeros(max(len(words) - GRAM + 1, 0), np.uint64)
    for i in range(GRAM):
        grams = (grams ^ words[i:i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(31)
    order = np.argsort(grams, kind="stable")
    distance = np.full(len(words), np.iinfo(np.int64).max)
    same = np.nonzero(grams[order[1:]] == grams[order[:-1]])[0]
    distance[order[same]] = order[same + 1] - order[same]
    return distance


def _scales(longest: int) -> Iterator[tuple[int, int, int, int]]:
    """(block length, step between blocks, least and greatest period + 1) for texts of up to ``longest`` words."""
    yield 4, 2, 1, 8
    low = 8
    while 2 * low <= longest:
        yield low // 2, low // 2, low, 2 * low
        low *= 2


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows (start, length, smallest period), by start and period.

    ``longest`` bounds the length of a stretch without a word of its own.
    """
    words, found, agreement = words.astype(np.uint64), np.zeros((0, 3), np.int64), None
    if longest < SHORTEST_RUN:
        return found
    returns = _returns(words)
    for block, step, low, high in _scales(longest):
        starts = np.arange(0, len(words) - block + 1, step)
        near = np.ones(len(starts), bool)
        if block == 4:
            near = returns[starts] < high
        else:
            far = np.concatenate([[0], np.cumsum(returns >= high)])
            near = far[starts + block - GRAM + 1] == far[starts]
        starts = starts[near]
        if len(found) and len(starts):  # a window inside a run of a short period holds that run only
            short = found[found[:, 2] <= block]
            ends = np.maximum.accumulate(short[:, 0] + short[:, 1]) if len(short) else short[:, 0]
            before = np.searchsorted(short[:, 0], starts, "right") - 1
            starts = starts[(before < 0) | (np.append(ends, 0)[before] < starts + high + block)]
        places, periods = block_matches(words, starts, block, low, high)
        if not len(places):
            continue
        agreement = agreement or Agreement(words)
        after = agreement.reach(places, places + periods, True)
        before = agreement.reach(places, places + periods, False)
        runs = np.stack([places - before, before + after + periods, periods], axis=1)
        found = np.concatenate([found, runs[runs[:, 1] >= np.maximum(SHORTEST_RUN, 2 * periods)]])
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        first = np.ones(len(found), bool)
        first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeated_words(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def text_runs(texts: list[str]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of each text and its runs."""
    split = [t.encode().split() for t in texts]
    codes = pd.factorize(np.array([w for words in split for w in words] + [None], object)[:-1])[0]
    sizes = np.array([len(words) for words in split], np.int64)
    ends = np.cumsum(sizes + 1)
    line = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
    marks = np.zeros(len(line), bool)
    marks[ends - 1] = True
    line[~marks], line[marks] = codes, len(codes) + np.arange(len(ends))
    runs = find_runs(line, int(sizes.max(initial=0)))
    owner = np.searchsorted(ends, runs[:, 0], "right")
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, words in enumerate(split):
        own = runs[bounds[i]:bounds[i + 1]].copy()
        own[:, 0] -= ends[i] - sizes[i] - 1
        yield words, own


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find all runs of each text and the text without their repetitions.

    Returns one row per input row: doc_id; runs, an array of (start, length,
    period) in words from 0, by start and period; collapsed_text, the words that
    no run repeats, joined by single spaces.  A run is at least 12 words and two
    of its smallest period long.  Null, empty and short texts have no run;
    repeated rows and null ids are kept.  Other columns of ``docs`` are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, SLICE_BYTES):
            runs, collapsed = [], []
            for words, found in text_runs(texts):
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                if len(found):
                    words = [w for w, again in zip(words, repeated_words(found, len(words)).tolist()) if not again]
                collapsed.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(runs, kind), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed_text"])

    return texts_by_id(docs).mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of runs, the longest one and digests of all runs and of the collapsed text.

    exponent_milli is the length of the longest run in thousandths of its
    period.  Among runs of equal length the first start, then the shortest
    period counts; without a run these four columns are null.
    """
    key = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = periodic_runs(docs).withColumn("top", F.array_min(key))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), (-F.col("top.less")).alias("length"), F.col("top.period").alias("period"),
        F.expr("-1000 * top.less div top.period").alias("exponent_milli"), F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
