"""Word vectors learned from a corpus, and texts embedded with them.

Words that occur in the same texts get similar vectors, so texts on one topic
are close even if they share no word.  Each word has a random code of few
signed coordinates; its context vector is the sum of the codes of all words it
occurs with, rare ones weighing more.  This is a random projection of the table
of words that occur together, made in one pass and without holding that table.

The vocabulary is bounded: words beyond it, or unknown ones, keep their code.
The learned table can be stored and used for later texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlake.operators.embedding import DIM
from lumenlake.session import spread

VOCABULARY = 20_000  # most frequent words with a context vector: 31 MB in single precision
CODE_SIZE = 8
OWN_CODE = 0.7  # weight of a word's code beside its context, which tells it from its neighbours
SCHEMA = "word string, weight double, context array<float>"


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return re.findall(r"\w+", text.lower()) if isinstance(text, str) else []


def word_code(word: str, dim: int = DIM) -> np.ndarray:
    """A word's random code of unit length: a few coordinates with random signs."""
    code = np.zeros(dim, np.float32)
    for seed in range(CODE_SIZE):
        h = xxhash.xxh64_intdigest(word, seed)
        code[h % dim] += 1 if h >> 63 else -1
    size = np.linalg.norm(code)
    if size == 0:
        code[xxhash.xxh64_intdigest(word) % dim] = size = 1
    return code / size


def _unit(rows: np.ndarray) -> np.ndarray:
    sizes = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, sizes, out=np.zeros_like(rows), where=sizes > 1e-9)


def learn_word_vectors(texts: DataFrame, vocabulary: int = VOCABULARY) -> DataFrame:
    """(word, weight, context) for the most frequent words of the column ``text``.

    weight falls with the share of texts that hold the word.  Null and empty
    texts teach nothing; an empty corpus gives an empty table.
    """
    texts = spread(texts.select("text"))
    listed = texts.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]++"), F.lit(0)))).alias("word"))
    frequent = listed.groupBy("word").count().orderBy(F.desc("count"), "word").limit(vocabulary).collect()
    total = max((r["count"] for r in frequent), default=1)
    weights = {r["word"]: float(np.log1p(total / r["count"])) for r in frequent}

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {word: i for i, word in enumerate(weights)}
        codes = np.array([weight * word_code(word) for word, weight in weights.items()], np.float32).reshape(-1, DIM)
        sums, seen = np.zeros_like(codes), np.zeros(len(codes), bool)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                own = np.array(sorted({number[w] for w in words_of(text) if w in number}), np.int64)
                sums[own] += codes[own].sum(axis=0) - codes[own]
                seen[own] = True
        words, at = list(weights), np.nonzero(seen)[0]
        for first in range(0, len(at), 1000):
            part = at[first:first + 1000]
            yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in part]), pa.array(list(sums[part].astype(np.float64)), pa.list_(pa.float64()))], ["word", "context"])

    partial = texts.mapInArrow(contexts, "word string, context array<double>")
    vectors = partial.groupBy("word").agg(Summarizer.sum(array_to_vector("context")).alias("sum")).select("word", vector_to_array("sum", "float32").alias("context"))
    known = texts.sparkSession.createDataFrame(list(weights.items()), "word string, weight double")
    return known.join(vectors, "word").select("word", "weight", "context")


def text_embedder(word_vectors: DataFrame) -> Callable[[pd.Series], np.ndarray]:
    """A model for ``embed_column`` from a learned table, whose rows are bounded by its vocabulary.

    Every text with a word gets a vector of length 1; others get zeros.
    """
    rows = word_vectors.collect()
    number = {r.word: i for i, r in enumerate(rows)}
    context = _unit(np.array([r.context for r in rows], np.float32).reshape(-1, DIM))
    # What all words have in common says nothing about a text.
    context = _unit(context - context.mean(axis=0)) if len(rows) else context
    weight = np.array([r.weight for r in rows], np.float32)
    unknown = float(weight.max(initial=1.0))

    def embed(texts: pd.Series) -> np.ndarray:
        out = np.zeros((len(texts), DIM))
        codes: dict[str, np.ndarray] = {}
        for i, text in enumerate(texts):
            words = words_of(text)
            for word, times in zip(*np.unique(words, return_counts=True)) if words else ():
                if word not in codes:
                    at = number.get(word)
                    own = word_code(word)
                    codes[word] = unknown * own if at is None else weight[at] * (context[at] + OWN_CODE * own)
                out[i] += np.sqrt(times) * codes[word]
            if words and np.linalg.norm(out[i]) < 1e-6:
                out[i] = word_code(" ".join(sorted(words)))
        return _unit(out)

    return embed
