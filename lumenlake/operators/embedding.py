"""Text to 384-dimensional vectors.

Embedding runs on executors in Arrow batches.  The model is a plug-in: any
function mapping a pandas Series of texts to an (n, 384) array.  The default
is a deterministic hashed bag of words (signed feature hashing of the BM25
tokens, then unit length), which needs no model files; it carries lexical
similarity only and stands in where no sentence-embedding model is installed.
"""

from __future__ import annotations

import re
from typing import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIM = 384
_SPLIT = re.compile(r"[\s\x1c-\x1f]+")


def hashed_bag_of_words(texts: pd.Series, dim: int = DIM) -> np.ndarray:
    """Signed hashing of lower-cased white-space tokens into ``dim`` buckets, unit length."""
    out = np.zeros((len(texts), dim), dtype=np.float64)
    for i, text in enumerate(texts):
        if not isinstance(text, str):
            continue
        for tok in _SPLIT.split(text.lower()):
            if not tok:
                continue
            h = xxhash.xxh64_intdigest(tok)
            out[i, h % dim] += 1.0 if (h >> 63) == 0 else -1.0
        if not out[i].any() and text.strip():  # its words cancel out
            out[i, xxhash.xxh64_intdigest(" ".join(text.lower().split())) % dim] = 1.0
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


def embedder(model: Callable[[pd.Series], np.ndarray] | None = None):
    """A pandas UDF mapping a text column to ``array<float>`` vectors."""
    fn = model or hashed_bag_of_words

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(texts: pd.Series) -> pd.Series:
        vectors = np.asarray(fn(texts), dtype=np.float32)
        return pd.Series(list(vectors))
    return embed


def embed_column(text: Column, model: Callable[[pd.Series], np.ndarray] | None = None) -> Column:
    """Vector of each text, by ``model`` or the hashed default."""
    return embedder(model)(text)
