"""Language identification with error-correcting output codes.

Each language has a binary codeword.  For every bit a logistic classifier over
hashed letter trigrams tells the languages with a 1 from those with a 0, and the
language whose codeword loses least against the predicted bits wins; bits that
were less reliable on held-back rows weigh less.  A wrong bit is thus outvoted,
and a text between two codewords is flagged as ambiguous.

The classifiers are fitted on a bounded sample of labelled documents; texts to
be identified are read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.llm.common import keep_rows, text_slices, texts_by_id
from lumenlake.session import read_table

FEATURES = 2048
SAMPLE_ROWS = 3000
STEPS = 120
CLOSE = 0.1
UNDETERMINED = "und"
#: Lower-case ASCII letters and all bytes of other characters stay, white space becomes a space.
KEPT = bytes(32 if i in b"\t\n\v\f\r " else i | 32 if chr(i).isalpha() and i < 128 else i for i in range(256))
DROPPED = bytes(i for i in range(128) if not chr(i).isalpha() and i not in b"\t\n\v\f\r ")


def features(texts: list[str]) -> np.ndarray:
    """Square roots of hashed trigram counts, scaled to unit length: one row per text."""
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(rows, texts):
        codes = np.frombuffer(b" " + text.lower().encode().translate(KEPT, DROPPED) + b" ", np.uint8).astype(np.uint32)
        if len(codes) > 2:
            hashes = ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)) >> 21
            row += np.sqrt(np.bincount(hashes, minlength=FEATURES))
            row /= np.linalg.norm(row)
    return rows


def codewords(classes: int) -> np.ndarray:
    """A matrix of +1 and -1 with a row for each class and a column for each bit.

    Up to seven classes get every way to part them in two; more get the random
    code, of 200 tried, whose closest rows are farthest apart.
    """
    if classes < 2:
        return np.ones((classes, 0), np.float32)
    if classes <= 7:
        columns = np.arange(1, 1 << classes - 1)
        return np.where(columns >> np.arange(classes)[:, None] & 1, -1, 1).astype(np.float32)
    rng, bits, best = np.random.default_rng(0), int(np.ceil(15 * np.log2(classes))), (-1.0, None)
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.float32), (classes, bits))
        code[0, np.abs(code.sum(axis=0)) == classes] *= -1
        near = (code @ code.T - 2 * bits * np.eye(classes)).max()
        if (bits - near) / 2 > best[0]:
            best = ((bits - near) / 2, code)
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """(language, score from 0 to 1, whether another language is close) for each text."""
        out = []
        for first in range(0, len(texts), 512):
            part = texts[first:first + 512]
            margins = features(part) @ self.weights[:-1] + self.weights[-1]
            losses = np.stack([np.logaddexp(0, -margins * row) @ self.trust for row in self.code], axis=1) if self.languages else np.zeros((len(part), 0))
            chances = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
            chances /= chances.sum(axis=1, keepdims=True)
            for text, row in zip(part, chances):
                if not self.languages or not any(map(str.isalpha, text)):
                    out.append((UNDETERMINED, 0.0, True))
                    continue
                order = np.argsort(-row, kind="stable")
                close = len(row) > 1 and row[order[0]] - row[order[1]] < CLOSE
                out.append((self.languages[order[0]], float(row[order[0]]), bool(close)))
        return out


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, the last one constant, of one logistic classifier for each column of ``y``."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = (y > 0).mean(axis=0).clip(0.01, 0.99)
    balance = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / len(x)
    weights = ahead = np.zeros((x.shape[1], y.shape[1]), np.float32)
    for step in range(STEPS):
        slope = x.T @ (-y * balance / (1 + np.exp(np.clip(y * (x @ ahead), -30, 30)))) + 1e-5 * ahead
        moved = ahead - 4 * slope
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the columns text and lang of ``labelled``.

    About ``sample_rows`` rows are used, spread evenly over the languages and
    chosen by a hash of doc_id; rows without text or lang are ignored.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((FEATURES + 1, 0), np.float32), np.zeros(0))
    bound = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, sample_rows / len(counts) / n))])
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1e6

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.astype(np.float16).tobytes() for r in features(texts)], pa.binary())], ["lang", "row"])

    rows = labelled.where(draw < bound[F.col("lang")]).select("text", "lang").mapInArrow(run, "lang string, row binary").collect()
    rows.sort()
    x = np.frombuffer(b"".join(r.row for r in rows), np.float16).reshape(-1, FEATURES).astype(np.float32)
    code = codewords(len(languages))
    y = code[[languages.index(r.lang) for r in rows]]
    held = np.arange(len(rows)) % 5 == 0
    trial = _logistic(x[~held], y[~held]) if (~held).any() else np.zeros((FEATURES + 1, y.shape[1]), np.float32)
    right = ((x[held] @ trial[:-1] + trial[-1]) * y[held] > 0).mean(axis=0) if held.any() else np.ones(y.shape[1])
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, code, _logistic(x, y), 2 * trust / max(trust.mean(), 0.01) if len(trust) else trust)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row of ``docs``.

    Texts without a letter, null ones among them, are ``und`` with score 0 and
    count as ambiguous.  Only the text is used for a prediction.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            columns = zip(*model.predict(texts))
            types = pa.string(), pa.float64(), pa.bool_()
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns, types)], ["doc_id", "lang_pred", "score", "ambiguous"])

    return texts_by_id(docs).mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without rows whose language is undetermined or ambiguous; all columns stay."""
    def judge() -> Callable[[list[str]], list[bool]]:
        return lambda texts: [not ambiguous for _, _, ambiguous in model.predict(texts)]

    return keep_rows(docs, judge)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all stored documents, learned from those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
