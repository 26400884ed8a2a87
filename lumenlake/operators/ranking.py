"""Hybrid retrieval: resolve dense hits, fuse rankings, rerank, cite answers.

Everything here works per question on at most a few dozen rows, so the
per-question windows hold bounded groups however many questions there are.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from lumenlake.functions.parsing import with_computed
from lumenlake.operators.lexical import LexicalIndex, question_terms, tokens

RRF_K = 60
CITED = 3
CHUNK_REF = ["source", "page", "chunk_no"]
# The fixed wording of a cited answer.
ANSWER_HEADER = "Based on the retrieved documents:"
QUESTION_LABEL = "Question:"
CONTEXT_LABEL = "Relevant information:"
ANSWER_LABEL = "Answer:"
ANSWER_CLOSING = "The answer is generated from the retrieved energy management documents."


def resolve_chunks(dense: DataFrame, vectors: DataFrame, chunks: DataFrame) -> DataFrame:
    """Dense hits mapped by key to current chunks; stale hits dropped, ranks renumbered."""
    hits = dense.join(vectors.select("vec_id", *CHUNK_REF), "vec_id", "inner")
    live = hits.join(chunks.select("file_id", *CHUNK_REF, "text"), CHUNK_REF, "inner")
    w = Window.partitionBy("query_id").orderBy("rank")
    return live.withColumn("dense_rank", F.row_number().over(w)).select(
        "query_id", "dense_rank", "file_id", *CHUNK_REF, "text")


def rrf_fuse(dense: DataFrame, lexical: DataFrame, k: int = RRF_K) -> DataFrame:
    """Reciprocal rank fusion of a dense and a lexical ranking per question.

    ``dense`` has ``dense_rank`` and ``lexical`` has ``rank``, both from 1.
    Each appearance adds 1 / (k + rank); ties go to the chunk seen first,
    scanning the dense list before the lexical one.
    """
    both = dense.select("query_id", *CHUNK_REF, F.lit(0).alias("list_no"), F.col("dense_rank").alias("r")).unionByName(
        lexical.select("query_id", *CHUNK_REF, F.lit(1).alias("list_no"), F.col("rank").alias("r")))
    fused = both.groupBy("query_id", *CHUNK_REF).agg(
        F.sum(F.lit(1.0) / (F.lit(k) + F.col("r"))).alias("score"),
        F.min(F.struct("list_no", "r")).alias("seen"),
    )
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), "seen")
    return fused.withColumn("fused_rank", F.row_number().over(w)).select(
        "query_id", "fused_rank", *CHUNK_REF, "score")


def with_proximity_scores(pairs: DataFrame, questions: DataFrame, index: LexicalIndex) -> DataFrame:
    """Default relevance: how many of the question's words a chunk holds, and how close together.

    ``rerank_score`` lies between 0 and 1.  It is the share of the question's
    words that the chunk holds, rare words counting more, times the mean of 1 and
    the density of these words in the shortest span that holds each of them once.
    Words that no chunk holds are left out.
    """
    weight = F.log1p(index.stats.select("chunks").scalar() / F.col("df"))
    asked = question_terms(questions).join(index.terms.select("term", weight.alias("weight")), "term")
    asked = asked.groupBy("query_id").agg(F.collect_list(F.struct("term", "weight")).alias("asked"))
    split = with_computed(pairs.join(asked, "query_id", "left"), {"words": tokens(F.col("text"))})
    places = F.transform("asked", lambda a: F.struct(
        a["weight"].alias("weight"), F.array_compact(F.transform("words", lambda word, i: F.when(word == a["term"], i))).alias("places")))
    found = with_computed(split, {"found": F.filter(places, lambda f: F.size(f["places"]) > 0)})

    def span_from(start: Column) -> Column:
        """Words from ``start`` until each found word has come; very many if one doesn't come again."""
        return F.array_max(F.transform("found", lambda f: F.coalesce(F.array_min(F.filter(f["places"], lambda p: p >= start)), F.lit(2**30)))) - start + 1

    def total(weights: str) -> Column:
        return F.aggregate(F.col(weights), F.lit(0.0), lambda sum_, w: sum_ + w)

    density = F.size("found") / F.array_min(F.transform(F.flatten("found.places"), span_from))
    score = F.when(F.size("found") > 0, total("found.weight") / total("asked.weight") * (1 + density) / 2)
    return found.withColumn("rerank_score", F.coalesce(score, F.lit(0.0)))


def model_scorer(predict: Callable[[pd.Series, pd.Series], pd.Series]):
    """Wrap a batch relevance model (questions, texts -> scores) as a pandas UDF."""
    @F.pandas_udf(T.DoubleType())
    def score(questions: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series(predict(questions.fillna(""), texts.fillna("")), dtype="float64")
    return score


def rerank(candidates: DataFrame, questions: DataFrame, chunks: DataFrame, index: LexicalIndex,
           model: Callable[[pd.Series, pd.Series], pd.Series] | None = None) -> DataFrame:
    """Reorder each question's candidates by a relevance model; ties keep fused order.

    Only the candidates are scored, never the corpus.  ``model`` is a batch
    function of question texts and chunk texts; the default scores the question's
    words by rarity and closeness.
    """
    pairs = (
        candidates.join(questions.select("query_id", "question"), "query_id", "left")
        .join(chunks.select(*CHUNK_REF, "text"), CHUNK_REF, "left")
    )
    if model:
        scored = pairs.withColumn("rerank_score", model_scorer(model)(F.col("question"), F.col("text")))
    else:
        scored = with_proximity_scores(pairs, questions, index)
    w = Window.partitionBy("query_id").orderBy(F.desc("rerank_score"), "fused_rank")
    return scored.withColumn("rerank_rank", F.row_number().over(w)).select(
        "query_id", "rerank_rank", *CHUNK_REF, "rerank_score", "fused_rank", "text")


def answer_text(question: Column, context: Column) -> Column:
    """The fixed answer layout around a question and its cited context."""
    return F.concat(
        F.lit("\n" + ANSWER_HEADER + "\n\n" + QUESTION_LABEL + "\n"),
        F.coalesce(question, F.lit("")),
        F.lit("\n\n" + CONTEXT_LABEL + "\n"),
        context,
        F.lit("\n\n" + ANSWER_LABEL + "\n" + ANSWER_CLOSING + "\n"),
    )


def cited_answers(questions: DataFrame, ranked: DataFrame, order_col: str) -> DataFrame:
    """One answer per question from its first three ranked chunks.

    ``ranked`` has ``query_id``, the chunk reference, ``text`` and ``order_col``.
    Questions without hits still get an answer with empty context.
    """
    top = ranked.where(F.col(order_col) <= CITED).groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col(order_col).alias("o"), "source", "page", "chunk_no", "text"))).alias("hits"))
    blocks = F.transform(
        F.col("hits"),
        lambda h, i: F.concat(
            F.lit("[Source "), (i + 1).cast("string"), F.lit(" | page "),
            F.coalesce(h["page"].cast("string"), F.lit("unknown")), F.lit("]\n"), h["text"]),
    )
    sources = F.transform(F.col("hits"), lambda h: F.struct(h["source"].alias("source"), h["page"].alias("page"),
                                                            h["chunk_no"].alias("chunk_no")))
    joined = questions.select("query_id", "question").join(top, "query_id", "left")
    context = F.coalesce(F.array_join(blocks, "\n\n"), F.lit(""))
    empty = F.array().cast("array<struct<source:string,page:int,chunk_no:int>>")
    return joined.select(
        "query_id",
        answer_text(F.col("question"), context).alias("answer"),
        F.coalesce(sources, empty).alias("sources"),
    )


def candidate_lists(ranked: DataFrame, order_col: str) -> DataFrame:
    """Per question, the ranked chunk references as an ordered array."""
    return ranked.groupBy("query_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), *CHUNK_REF))),
            lambda h: F.struct(h["source"].alias("source"), h["page"].alias("page"), h["chunk_no"].alias("chunk_no")),
        ).alias("refs"))
