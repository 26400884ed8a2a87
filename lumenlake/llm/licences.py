"""Licence statements in documents, by a trained paragraph classifier.

A multinomial logistic regression over single words and word pairs, made sparse
by an L1 penalty, tells licence families apart.  It is trained on known notices
with words left out or put around them, against sentences that use the same
vocabulary without granting a licence.  The probability that a family must reach
is calibrated on rows kept from training.  A prediction is confirmed only if the
paragraph shares enough word triples with a notice of that family.

Training data is fixed and small.  Documents are only searched, split into
paragraphs and scored by DataFrame operations, without a shuffle.  Lines that a
notice is wrapped over are scored together.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.functions.parsing import with_computed
from lumenlake.session import read_table, spread

UNKNOWN = "unknown"
#: Usual notices of each licence family, in lower case without punctuation.
NOTICES = {
    "apache": ("licensed under the apache license version 2.0", "you may not use this file except in compliance with the license", "released under the apache 2.0 license"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted", "released under the bsd license", "use of this source code is governed by a bsd style license"),
    "cc-by": ("licensed under cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license"),
    "cc-by-nc": ("licensed under cc by nc 4.0", "this work is licensed under a creative commons attribution noncommercial 4.0 international license"),
    "cc-by-sa": ("licensed under cc by sa 4.0", "this work is licensed under a creative commons attribution sharealike 4.0 international license"),
    "cc0": ("released under cc0 1.0", "to the extent possible under law the author has waived all copyright and related rights to this work"),
    "gpl": ("this work is licensed under the gnu general public license version 3", "you can redistribute it and or modify it under the terms of the gnu general public license", "released under the gpl version 2",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    "lgpl": ("licensed under the gnu lesser general public license version 2.1", "released under the lgpl version 3",
             "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
             "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
             "this library is free software you can redistribute it and or modify it under the terms of the gnu library general public license as published by the free software foundation"),
    "agpl": ("licensed under the gnu affero general public license version 3", "released under the agpl version 3",
             "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    "mit": ("released under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software", "licensed under the mit license"),
    "mpl": ("subject to the terms of the mozilla public license version 2.0", "licensed under the mpl 2.0"),
}
#: Sentences with the same vocabulary that grant no known licence.
OTHER = (
    "all rights reserved no part of this work may be copied without written permission", "you need a driving license to rent a car", "the license plate of the car was stolen",
    "permission denied while opening the file", "the warranty covers parts and labor for two years", "copyright 2020 by the authors", "her fishing license was issued by the state",
    "the general public was not admitted to the building", "version 2.0 of the program was released in may", "licensed under the terms agreed between both parties",
    "this software is licensed under a commercial agreement", "released under the supervision of the court", "the software license expired last year", "use of this site is subject to the terms of service",
)
MAY_STATE = r"(?i)licen[cs]e|copyright|permission|redistribut|public license|\bcc0|\b[al]?gpl\b|\bmpl\b"
#: A notice in full, with any punctuation, on one line.
WHOLE_NOTICE = r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(r"[^\p{L}\p{N}]+".join(map(re.escape, t.split())) for texts in NOTICES.values() for t in texts) + r")(?![\p{L}\p{N}])"
COPIES = 24
FEATURES = 1 << 14
LEAST_SHARED = 0.6


def words_of(text: Column) -> Column:
    """Lower-case words; version numbers stay whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++(?:\.\p{N}++)*+"), F.lit(0))


def triples(words: Column) -> Column:
    """Distinct runs of three words."""
    starts = F.when(F.size(words) > 2, F.sequence(F.lit(1), F.size(words) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, 3), " ")))


def training_rows(spark: SparkSession) -> DataFrame:
    """(label, words, held): variants of all notices and other sentences.

    In every variant but the first, an eighth of the words is left out and
    unrelated words may stand before and after the notice.
    """
    families = [UNKNOWN, *sorted(NOTICES)]
    rows = [(float(families.index(f)), text) for f, texts in NOTICES.items() for text in texts] + [(0.0, text) for text in OTHER]
    copies = spark.createDataFrame(rows, "label double, text string").select("*", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    draw = F.pmod(F.xxhash64("copy", "text"), F.lit(1000))
    kept = F.filter(words_of(F.col("text")), lambda w: (F.col("copy") == 0) | (F.pmod(F.xxhash64("copy", w), F.lit(8)) > 0))
    around = [F.transform(F.sequence(F.lit(1), 1 + draw % n), lambda i: F.concat(F.lit("w"), F.xxhash64(i, "copy", "text").cast("string"))) for n in (5, 7)]
    words = F.when(F.col("copy") % 3 == 1, F.concat(around[0], kept, around[1])).otherwise(kept)
    return copies.select("label", words.alias("words"), (F.col("copy") % 4 == 3).alias("held"))


def train(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The classifier, and the probability above which a family counts."""
    rows = training_rows(spark).cache()
    steps = [
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=1.0, maxIter=40),
    ]
    model = Pipeline(stages=steps).fit(rows.where("not held"))
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(NOTICES)))
    wrong = model.transform(rows.where("held and label = 0")).agg(F.max(best)).first()[0]
    rows.unpersist()
    return model, min(0.9, max(0.3, wrong))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text): lines that belong together, and the number of lines before them.

    A paragraph ends at a line without letters and digits and at a line that
    ends a sentence.  A line with a notice in full is one of its own, unless the
    text runs on in lower case.
    """
    def begins(i: Column) -> Column:
        line, last = F.get("lines", i), F.get("lines", i - 1)
        apart = ~line.rlike(r"[\p{L}\p{N}]") | ~last.rlike(r"[\p{L}\p{N}]") | last.rlike(r"[.!?][\p{Pe}\p{Pf}\"'*/\s]*$")
        return (i == 0) | apart | (~line.rlike(r"^[^\p{L}\p{N}]*\p{Ll}") & (line.rlike(WHOLE_NOTICE) | last.rlike(WHOLE_NOTICE)))

    split = with_computed(docs.select("doc_id", "text"), {"lines": F.split("text", "\n")})
    split = with_computed(split.select("doc_id", "lines"), {"starts": F.filter(F.sequence(F.lit(0), F.size("lines") - 1), begins)})
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("lines")))
    joined = F.zip_with("starts", ends, lambda start, end: F.struct(start.alias("paragraph"), F.array_join(F.slice("lines", start + 1, end - start), "\n").alias("text")))
    return split.select("doc_id", F.inline(joined))


def licence_statements(docs: DataFrame) -> DataFrame:
    """Paragraphs of ``docs`` that speak of licences, with the family they state.

    Returns doc_id, paragraph (lines before it), family, probability, shared
    (greatest share of a notice's word triples found in the paragraph) and text.
    ``family`` is ``unknown`` for copyright and licence talk that states no known
    licence.  Paragraphs without such words, null and empty texts give no rows;
    repeated rows give theirs each; other columns are ignored.
    """
    model, least = train(docs.sparkSession)
    found = paragraphs(spread(docs.select("doc_id", "text")).where(F.col("text").rlike(MAY_STATE)))
    found = with_computed(found.where(F.col("text").rlike(MAY_STATE)), {"words": words_of(F.col("text"))})
    scored = model.transform(with_computed(found, {"own": triples(F.col("words"))}))
    chances = F.slice(vector_to_array("probability"), 2, len(NOTICES))
    best = F.array_max(F.transform(chances, lambda p, i: F.struct(p.alias("p"), (-i).alias("back"))))
    families = F.array(*[F.struct(F.lit(f).alias("family"), F.array(*[triples(F.split(F.lit(t), " ")) for t in NOTICES[f]]).alias("notices")) for f in sorted(NOTICES)])
    scored = scored.select("doc_id", "paragraph", "text", "own", best.alias("best"))
    scored = scored.select("doc_id", "paragraph", "text", "own", F.col("best.p").alias("probability"), F.get(families, -F.col("best.back")).alias("like"))
    shared = F.array_max(F.transform("like.notices", lambda n: F.size(F.array_intersect(n, F.col("own"))) / F.size(n)))
    scored = scored.select("doc_id", "paragraph", "text", "probability", "like.family", shared.alias("shared"))
    stated = (F.col("probability") > least) & (F.col("shared") >= LEAST_SHARED)
    return scored.select("doc_id", "paragraph", F.when(stated, F.col("family")).otherwise(UNKNOWN).alias("family"), "probability", "shared", "text")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all stored documents."""
    return licence_statements(read_table(spark, tables_dir, "documents"))
