"""Quality rules judged by host: text measures, host failure rates, verdicts.

Each document is measured over its whole text and checked against simple rules.
Failures are then counted by host.  A host with few documents says little about
itself, so its rate is shrunk towards the overall rate: hosts' rates are taken
to follow a beta distribution, whose parameters come from their mean and spread.
Where most hosts are alike, that would hide the few that are not, so no rate is
moved farther than its own documents allow (the Wilson interval).
All documents of a host go if its shrunk rate is too high.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.llm.common import stored, text_slices, texts_by_id
from lumenlake.session import read_table

SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\v\f\r "
SHORTEST = 50
WORST_HOST_RATE = 0.5
#: Standard errors by which shrinking may move a host's own rate.
FARTHEST = 3.0
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _repeated_words(codes: np.ndarray, kinds: int) -> int:
    """Words that lie in a window of three which occurs twice or more."""
    if len(codes) < 4:
        return 0
    windows = codes[:-2]
    for following in (codes[1:-1], codes[2:]):
        windows = windows * kinds + following
        if kinds >= 1 << 20:
            windows = np.unique(windows, return_inverse=True)[1]
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[place] > 1
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift:len(repeated) + shift] |= repeated
    return int(covered.sum())


def measures(texts: list[str]) -> list[tuple[int, ...]]:
    """The values of MEASURES for each text.  Words are separated by ASCII white space."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pa.array(texts, pa.string())))
    coded = words.flatten().dictionary_encode()
    codes, bounds = coded.indices.to_numpy().astype(np.int64), words.offsets.to_numpy() - words.offsets[0].as_py()
    rows = []
    for text, start, end in zip(texts, bounds, bounds[1:]):
        word_chars = len(text) - sum(map(text.count, SPACES))
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        rows.append((
            int(end - start) if word_chars else 0, word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            _repeated_words(codes[start:end], len(coded.dictionary)), len(lines),
        ))
    return rows


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < SHORTEST) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_failed() -> Column:
    """The base rules, a symbol for every ten words, or three repeated lines in ten."""
    return base_failed() | (10 * F.col("n_symbols") > F.col("n_words")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, source, MEASURES) for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            columns = [pa.array(c, pa.int64()) for c in zip(*measures(texts))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), *columns], ["doc_id", "source", *MEASURES])

    return texts_by_id(docs, F.col("source").cast("string")).mapInArrow(run, "doc_id long, source string, " + ", ".join(f"{m} long" for m in MEASURES))


def host_rates(judged: DataFrame) -> DataFrame:
    """(source, n, rate): documents and shrunk failure rate of each host.

    ``judged`` has the columns source and failed; a null source is a host too.
    Every host counts once for the prior, however many documents it has.  The
    spread of the hosts' rates is taken less their binomial noise, which a host
    with one document cannot tell.
    """
    hosts = judged.groupBy("source").agg(F.count("*").alias("n"), F.count_if("failed").alias("bad"))
    n, bad, own = F.col("n"), F.col("bad"), F.col("bad") / F.col("n")
    prior = hosts.agg(F.avg(own).alias("mean"), F.var_samp(F.when(n > 1, own)).alias("spread"), F.avg(F.when(n > 1, own * (1 - own) / (n - 1))).alias("noise")).first()
    if prior.mean is None:
        return hosts.select("source", "n", F.lit(0.0).alias("rate"))
    spread = max((prior.spread or 0.0) - (prior.noise or 0.0), 1e-6)
    strength = max(prior.mean * (1 - prior.mean) / spread - 1, 1.0)
    shrunk = (bad + prior.mean * strength) / (n + strength)
    middle = (bad + FARTHEST ** 2 / 2) / (n + FARTHEST ** 2)
    reach = FARTHEST / (n + FARTHEST ** 2) * F.sqrt(bad * (1 - own) + FARTHEST ** 2 / 4)
    return hosts.select("source", "n", F.least(F.greatest(shrunk, middle - reach), middle + reach).alias("rate"))


def judge_by_host(docs: DataFrame, worst_rate: float = WORST_HOST_RATE) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, MEASURES, base_failed, host_rate and kept.  A row is
    kept if it passes the base rules and its host's shrunk failure rate, over all
    rules, is at most ``worst_rate``.  Null and blank texts have no words and fail.  Repeated rows
    are judged each; other columns are ignored.
    """
    judged = stored(measure(docs).withColumn("base_failed", base_failed()).withColumn("failed", rule_failed()), "measures")
    hosts = host_rates(judged).select(F.col("source").alias("host"), F.col("rate").alias("host_rate"))
    joined = judged.join(hosts, judged.source.eqNullSafe(hosts.host))
    return joined.select("doc_id", "source", *MEASURES, "base_failed", "host_rate", (~F.col("base_failed") & (F.col("host_rate") <= worst_rate)).alias("kept"))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on all stored documents."""
    verdicts = judge_by_host(read_table(spark, tables_dir, "documents"))
    return verdicts.select("doc_id", *MEASURES[:5], "base_failed", "kept", "source", "host_rate")
