"""Connected components of a large edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a, b: long) to the smallest node it can reach.

    Returns (node, root) for every node that has an edge to another one.  Each
    pass hangs a node's larger neighbours, then its smaller ones, onto the
    smallest of them, until every component is a star.  The number of passes grows
    with the logarithm of a component's size.  Minima are stored before they meet
    the edges again: only then can adaptive execution split the edges of a node
    that holds a large share of them.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        large = stored(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "hung")
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        joined = large.join(lowest, "a")
        small = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.union(lowest.select("a", "low")).distinct(), "links")
