"""Size checks that guard every explicit broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame


def small_enough(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the answer is no.  Callers broadcast only on True and otherwise keep a
    shuffle join, which adaptive execution may still turn into a broadcast.
    """
    return df.limit(max_rows + 1).count() <= max_rows
