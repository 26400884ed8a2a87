"""Questions about processed readings, answered with figures and where they come from.

A question names buildings by their codes, or asks which one used the most, and
may name a period: a day, a month, or two days that it lies between.  Readings
are summed up by building and day, and each question gets the figure it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.operators.readings import silver_filter
from lumenlake.plans.sizing import small_enough
from lumenlake.session import stored

WORD = r"[\p{L}\p{N}]++(?:[-_.][\p{L}\p{N}]++)*+"
MONTH = "(?:january|february|march|april|may|june|july|august|september|october|november|december)"
DAY = rf"(?<!\d)(?:\d{{4}}-\d{{2}}-\d{{2}}(?!\d)|\d{{1,2}} {MONTH} \d{{4}})"
WHOLE_MONTH = rf"(?<!\d )\b{MONTH} \d{{4}}"
# Which figure a question wants, by its words; the first match counts.
MEASURES = {
    "most": r"\bwhich building\b", "readings": r"\bhow many readings\b", "average": r"\b(average|mean)\b",
    "highest": r"\b(highest|largest|maximum)\b", "lowest": r"\b(lowest|smallest|minimum)\b",
    "none": r"^\s*+(who|when|where|why|is|are|does|can)\b",
}
# How each figure is given, after the building's code.
FORMATS = {
    "total": "%.2f kWh", "most": "%.2f kWh, the most of all buildings", "average": "%.2f kWh a reading on average",
    "highest": "%.2f kWh in its highest reading", "lowest": "%.2f kWh in its lowest reading",
}
NO_FIGURES = "No readings match this question."
BROADCAST_WORDS = 2_000_000


def _dates(text: Column) -> Column:
    """The days named in lower-case text, without those that no calendar has."""
    found = F.regexp_extract_all(text, F.lit(DAY), F.lit(0))
    return F.array_compact(F.transform(found, lambda d: F.coalesce(d.try_cast("date"), F.try_to_timestamp(F.initcap(d), F.lit("d MMMM yyyy")).cast("date"))))


def understood(questions: DataFrame) -> DataFrame:
    """(query_id, measure, since, until, words) of each question that may ask for a figure.

    ``since`` and ``until`` are null if no period is named: then all readings count.
    """
    text = F.lower("question")
    measure = F.coalesce(*[F.when(text.rlike(pattern), name) for name, pattern in MEASURES.items()], F.lit("total"))
    month = F.try_to_timestamp(F.concat(F.lit("1 "), F.initcap(F.regexp_extract(text, WHOLE_MONTH, 0))), F.lit("d MMMM yyyy")).cast("date")
    asked = questions.select("query_id", measure.alias("measure"), _dates(text).alias("days"), month.alias("month"), text.rlike(DAY).alias("dated"),
                             F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("words"))
    known = (F.size("days") > 0) | ~F.col("dated")  # a day that no calendar has is no period
    return asked.where((F.col("measure") != "none") & known).select(
        "query_id", "measure", F.coalesce(F.array_min("days"), "month").alias("since"), F.coalesce(F.array_max("days"), F.last_day("month")).alias("until"), "words")


def _summed(days: DataFrame, *keys: str) -> DataFrame:
    return days.groupBy(*keys).agg(
        F.min("day").alias("since"), F.max("day").alias("until"), F.sum("readings").alias("total_readings"), F.sum("total").alias("total_consumption"),
        F.max("highest").alias("highest"), F.min("lowest").alias("lowest"))


def question_figures(questions: DataFrame, silver: DataFrame) -> DataFrame:
    """(query_id, measure, building, since, until, total_readings, total_consumption, highest, lowest) for each question.

    One row for each building that the question names, or for the one that used
    the most.  Codes match in any letter case.  ``since`` and ``until`` are the
    days of the readings found.  Readings without a finite value are left out,
    as one of them would spoil a building's total.
    """
    kwh, asked = F.col("consumption_kwh"), stored(understood(questions), "asked")
    by_day = silver_filter(silver).where(kwh < float("inf")).groupBy("building", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(kwh).alias("total"), F.max(kwh).alias("highest"), F.min(kwh).alias("lowest"))
    days = stored(by_day, "building_days")
    named = asked.where("measure <> 'most'").select("query_id", "measure", F.col("since").alias("first"), F.col("until").alias("last"), F.explode("words").alias("word"))
    words = named.select("word").distinct()
    if small_enough(words, BROADCAST_WORDS):
        words = F.broadcast(words)
    in_period = F.coalesce(F.col("day").between(F.col("first"), F.col("last")), F.col("first").isNull())
    wanted = days.join(words, F.lower("building") == F.col("word"), "left_semi")
    each = _summed(wanted.join(named, (F.lower("building") == F.col("word")) & in_period), "query_id", "measure", "building")

    # Each distinct period is compared once, by the days that it shares with the readings.
    bounds = days.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    ranked = asked.where("measure = 'most'").select("query_id", "measure", F.coalesce(F.greatest("since", bounds.select("a").scalar()), bounds.select("a").scalar()).alias("first"),
                                                    F.coalesce(F.least("until", bounds.select("b").scalar()), bounds.select("b").scalar()).alias("last"))
    ranked = ranked.where("first <= last")
    periods = ranked.select("first", "last").distinct().select("*", F.explode(F.sequence("first", "last")).alias("day"))
    totals = _summed(periods.join(days, "day"), "first", "last", "building")
    best = totals.groupBy("first", "last").agg(F.min(F.struct((-F.col("total_consumption")).alias("order"), *[c for c in totals.columns if c not in ("first", "last")])).alias("best"))
    return each.unionByName(ranked.join(best, ["first", "last"]).select("query_id", "measure", "best.*").drop("order"))


def answer_about_readings(questions: DataFrame, silver: DataFrame) -> DataFrame:
    """One answer per question, with numbered figures and the days and readings behind each.

    Returns query_id, question, answer and figures (array, in the order of their
    numbers).  Questions that ask for no figure, or name no building or period
    with valid readings, say so.
    """
    figure = F.struct("building", "since", "until", "total_readings", "total_consumption", "highest", "lowest")
    found = question_figures(questions, silver).groupBy("query_id").agg(F.first("measure").alias("measure"), F.array_sort(F.collect_list(figure)).alias("figures"))

    def value(f: Column) -> Column:
        numbers = {"total": f["total_consumption"], "most": f["total_consumption"], "average": f["total_consumption"] / f["total_readings"], "highest": f["highest"], "lowest": f["lowest"]}
        return F.coalesce(*[F.when(F.col("measure") == m, F.format_string(FORMATS[m], n)) for m, n in numbers.items()], F.format_string("%d readings", f["total_readings"]))

    lines = F.transform("figures", lambda f, i: F.format_string(
        "[%d] %s: %s (%d readings, %s to %s)", i + 1, f["building"], value(f), f["total_readings"], f["since"].cast("string"), f["until"].cast("string")))
    answer = F.coalesce(F.array_join(lines, "\n"), F.lit(NO_FIGURES))
    return questions.select("query_id", "question").join(found, "query_id", "left").select("query_id", "question", answer.alias("answer"), "figures")
