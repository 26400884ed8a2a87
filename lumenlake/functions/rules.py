"""The reading contract as data: rule labels and the columns that check them.

A reading has four required fields.  Each field yields at most one label, and
labels always appear in the order below, so an error list is stable and can be
joined into one dead-letter message.  Checks that cannot be decided (null
input) count as failures, so a record always lands in exactly one of the
accepted or rejected outputs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error labels of the reading contract, in the order they are reported.
LABELS = [
    "meter_id:missing",
    "meter_id:empty",
    "building:missing",
    "building:empty",
    "consumption_kwh:missing",
    "consumption_kwh:not_number",
    "consumption_kwh:not_positive",
    "timestamp:missing",
    "timestamp:invalid",
]


@dataclass(frozen=True)
class ReadingFields:
    """Column expressions for the four fields of one raw reading.

    ``kwh_present`` / ``ts_present`` tell whether a value was sent at all;
    ``kwh`` / ``ts`` hold the parsed value, null when it could not be parsed.
    """

    meter_id: Column
    building: Column
    kwh_present: Column
    kwh: Column
    ts_present: Column
    ts: Column


def positive(x: Column) -> Column:
    """True for numbers above zero; NaN is not positive, +Infinity is."""
    return F.coalesce(~F.isnan(x) & (x > 0), F.lit(False))


def reading_errors(f: ReadingFields) -> Column:
    """array<string> of failing labels, in the fixed order; empty when valid."""
    checks = [
        (f.meter_id.isNull(), "meter_id:missing"),
        (F.length(f.meter_id) == 0, "meter_id:empty"),
        (f.building.isNull(), "building:missing"),
        (F.length(f.building) == 0, "building:empty"),
        (~f.kwh_present, "consumption_kwh:missing"),
        (f.kwh_present & f.kwh.isNull(), "consumption_kwh:not_number"),
        (f.kwh.isNotNull() & ~positive(f.kwh), "consumption_kwh:not_positive"),
        (~f.ts_present, "timestamp:missing"),
        (f.ts_present & f.ts.isNull(), "timestamp:invalid"),
    ]
    found = F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in checks]))
    # Most readings are valid; lists are only put together for the others.
    return F.when(reduce(or_, [cond for cond, _ in checks]), found).otherwise(F.array().cast("array<string>"))


def silver_keep(meter_id: Column, building: Column, kwh: Column) -> Column:
    """The Silver filter: ids present and consumption above zero.

    Empty strings pass; NaN passes because Spark orders it above every number,
    which is how the Silver table has always been filtered.
    """
    return meter_id.isNotNull() & building.isNotNull() & F.coalesce(kwh > 0, F.lit(False))


def silver_reject_reason(meter_id: Column, building: Column, kwh: Column) -> Column:
    """The first Silver rule a row breaks, or null when it is kept."""
    return (
        F.when(meter_id.isNull(), F.lit("meter_id:missing"))
        .when(building.isNull(), F.lit("building:missing"))
        .when(~F.coalesce(kwh > 0, F.lit(False)), F.lit("consumption_kwh:not_positive"))
    )
