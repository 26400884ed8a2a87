"""Raw device records as gateways hand them to the producer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlake.functions.parsing import number_from_text, timestamp_from_text
from lumenlake.functions.rules import ReadingFields

# The eight fields of a raw device record, in the order they are sent.
RECORD_FIELDS = [
    "record_id", "gateway", "received_at", "meter_id", "building",
    "consumption_kwh", "reading_ts", "extra",
]


def record_fields(records: DataFrame) -> ReadingFields:
    """Reading fields of raw records: ids as sent, numbers and times from text."""
    kwh_text = F.col("consumption_kwh")
    ts_text = F.col("reading_ts")
    return ReadingFields(
        meter_id=F.col("meter_id"),
        building=F.col("building"),
        kwh_present=kwh_text.isNotNull(),
        kwh=number_from_text(kwh_text),
        ts_present=ts_text.isNotNull(),
        ts=timestamp_from_text(ts_text),
    )
