"""Recovery of rejected device records: repair what has one clear meaning, then validate again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlake.operators.readings import with_validation
from lumenlake.sources.records import record_fields

LETTER_SCHEMA = (
    "record_id long, gateway string, received_at timestamp, meter_id string, building string, "
    "consumption_kwh string, reading_ts string, extra string"
)
# All white space characters of Unicode.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
DECIMAL_COMMA = r"^[+-]?[0-9]+,[0-9]+\z"


def latest_buildings(accepted: DataFrame) -> DataFrame:
    """(meter_id, latest_building) of each meter's last accepted record to arrive."""
    return accepted.groupBy("meter_id").agg(F.max_by("building", F.struct("received_at", "record_id")).alias("latest_building"))


def repaired_records(letters: DataFrame, buildings: DataFrame) -> DataFrame:
    """The device records behind dead letters, each once, with what can be repaired.

    Outer white space of number and time goes, a decimal comma becomes a point,
    and a missing building is taken from ``buildings`` (see :func:`latest_buildings`).
    """
    sent = letters.dropDuplicates(["record_id"]).select(F.from_json("data", LETTER_SCHEMA).alias("sent"), F.col("data").alias("letter")).select("sent.*", "letter")
    number = F.btrim("consumption_kwh", F.lit(WHITE_SPACE))
    number = F.when(number.rlike(DECIMAL_COMMA), F.translate(number, ",", ".")).otherwise(number)
    known = F.when(F.coalesce(F.length("building"), F.lit(0)) > 0, F.col("building")).otherwise(F.coalesce("latest_building", "building"))
    return sent.join(buildings, "meter_id", "left").withColumns({
        "building": known, "consumption_kwh": number, "reading_ts": F.btrim("reading_ts", F.lit(WHITE_SPACE))}).drop("latest_building")


def recovery_report(repaired: DataFrame) -> DataFrame:
    """One row per repaired record: its reading if it now passes, else the labels it still gets."""
    v, ok = with_validation(repaired, record_fields(repaired)), F.col("accepted")
    return v.select("record_id", ok.alias("recovered"), "meter_id", F.when(ok, F.col("building")).alias("building"),
                    F.when(ok, F.col("kwh_value")).alias("consumption_kwh"), F.when(ok, F.col("ts_value")).alias("timestamp"), "errors")
