"""The readings topic as a message log: ``(partition, offset, key, value, msg_time)``.

Messages are decoded on the JVM: ``from_json`` with ``variant`` fields accepts
bare NaN and infinities, keeps the last of a repeated field and records each
field's JSON type, so a numeric id can be told from a string id without any
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.functions.parsing import (
    epoch_seconds_to_timestamp,
    with_computed,
    number_from_text,
    timestamp_from_text,
)
from lumenlake.functions.rules import ReadingFields
from lumenlake.session import spread

PAYLOAD_SCHEMA = (
    "struct<meter_id variant, building variant, consumption_kwh variant, "
    "timestamp variant, _corrupt_record string>"
)
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
TOPIC_SCHEMA = "partition int, offset long, key binary, value binary, msg_time timestamp"
PARTITIONS = 12
# White space JSON allows around a value.
JSON_SPACE = " \t\n\r"
LIST_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def append_messages(messages: DataFrame, topic: DataFrame, folder: str, order: list[str]) -> None:
    """Append keyed messages (key and value as text) to ``folder``, behind all of ``topic``.

    Messages of one key share a partition, where offsets follow ``order``.  A
    sort over all messages numbers them, which leaves gaps between offsets but
    needs no task that holds a whole partition.  Other columns are stored too.
    """
    last = topic.agg(F.coalesce(F.max("offset"), F.lit(-1)).alias("offset"), F.max("msg_time").alias("time"))
    behind = F.timestamp_micros(F.unix_micros(last.select("time").scalar()) + 1000)
    numbered = messages.orderBy(*order).withColumn("number", F.monotonically_increasing_id())
    numbered.select(
        F.pmod(F.xxhash64("key"), F.lit(PARTITIONS)).cast("int").alias("partition"),
        (last.select("offset").scalar() + 1 + F.col("number")).alias("offset"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.greatest(F.date_trunc("millisecond", F.current_timestamp()), behind).alias("msg_time"),
        *[c for c in messages.columns if c not in ("key", "value")],
    ).write.mode("append").parquet(folder)


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))


def _string_or_null(v: Column) -> Column:
    return F.when(_vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))


def one_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value and nothing after it.

    The JSON parser stops after the first value.  In a list with the text's own
    hash behind it, anything extra changes the number or place of the elements.
    """
    mark = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", LIST_OPTIONS)
    return (F.size(listed) == 2) & (F.get(listed, F.lit(1)) == mark)


def decode_messages(topic: DataFrame) -> DataFrame:
    """Decode each message: key and value text, decodability and typed fields.

    Adds ``key_text``, ``data`` (value as UTF-8, invalid bytes replaced),
    ``decodable`` and the fields ``meter_id``, ``building``, ``kwh_present``,
    ``kwh``, ``ts_present``, ``ts``; keeps ``partition``, ``offset``,
    ``msg_time``, ``key`` and ``value``.  A value is decodable if it is valid
    UTF-8 and holds one JSON object and nothing else.
    """
    data = F.make_valid_utf8(F.col("value").cast("string"))
    texts = spread(topic).select(
        "partition", "offset", "msg_time", "key", "value",
        F.when(F.col("key").isNotNull(), F.make_valid_utf8(F.col("key").cast("string"))).alias("key_text"),
        data.alias("data"),
        F.is_valid_utf8(F.col("value").cast("string")).alias("is_text"),
    )
    # Parse inside a generator: filters on the decoded fields cannot be
    # pushed below it, so each message is parsed once, not once per field.
    trimmed = F.btrim(F.col("data"), F.lit(JSON_SPACE))
    # Nothing can follow an object whose text has its only "}" at the end, so few texts are parsed twice.
    ends_once = F.locate("}", trimmed) == F.length(trimmed)
    parsed = with_computed(texts, {
        "j": F.from_json(F.col("data"), PAYLOAD_SCHEMA, JSON_OPTIONS),
        "is_object_text": trimmed.startswith("{") & trimmed.endswith("}") & F.col("is_text") & (ends_once | one_value(F.col("data"))),
    })
    kwh_v = F.col("j.consumption_kwh")
    ts_v = F.col("j.timestamp")
    # Texts are taken out of the variants once, not by each pattern that tests them.
    parsed = with_computed(parsed, {
        "decodable": F.coalesce(
            F.col("j").isNotNull() & F.col("j._corrupt_record").isNull() & F.col("is_object_text"),
            F.lit(False)),
        "kwh_text": _string_or_null(kwh_v),
        "ts_text": _string_or_null(ts_v),
    })
    decodable = F.col("decodable")
    kwh = (
        F.when(F.col("kwh_text").isNotNull(), number_from_text(F.col("kwh_text")))
        .when(_vtype(kwh_v).rlike(NUMERIC_VARIANT), F.try_variant_get(kwh_v, "$", "double"))
    )
    ts = (
        F.when(F.col("ts_text").isNotNull(), timestamp_from_text(F.col("ts_text")))
        .when(_vtype(ts_v).rlike(NUMERIC_VARIANT),
              epoch_seconds_to_timestamp(F.try_variant_get(ts_v, "$", "decimal(38,9)")))
    )
    fields = with_computed(parsed, {
        "meter_id": F.when(decodable, _string_or_null(F.col("j.meter_id"))),
        "building": F.when(decodable, _string_or_null(F.col("j.building"))),
        "kwh_present": decodable & _present(kwh_v),
        "kwh": F.when(decodable, kwh),
        "ts_present": decodable & _present(ts_v),
        "ts": F.when(decodable, ts),
    })
    return fields.drop("j", "is_object_text", "is_text", "kwh_text", "ts_text")


def message_fields() -> ReadingFields:
    """Reading fields over the columns of :func:`decode_messages`."""
    return ReadingFields(
        meter_id=F.col("meter_id"),
        building=F.col("building"),
        kwh_present=F.col("kwh_present"),
        kwh=F.col("kwh"),
        ts_present=F.col("ts_present"),
        ts=F.col("ts"),
    )
