"""Column expressions that turn text as sent by devices into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls Python per row.  A value that does not follow the
accepted forms becomes null, so callers can tell "absent" from "unparseable".
Patterns end in ``\\z``, since ``$`` would also accept a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits with an optional fraction, an
# optional exponent; no spaces, commas or unit letters.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Not-a-number and infinity spellings, in any case, with an optional sign.
NAN_TEXT = r"^(?i)[+-]?nan\z"
INFINITY_TEXT = r"^(?i)[+-]?(inf|infinity)\z"
# ISO-8601 date and time: 'T' or one space between, up to six fraction
# digits, then 'Z', an offset of +hh:mm or -hh:mm, or nothing (UTC).
ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ISO_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Epoch seconds as decimal text.
EPOCH_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Instants a calendar date can name: 0001-01-01 to 9999-12-31, in seconds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def number_from_text(text: Column) -> Column:
    """Double for number text, NaN and infinities included; null otherwise."""
    return (
        F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
        .when(text.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(INFINITY_TEXT),
              F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Timestamp for epoch seconds given as a decimal, rounded to the microsecond."""
    micros = F.bround(seconds * F.lit(1000000), 0).cast("long")
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_micros(micros))


def timestamp_from_text(text: Column) -> Column:
    """UTC instant for ISO-8601 or epoch-seconds text that names a real instant."""
    with_zone = F.when(text.rlike(ISO_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    iso = F.when(text.rlike(ISO_TIMESTAMP), with_zone.try_cast("timestamp"))
    epoch = F.when(
        text.rlike(EPOCH_TEXT),
        epoch_seconds_to_timestamp(text.try_cast("decimal(38,9)")),
    )
    return F.coalesce(iso, epoch)


def format_micros(ts: Column) -> Column:
    """ISO-8601 text with six fraction digits and no offset (session in UTC)."""
    return F.date_format(ts, MICROS_FORMAT)


def json_double(x: Column) -> Column:
    """A double as JSON number text, with NaN and infinities as bare tokens."""
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(x.cast("string"))
    )


def json_string(x: Column) -> Column:
    """A string as a quoted, escaped JSON string literal."""
    encoded = F.to_json(F.array(x))
    return encoded.substr(F.lit(2), F.length(encoded) - 2)


def with_computed(df, columns: dict[str, Column]):
    """Add columns computed once per row, whatever later refers to them.

    Spark may inline a derived column into every expression that uses it, and
    push filters below the projection that defines it, so an expensive parse
    can run once per reference.  Computing the columns inside a generator
    (``inline`` of a one-element array) stops both: later filters and
    projections see plain columns.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
