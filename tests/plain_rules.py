"""Plain-Python statement of the reading rules, used as a brute-force check.

It decodes and validates one record at a time with ``json`` and ``datetime``,
independently of the Spark expressions under test.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, Decimal

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?")
EPOCH = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
EPOCH0 = datetime(1970, 1, 1, tzinfo=timezone.utc)


def number(text):
    if NUMBER.fullmatch(text):
        return float(text)
    if SPECIAL.fullmatch(text):
        return float(text.lower().replace("infinity", "inf"))
    return None


def epoch_instant(seconds: Decimal):
    if not (Decimal(-62135596800) <= seconds <= Decimal(253402300799)):
        return None
    micros = int((seconds * 1000000).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    return EPOCH0 + timedelta(microseconds=micros)


def instant(text):
    m = ISO.fullmatch(text)
    if m:
        y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
        frac = int((m.group(7) or ".0")[1:].ljust(6, "0"))
        zone = m.group(8)
        try:
            t = datetime(y, mo, d, h, mi, s, frac)
        except ValueError:
            return None
        offset = timedelta(0)
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            offset = sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return (t - offset).replace(tzinfo=timezone.utc)
    if EPOCH.fullmatch(text):
        return epoch_instant(Decimal(text))
    return None


def errors(meter_id, building, kwh_present, kwh, ts_present, ts):
    out = []
    if meter_id is None:
        out.append("meter_id:missing")
    elif len(meter_id) == 0:
        out.append("meter_id:empty")
    if building is None:
        out.append("building:missing")
    elif len(building) == 0:
        out.append("building:empty")
    if not kwh_present:
        out.append("consumption_kwh:missing")
    elif kwh is None:
        out.append("consumption_kwh:not_number")
    elif math.isnan(kwh) or kwh <= 0:
        out.append("consumption_kwh:not_positive")
    if not ts_present:
        out.append("timestamp:missing")
    elif ts is None:
        out.append("timestamp:invalid")
    return out


def record_errors(rec: dict) -> list[str]:
    kwh_text, ts_text = rec["consumption_kwh"], rec["reading_ts"]
    return errors(
        rec["meter_id"], rec["building"],
        kwh_text is not None, number(kwh_text) if kwh_text is not None else None,
        ts_text is not None, instant(ts_text) if ts_text is not None else None,
    )


def decode(value: bytes):
    """(decodable, fields) of one message value, as the consumer reads it."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    mid = obj.get("meter_id") if isinstance(obj.get("meter_id"), str) else None
    bld = obj.get("building") if isinstance(obj.get("building"), str) else None
    k = obj.get("consumption_kwh")
    kwh_present = k is not None
    if isinstance(k, bool):
        kwh = None
    elif isinstance(k, (int, float)):
        kwh = float(k)
    elif isinstance(k, str):
        kwh = number(k)
    else:
        kwh = None
    t = obj.get("timestamp")
    ts_present = t is not None
    if isinstance(t, bool):
        ts = None
    elif isinstance(t, (int, float)):
        ts = epoch_instant(Decimal(repr(t))) if math.isfinite(t) else None
    elif isinstance(t, str):
        ts = instant(t)
    else:
        ts = None
    return True, dict(meter_id=mid, building=bld, kwh_present=kwh_present, kwh=kwh, ts_present=ts_present, ts=ts)


def message_errors(value: bytes) -> list[str]:
    ok, f = decode(value)
    if not ok:
        return ["value:not_json"]
    return errors(**f)
