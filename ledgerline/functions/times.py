"""Event-time helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def local_to_instant(local: Column, zone: str = "UTC") -> Column:
    """TIMESTAMP for a TIMESTAMP_NTZ wall-clock time read in ``zone``.

    The UTC wall-clock time is counted in microseconds field by field, so the
    instant is the same whatever ``spark.sql.session.timeZone`` is, also in the
    hour that a zone repeats in autumn.
    """
    utc = local if zone == "UTC" else F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    seconds = F.unix_date(F.to_date(utc)).cast("bigint") * 86400 + F.hour(utc) * 3600 + F.minute(utc) * 60
    return F.timestamp_micros(seconds * MICROS_PER_SECOND
                              + (F.extract(F.lit("SECOND"), utc) * MICROS_PER_SECOND).cast("bigint"))


def utc_instant(text: str) -> Column:
    """TIMESTAMP for a date-time text read as UTC, whatever the session zone."""
    return local_to_instant(F.lit(text).cast("timestamp_ntz"), "UTC")


def cut_to_millis(ts: Column) -> Column:
    """Drop the sub-millisecond part of a TIMESTAMP (toward the past)."""
    return F.timestamp_millis(F.unix_millis(ts))


def floor_div(value: Column, width: int) -> Column:
    """Exact floor of ``value / width`` for integral values.

    Subtracting the non-negative remainder leaves an exact multiple of
    ``width``, whose quotient is exact (for magnitudes below 2**53, which
    covers epoch microseconds and log offsets). Dividing the raw value as a
    double could round a value just below a bucket border into the next
    bucket."""
    v = value.cast("bigint")
    w = F.lit(int(width)).cast("bigint")
    return ((v - F.pmod(v, w)) / w).cast("bigint")


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return floor_div(F.unix_micros(ts), width_seconds * MICROS_PER_SECOND)


def parse_interval_seconds(text: str | int | float) -> float:
    """Seconds in a duration such as 25, '25 seconds', '6 hours' or '1 day'."""
    if isinstance(text, (int, float)):
        return float(text)
    amount, _, unit = text.strip().partition(" ")
    unit = unit.strip().lower().rstrip("s") or "second"
    scale = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600,
             "day": 86400, "week": 604800}[unit]
    return float(amount) * scale
