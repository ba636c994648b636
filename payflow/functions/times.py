"""Timestamp parsing and time arithmetic.

Raw times arrive as ISO-8601 text in several shapes. Parsing is strict: only
a full date, optionally followed by a time of day, a fraction and a zone, is
accepted; anything else (bare times, day-first dates, impossible dates) is
null. Text without a zone is UTC, whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from payflow.functions.text import col_of

ISO_TIMESTAMP = (
    r"\A\d{4}-\d{2}-\d{2}"
    r"([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_SECOND = 1_000_000.0

_MINUTES_ONLY = r"([ T]\d{2}:\d{2})(?=Z|[+-]\d|\z)"

_UTC_NAMES = {"UTC", "Etc/UTC", "Z", "+00:00", "GMT", "Etc/GMT"}


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _UTC_NAMES


def parse_utc_timestamp(c: str | Column) -> Column:
    """Parse ISO date or date-time text to a UTC timestamp; null when invalid.

    One regex validates the shape; Spark's own timestamp cast then reads it.
    Null-like tokens fail the shape test, so they need no separate mapping.
    Zone-less text is read as UTC: directly when the session time zone is
    UTC (the cheap path; the jobs set it), else by appending an explicit `Z`.
    The cast does not accept a zone after minutes without seconds, so those
    rare values are given `:00` seconds and parsed again.
    """
    v = col_of(c)
    if _session_is_utc():
        direct = F.try_to_timestamp(v)
        retried = F.try_to_timestamp(F.regexp_replace(v, _MINUTES_ONLY, "$1:00"))
        parsed = F.coalesce(direct, retried)
    else:
        n = F.length(v)
        offset = (n > 10) & F.substring(v, -6, 1).isin("+", "-")
        zoned = v.endswith("Z") | offset
        with_seconds = F.regexp_replace(v, _MINUTES_ONLY, "$1:00")
        padded = F.when(n == 10, F.concat(v, F.lit("T00:00:00Z"))).otherwise(F.concat(with_seconds, F.lit("Z")))
        parsed = F.try_to_timestamp(F.when(zoned, with_seconds).otherwise(padded))
    return F.when(v.rlike(ISO_TIMESTAMP), parsed)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed microseconds from `start` to `end` (negative allowed)."""
    return F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours as a double, keeping fractions of a second."""
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def hour_start(c: str | Column) -> Column:
    """Start of the UTC hour holding `c`."""
    return F.date_trunc("hour", col_of(c))
