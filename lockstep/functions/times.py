"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000

# The wire text of a change time: UTC, six fraction digits, hours 00 to 23.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Accepted on input: the same layout with zero to six fraction digits.
WIRE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def floor_to(ts: Column, micros: int) -> Column:
    """Start of the UTC period of ``micros`` length holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_to(ts, _MICROS_PER_HOUR)


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return floor_to(ts, _MICROS_PER_MINUTE)


def utc_wall_clock(ts: Column, session_tz: str) -> Column:
    """``ts`` as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))


def format_wire_time(ts: Column, session_tz: str) -> Column:
    """Render a log time as wire text: UTC, truncated to milliseconds, six fraction digits."""
    millis = F.timestamp_millis(F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint"))
    return F.date_format(utc_wall_clock(millis, session_tz), WIRE_TIME_FORMAT)


def parse_wire_time(text: Column) -> Column:
    """Parse wire text ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` as a UTC time; null when malformed."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X"))
    return F.when(text.rlike(WIRE_TIME_PATTERN), parsed)
