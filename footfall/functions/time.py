"""Event-time arithmetic on epoch milliseconds.

All functions use UTC and are independent of the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNITS = {
    "millisecond": 1,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
}


def parse_duration(text: str) -> int:
    """Parse a duration such as ``"5 minutes"`` into milliseconds."""
    match = re.fullmatch(rf"(\d+) *({'|'.join(_UNITS)})s?", text.strip())
    if match is None:
        raise ValueError(f"expected a duration such as '5 minutes', got {text!r}")
    return int(match[1]) * _UNITS[match[2]]


def format_interval(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration_ms} milliseconds"


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``, towards negative infinity."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. Exact over the full 64-bit range."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def hour_end(time_ms: Column) -> Column:
    """Return the exclusive end of the clock hour containing ``time_ms``."""
    return floor_to(time_ms, HOUR) + HOUR


def utc_date(time_ms: Column) -> Column:
    """Return the UTC date of ``time_ms``."""
    return F.date_from_unix_date(floor_div(time_ms, DAY).cast("int"))


def format_utc(time_ms: Column, pattern: str) -> Column:
    """Format ``time_ms`` as a UTC string using a Spark datetime pattern."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    options = {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
    return F.when(
        time_ms.isNotNull(), F.to_csv(F.struct(F.timestamp_millis(time_ms)), options)
    )
