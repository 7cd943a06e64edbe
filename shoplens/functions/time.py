"""Event-time expressions computed from epoch numbers.

Windows are aligned to the epoch and half open, ``[end - size, end)``.
All bucket arithmetic is exact integer arithmetic on the epoch value, so
hours, days and window ends never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value, divisor: int) -> Column:
    """Exact floor division of an integer column, also for negative values."""
    v = _col(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("long") if divisor != 1 else v.cast("long")


def event_ts(epoch, units_per_second: int = 1) -> Column:
    """Epoch seconds (or milliseconds) as a timestamp instant."""
    if units_per_second == 1:
        return F.timestamp_seconds(_col(epoch))
    if units_per_second == 1000:
        return F.timestamp_millis(_col(epoch))
    return F.timestamp_micros(_col(epoch) * F.lit(1_000_000 // units_per_second))


def utc_day(epoch_s) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(floor_div(epoch_s, DAY).cast("int"))


def bucket_end(epoch, size: int) -> Column:
    """End of the aligned bucket ``[k*size, (k+1)*size)`` holding the value, same unit."""
    return (floor_div(epoch, size) + F.lit(1)) * F.lit(size)
