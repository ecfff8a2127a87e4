"""Time expressions that do not depend on the session time zone.

All of them work on the epoch offset (``unix_micros``), so a UTC day, minute or
clock label is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def seconds_of(duration: str | int | float) -> float:
    """Seconds in a duration such as ``"10 seconds"``, ``"1 hour"`` or a number."""
    if isinstance(duration, (int, float)):
        return float(duration)
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    scale = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return float(amount) * scale


def floor_time(ts: Column, seconds: float) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch."""
    step = int(round(seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def time_bucket(ts: Column, seconds: float) -> Column:
    """Index of the ``seconds``-wide epoch-aligned interval holding ``ts``."""
    step = int(round(seconds * MICROS_PER_SECOND))
    return F.floor(F.unix_micros(ts) / step)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (86400 * MICROS_PER_SECOND)).cast("int"))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1000).cast("long")


def clock_label(ts: Column) -> Column:
    """UTC wall-clock time of ``ts`` as ``HH:mm:ss.SSS``."""
    ms = F.pmod(F.floor(F.unix_micros(ts) / 1000), F.lit(86_400_000))

    def part(value: Column, width: int) -> Column:
        return F.lpad(value.cast("int").cast("string"), width, "0")

    return F.concat(
        part(ms / 3_600_000, 2), F.lit(":"),
        part(F.pmod(ms, F.lit(3_600_000)) / 60_000, 2), F.lit(":"),
        part(F.pmod(ms, F.lit(60_000)) / 1000, 2), F.lit("."),
        part(F.pmod(ms, F.lit(1000)), 3),
    )
