"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros

_DAY_US = 86_400_000_000


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def window_end_of(ts: Column | str, size: str | int) -> Column:
    """End of the epoch-aligned tumbling window [start, start + size) holding ts."""
    size_us = to_micros(size)
    us = epoch_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)) + F.lit(size_us))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(floor_div(epoch_micros(ts), _DAY_US).cast("int"))


def local_day(ts: Column | str, tz: str) -> Column:
    """Calendar date of a timestamp in zone ``tz`` ('+08:00' or a region name).

    from_utc_timestamp shifts the stored instant by the zone's offset, so the
    shifted epoch value divided into days is the local date whatever the
    session zone is.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        floor_div(F.unix_micros(F.from_utc_timestamp(col, tz)), _DAY_US).cast("int"))


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as UTC wall-clock text, whatever the session zone."""
    wall = F.timestamp_add("MICROSECOND", epoch_micros(ts),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(wall, pattern)
