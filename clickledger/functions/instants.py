"""Time arithmetic in epoch microseconds.

Spark's calendar functions use the session time zone, where a day can last 23 or 25 hours.
These helpers work in UTC instead, so results don't depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(timestamp: str | Column, period_micros: int) -> Column:
    """Return the number of whole periods of length ``period_micros`` since the epoch."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def utc_hour(timestamp: str | Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_micros(period_index(timestamp, HOUR) * HOUR)


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp column as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    micros = f"unix_micros({timestamp_col})"
    timestamp_ntz = f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')"
    seconds = f"substring_index(string({timestamp_ntz}), '.', 1)"
    return F.expr(
        f"concat({seconds}, '.', lpad(string(pmod({micros}, {SECOND})), 6, '0'))"
    )


def shard_date(column: str | Column) -> Column:
    """Parse an export shard's ``YYYYMMDD`` string as a date."""
    return F.to_date(column, "yyyyMMdd")
