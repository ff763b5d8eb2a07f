"""Time arithmetic on whole epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Minimum and maximum epoch seconds with a four-digit year.
_EPOCH_SECONDS_RANGE = (-30_610_224_000, 253_402_300_799)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_whole_seconds(epoch_seconds: Column) -> Column:
    """Truncate to whole seconds. NaN and out-of-range values become null."""
    return F.when(
        epoch_seconds.between(*_EPOCH_SECONDS_RANGE), epoch_seconds.cast("long")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two ``TIMESTAMP_NTZ`` values."""
    return (end - start).cast("long")


def to_epoch_seconds(utc_timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to whole epoch seconds."""
    return seconds_between(_epoch(), utc_timestamp)


def epoch_to_utc(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", epoch_seconds, _epoch())


def instant_to_utc(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp, such as a broker's arrival time, to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def format_utc(epoch_seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return epoch_to_utc(epoch_seconds).cast("string")


def period_index(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``epoch_seconds``, counted from the epoch."""
    return F.floor(epoch_seconds / period_seconds)


def _to_local_seconds(epoch_seconds: Column, time_zone: str) -> Column:
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), time_zone)
    )


def local_hour(epoch_seconds: Column, time_zone: str) -> Column:
    """Return the hour of day (0-23) in ``time_zone``, accounting for daylight saving time."""
    return F.pmod(
        period_index(_to_local_seconds(epoch_seconds, time_zone), HOUR), F.lit(24)
    ).cast("int")


def local_date(epoch_seconds: Column, time_zone: str) -> Column:
    """Return the calendar date in ``time_zone``."""
    return F.date_from_unix_date(
        period_index(_to_local_seconds(epoch_seconds, time_zone), DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))
