"""UTC date and timestamp helpers that are independent of the Spark session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def truncate_to_seconds(instant: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(instant))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Interval arithmetic would depend on DST in the session time zone."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_wall_clock(instant).cast("date")


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def plain_time(instant: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return _to_utc_wall_clock(instant).cast("string")


def display_time(instant: Column | str) -> Column:
    """Format a timestamp as `dd.MM.yyyy HH:mm:ss`."""
    return F.concat(
        F.date_format(utc_date(instant), "dd.MM.yyyy "), _time_of_day(instant)
    )


def compact_time(instant: Column | str) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss`."""
    time_digits = F.translate(_time_of_day(instant), ":", "")
    return F.concat(F.date_format(utc_date(instant), "yyyyMMdd_"), time_digits)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp string, assuming UTC if it has no offset."""
    since_epoch = text.cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_seconds(since_epoch.cast("decimal(19,6)"))
    return F.when(text.rlike(":.*[Z+-]"), text.cast("timestamp")).otherwise(
        utc_timestamp
    )


def _time_of_day(instant: Column | str) -> Column:
    return F.substring_index(plain_time(instant), " ", -1)


def _to_utc_wall_clock(instant: Column | str) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
