"""Date and time arithmetic on timestamps.

Spark's date functions interpret timestamps in the session time zone. These helpers use epoch time
instead, so reports do not depend on that setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket_index(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains `instant`."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def time_bucket_start(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the start timestamp of the time bucket that contains `instant`."""
    return F.timestamp_seconds(
        time_bucket_index(instant, bucket_seconds) * bucket_seconds
    )


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the UTC week that contains `instant`."""
    return F.trunc(utc_day(instant), "week")


def hour_of_day(instant: Column | str, zone: str = "UTC") -> Column:
    """Return the hour of the day (0-23) in `zone`."""
    return F.pmod(
        time_bucket_index(F.from_utc_timestamp(instant, zone), HOUR), 24
    ).cast("int")


def weekday(instant: Column | str, zone: str = "UTC") -> Column:
    """Return the ISO day of the week in `zone`, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_day(F.from_utc_timestamp(instant, zone))) + 1


def is_weekend(instant: Column | str) -> Column:
    return weekday(instant) >= 6


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds, after truncating both timestamps to the second."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("bigint") * 1_000_000
    )
