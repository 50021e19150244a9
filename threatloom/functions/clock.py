"""UTC calendar features. Epoch arithmetic keeps them independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

from threatloom.schemas import INT

NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6
# A null timestamp is treated as noon on a weekday, the least anomalous default.
DEFAULT_HOUR = 12

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR
_SATURDAY = 5


def time_bucket(timestamp: Column, bucket_seconds: float) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(time_bucket(timestamp, _SECONDS_PER_DAY).cast(INT))


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return timestamp_seconds(
        time_bucket(timestamp, _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def hour_of_day(timestamp: Column) -> Column:
    """Return the UTC hour (0-23), or `DEFAULT_HOUR` for a null timestamp."""
    return coalesce(
        pmod(time_bucket(timestamp, _SECONDS_PER_HOUR), 24).cast(INT), lit(DEFAULT_HOUR)
    )


def is_night(timestamp: Column) -> Column:
    """Return whether `timestamp` is between 22:00:00 and 05:59:59, inclusive."""
    hour = hour_of_day(timestamp)
    return (hour >= NIGHT_START_HOUR) | (hour < NIGHT_END_HOUR)


def is_weekend(timestamp: Column) -> Column:
    """Return whether `timestamp` falls on a Saturday or Sunday; false if it is null."""
    return coalesce(weekday(utc_day(timestamp)) >= _SATURDAY, lit(False))


def time_features(timestamp: Column) -> dict[str, Column]:
    """Return the three calendar columns of a unified event, with flags encoded as 0 or 1."""
    return {
        "hour_of_day": hour_of_day(timestamp),
        "is_night": is_night(timestamp).cast(INT),
        "is_weekend": is_weekend(timestamp).cast(INT),
    }
