"""Date expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def day_start(unix_day: int) -> Column:
    """Return the timestamp of midnight UTC, ``unix_day`` days after the Unix epoch."""
    return timestamp_seconds(lit(unix_day * _SECONDS_PER_DAY))


def period_start(timestamp: Column, unit: str) -> Column:
    """Return the first day of the timestamp's ``week`` (starting Monday), ``month``, ``quarter`` or ``year``."""
    return trunc(utc_date(timestamp), unit)
