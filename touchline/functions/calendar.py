"""UTC date and hour expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MICROS_PER_HOUR = 3_600_000_000


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def on_utc_days(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range. Supports predicate pushdown."""
    start = datetime.combine(start_date, time.min, UTC)
    end = datetime.combine(end_date, time.min, UTC) + timedelta(days=1)
    return (timestamp >= lit(start)) & (timestamp < lit(end))
