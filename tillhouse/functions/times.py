"""Timestamp and date key expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    octet_length,
    timestamp_seconds,
    trunc,
    try_to_date,
    try_to_timestamp,
    unix_date,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

# Timestamp format used in the CSV exports.
EXPORT_TIME_FORMAT = "dd/MM/yyyy HH:mm"


def invoice_time(text: Column) -> Column:
    """Parse an export timestamp; null if the format does not match or the date is invalid."""
    utc_timestamp = try_to_timestamp(
        concat(text, lit("Z")), lit(f"{EXPORT_TIME_FORMAT}X")
    )
    # Reject signed years and the invalid year 0000, which the parser would otherwise accept.
    has_valid_year = (octet_length(text) == len(EXPORT_TIME_FORMAT)) & ~text.contains(
        "/0000"
    )
    return when(has_valid_year, utc_timestamp)


def to_calendar_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def first_day_of_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return trunc(to_calendar_date(timestamp), "month")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the month."""
    epoch_days = unix_date(first_day_of_month(timestamp)).cast("bigint")
    return timestamp_seconds(epoch_days * SECONDS_PER_DAY)


def date_id(date: Column | str) -> Column:
    """Convert a date to its date dimension key, a yyyyMMdd integer."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def date_of_id(key: Column) -> Column:
    """Parse a yyyyMMdd key as a date; null if invalid."""
    return try_to_date(key.cast("string"), "yyyyMMdd")


def month_id(timestamp: Column | str) -> Column:
    """Convert a timestamp to a yyyyMM integer, or 0 if it is null."""
    date = to_calendar_date(timestamp)
    return coalesce(year(date) * 100 + month(date), lit(0))
