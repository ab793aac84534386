"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    current_timezone,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    substring,
    trunc,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def parse_time(column: str) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. The offset defaults to UTC and the time to midnight."""
    text = col(column)
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    suffix = (
        when(octet_length(text) == 10, "T00:00:00Z").when(has_offset, "").otherwise("Z")
    )
    # An explicit zone doubles the parsing cost, so skip it in UTC sessions. The optimizer evaluates this check once.
    normalized = when(current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        concat(text, suffix)
    )
    return when(_starts_with_date(text), normalized.try_cast("timestamp"))


def parse_date(column: str) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null if invalid."""
    text = col(column)
    return when(_starts_with_date(text), text.try_cast("date"))


def _starts_with_date(text: Column) -> Column:
    """Check for a date prefix. A plain cast also accepts year-only strings, and time-only strings (dated today)."""
    return (substring(text, 5, 1) == "-") & (substring(text, 8, 1) == "-")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing the timestamp."""
    return trunc(utc_date(timestamp), "week")


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on the given day."""
    return lit(datetime.combine(day, time.min, UTC))
