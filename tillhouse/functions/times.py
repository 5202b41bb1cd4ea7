"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    try_to_date,
    unix_date,
    unix_micros,
    when,
)

from tillhouse.functions.text import fully_matches

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Date formats used in the spreadsheets, each with the regex a value must match before parsing.
ISO_DATE = "yyyy-MM-dd"
DATE_FORMAT_PATTERNS = {
    ISO_DATE: r"\d{4}-\d\d-\d\d",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "dd-MMM-yyyy": r"\d\d-[A-Za-z]{3}-\d{4}",
}

# Event times are ISO 8601 strings with milliseconds and a compact offset, or epoch milliseconds.
ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d(?:\d\d)?)"
LAST_MILLISECOND_OF_9999 = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def now_truncated_to_second() -> datetime:
    """Return the current time, truncated to seconds to match the database's timestamp precision."""
    return datetime.now(UTC).replace(microsecond=0)


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal from a time-zone-aware ``datetime``."""
    return timestamp_micros(lit(to_micros(moment - EPOCH)))


def day(value: date) -> Column:
    """Create a date literal."""
    return lit(value.isoformat()).cast("date")


def in_date_range(
    col_name: str, first_day: date | None = None, last_day: date | None = None
) -> Column:
    """Check whether a date column is in an inclusive range. An omitted bound is open-ended."""
    on_or_after_start = col(col_name) >= day(first_day) if first_day else lit(True)
    return (
        on_or_after_start & (col(col_name) <= day(last_day))
        if last_day
        else on_or_after_start
    )


def read_date(text: Column, *notations: str) -> Column:
    """Parse a date using the first format that fully matches (default: all known formats)."""
    return coalesce(
        *[
            when(fully_matches(text, DATE_FORMAT_PATTERNS[fmt]), try_to_date(text, fmt))
            for fmt in notations or DATE_FORMAT_PATTERNS
        ]
    )


def read_instant(text: Column) -> Column:
    """Parse the whole string as epoch milliseconds or an ISO 8601 timestamp with milliseconds."""
    millis = text.try_cast("bigint")
    from_millis = when(millis <= LAST_MILLISECOND_OF_9999, timestamp_millis(millis))
    return when(
        fully_matches(text, ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp")
    ).when(fully_matches(text, r"\d+"), from_millis)


def time_bucket(moment: Column | str, interval: timedelta) -> Column:
    """Return the timestamp's bucket index, for epoch-aligned buckets of length ``interval``."""
    epoch_micros = unix_micros(moment)
    bucket_micros = lit(to_micros(interval))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def floor_timestamp(moment: Column | str, interval: timedelta) -> Column:
    """Round the timestamp down to a multiple of ``interval``, such as a second or an hour."""
    return timestamp_micros(time_bucket(moment, interval) * to_micros(interval))


def shift_timestamp(moment: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to the timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(moment) + to_micros(duration))


def nearest_second(moment: Column | str) -> Column:
    """Round the timestamp to the nearest second (half up)."""
    return floor_timestamp(shift_timestamp(moment, SECOND / 2), SECOND)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket(moment, DAY).cast("int"))


def utc_midnight(date_value: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return timestamp_micros(unix_date(date_value).cast("bigint") * to_micros(DAY))


def year_month(date_value: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_value, "yyyy-MM")
