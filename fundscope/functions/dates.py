"""Date and timestamp helpers: epoch conversion, strict ISO parsing and calendar arithmetic."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    month,
    pmod,
    regexp_extract,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
    year,
)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999

_DAY_MS = 86_400_000
_DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS_PATTERN = r"[0-5][0-9](?:\.[0-9]{1,6})?"
_ZONE_PATTERN = f"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"
_TIMESTAMP_PATTERN = (
    rf"\A({_DAY_PATTERN}T{_HOUR_MINUTE_PATTERN}:{_SECONDS_PATTERN}){_ZONE_PATTERN}\z"
)


def _epoch_to_date(epoch_time: Column, units_per_day: int) -> Column:
    midnight = epoch_time - pmod(epoch_time, lit(units_per_day))
    return date_from_unix_date(
        call_function("div", midnight, lit(units_per_day)).cast("int")
    )


def epoch_ms_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    return when(millis.between(FIRST_MS, LAST_MS), _epoch_to_date(millis, _DAY_MS))


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return _epoch_to_date(unix_micros(timestamp), _DAY_MS * 1000)


def format_utc_minute(timestamp: Column) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM' in UTC, truncating seconds."""
    csv_options = {"timestampFormat": "yyyy-MM-dd HH:mm", "timeZone": "UTC"}
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), csv_options))


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


def format_month(date_col: Column) -> Column:
    """Format a date as 'YYYY-MM'."""
    return substring_index(date_col.cast("string"), "-", 2)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates: 31 January to 1 February is 1."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("bigint")


def within_days(
    date_col: Column, today: date, days_before: int, days_after: int
) -> Column:
    """Check whether a date is in an inclusive window around today. Null dates return false."""
    in_range = date_col.between(
        today - timedelta(days=days_before), today + timedelta(days=days_after)
    )
    return coalesce(in_range, lit(False))


def parse_date(text: Column) -> Column:
    """Parse a date in strict 'YYYY-MM-DD' format, returning null for any other input."""
    return when(text.rlike(rf"\A{_DAY_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SS[.ffffff]' followed by 'Z' or an offset; return null if invalid.

    The offset is applied manually because Spark's cast rejects offsets beyond 18 hours.
    """
    wall_clock = concat(regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit("Z"))
    hours, minutes = (substring(text, pos, 2).try_cast("bigint") for pos in (-5, -2))
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = when(text.endswith("Z"), 0).otherwise(
        sign * (hours * 60 + minutes)
    )
    micros = unix_micros(wall_clock.try_cast("timestamp")) - offset_minutes * 60_000_000
    return when(
        micros.between(FIRST_MS * 1000, LAST_MS * 1000 + 999), timestamp_micros(micros)
    )
