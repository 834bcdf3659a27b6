"""Date and time column expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    left,
    length,
    lit,
    rint,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400

# Larger epoch values are assumed to be milliseconds or invalid.
MAX_EPOCH_SECONDS = 9e9

UTC_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
_EPOCH_PATTERN = r"\A\d{1,10}\z"


def parse_time(text: Column) -> Column:
    """Parse a client-supplied timestamp string, returning null if it is invalid.

    Accepts a valid ``YYYY-MM-DD`` date, alone or followed by ``T`` or a space, ``hh:mm:ss``, an
    optional fraction and an optional zone (``Z``, ``+hh:mm``, ``-hh:mm``). Also accepts up to ten
    digits of epoch seconds. Spark's cast is too lenient: it gives a time-only string today's date.
    """
    iso_time = (
        when(text.endswith("Z"), text.try_cast("timestamp"))
        .when(length(text) == 10, concat(text, lit("T00:00:00Z")).try_cast("timestamp"))
        .when(substring(text, -6, 1).isin("+", "-"), _parse_offset_timestamp(text))
        .otherwise(concat(text, lit("Z")).try_cast("timestamp"))
    )
    epoch_time = timestamp_seconds(
        when(text.rlike(_EPOCH_PATTERN), text).cast("bigint")
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), iso_time).otherwise(epoch_time)


def _parse_offset_timestamp(text: Column) -> Column:
    """Parse a timestamp ending in a ``+hh:mm`` or ``-hh:mm`` UTC offset.

    The offset is applied arithmetically because Java rejects offsets beyond 18 hours.
    """
    local_time = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    hours, minutes = (
        substring(text, start, 2).try_cast("bigint") for start in (-5, -2)
    )
    offset_minutes = (hours * 60 + minutes) * when(
        substring(text, -6, 1) == "+", 1
    ).otherwise(-1)
    return timestamp_micros(
        unix_micros(local_time) - offset_minutes * 60 * MICROS_PER_SECOND
    )


def time_to_string(value: Column, sql_type: str) -> Column:
    """Cast a time column of any type to string: timestamps in UTC, integral values as digits."""
    if sql_type == "timestamp":
        epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
        value = timestamp_add("MICROSECOND", unix_micros(value), epoch)
    elif sql_type in ("float", "double"):
        digits = when(value % 1 == 0, value.try_cast("bigint")).cast("string")
        return coalesce(digits, value.cast("string"))
    return value.cast("string")


def is_plausible_epoch(seconds: Column) -> Column:
    return seconds.between(0, MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp at the nearest microsecond, or null if out of range."""
    valid_seconds = when(is_plausible_epoch(seconds), seconds)
    whole_seconds = floor(valid_seconds)
    micros = rint((valid_seconds - whole_seconds) * MICROS_PER_SECOND).cast("bigint")
    return timestamp_micros(whole_seconds * MICROS_PER_SECOND + micros)


def to_epoch_seconds(timestamp: Column) -> Column:
    return unix_micros(timestamp) / MICROS_PER_SECOND


def epoch_hour(seconds: Column) -> Column:
    """Convert in-range epoch seconds to whole hours since the Unix epoch."""
    return floor(floor(seconds) / 3_600)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an ``epoch_hour``."""
    return timestamp_micros(hour * MICROS_PER_HOUR)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))
