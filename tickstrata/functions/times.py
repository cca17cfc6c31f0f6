"""Event-time parsing and UTC date arithmetic based on epoch microseconds."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    left,
    length,
    lit,
    pmod,
    rpad,
    rtrim,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from tickstrata.functions.numbers import floor_divide
from tickstrata.functions.text import is_full_match

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Exclusive upper bounds used to infer an epoch timestamp's unit from its magnitude.
EPOCH_SECONDS_LIMIT = 10**11
EPOCH_MILLIS_LIMIT = 10**14
EPOCH_MICROS_LIMIT = 10**17

# The two timestamp formats that producers use.
EPOCH_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[ T]{_HOUR_MINUTE_PATTERN}(?::[0-5][0-9](?:\.[0-9]++)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?)?"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``timestamp``."""
    return floor_divide(unix_micros(timestamp), to_micros(bucket_size))


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return timestamp_micros(bucket_index * to_micros(bucket_size))


def floor_time(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its time bucket."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_micros(bucket_size)))
    )


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def event_time(text: Column) -> Column:
    """Parse epoch seconds, epoch milliseconds or an ISO timestamp; return null for anything else.

    Numeric strings are always epoch values, with the unit inferred from their magnitude. Trying seconds
    first would put a millisecond tick tens of thousands of years ahead, making all subsequent ticks late.
    """
    return when(is_full_match(text, EPOCH_PATTERN), _parse_epoch_timestamp(text)).when(
        is_full_match(text, ISO_TIMESTAMP_PATTERN), _parse_iso_timestamp(text)
    )


def detect_time_format(text: Column, timestamp: Column) -> Column:
    """Return the format of ``text``, given the ``timestamp`` that ``event_time`` parsed from it."""
    return (
        when(timestamp.isNull(), "unreadable")
        .when(text.contains("-"), "text")
        .when(_parse_integer_part(text) < EPOCH_SECONDS_LIMIT, "seconds")
        .otherwise("millis")
    )


def parse_epoch_micros(text: Column) -> Column:
    """Parse epoch values too large for milliseconds as microseconds, to handle a known producer bug."""
    epoch_value = when(is_full_match(text, "[0-9]++"), text.try_cast("long"))
    return when(
        (epoch_value >= EPOCH_MILLIS_LIMIT) & (epoch_value < EPOCH_MICROS_LIMIT),
        timestamp_micros(epoch_value),
    )


def _parse_integer_part(text: Column) -> Column:
    return substring_index(text, ".", 1).try_cast("long")


def _parse_epoch_timestamp(text: Column) -> Column:
    integer_part = _parse_integer_part(text)

    def scale_to_micros(fraction_digits: int) -> Column:
        fraction = rpad(substring_index(text, ".", -1), fraction_digits, "0").try_cast(
            "long"
        )
        return integer_part * 10**fraction_digits + when(
            text.contains("."), fraction
        ).otherwise(0)

    return timestamp_micros(
        when(integer_part < EPOCH_SECONDS_LIMIT, scale_to_micros(6)).when(
            integer_part < EPOCH_MILLIS_LIMIT, scale_to_micros(3)
        )
    )


def _parse_iso_timestamp(text: Column) -> Column:
    sign = substring(text, -6, 1)
    has_offset = sign.isin("+", "-") & (substring(text, -3, 1) == ":")
    hours, minutes = (
        substring(text, position, 2).try_cast("long") for position in (-5, -2)
    )
    offset_minutes = (hours * 60 + minutes) * when(sign == "-", -1).otherwise(1)
    local_datetime = when(has_offset, left(text, length(text) - 6)).otherwise(
        rtrim(text, lit("Z"))
    )
    # Spark only accepts a time zone after the seconds field, so pad shorter formats first.
    padding = substring(lit("0000-00-00 00:00:00"), length(local_datetime) + 1, 9)
    as_utc = concat(local_datetime, padding, lit("Z")).try_cast("timestamp")
    return timestamp_micros(
        unix_micros(as_utc)
        - when(has_offset, offset_minutes * to_micros(MINUTE)).otherwise(0)
    )
