"""Timestamp parsing and the integer time periods that jobs group by.

A *minute*, *bucket*, *hour* or *day* is the number of such periods since the Unix epoch, negative
before it. These integers are cheap to group and compare, adjacent periods differ by one, and unlike
Spark's zoned timestamps they don't depend on the session time zone. They are converted to dates and
``timestamp_ntz`` values only on output.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamhealth.functions.text import ascii_slice

BUCKET_MINUTES = 15
BUCKETS_PER_HOUR = 60 // BUCKET_MINUTES
BUCKETS_PER_DAY = 24 * BUCKETS_PER_HOUR
MINUTES_PER_DAY = 24 * 60
MS_PER_MINUTE = 60_000

TIME_KEYS = ("date_key", "hour_key", "minute_key")

# Timestamp formats of the two feeds. The date cast rejects invalid dates, except for the year 0.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-[01]\d-[0-3]\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_LOCAL_TIME_PATTERN = (
    rf"\A{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,9}}+)?+"
)
_UTC_TIME_PATTERN = rf"{_LOCAL_TIME_PATTERN}(?: UTC|Z)\z"
_ZONED_TIME_PATTERN = rf"{_LOCAL_TIME_PATTERN}(?: UTC|Z|([+-](?:0\d|1[0-4])[0-5]\d))?\z"
_MINUTE_PREFIX_PATTERN = rf"(?s)\A{_DATE_PATTERN}.{_HOUR_MINUTE_PATTERN}"


def is_utc_time(text: Column) -> Column:
    """Check whether the entire string is a valid timestamp like ``2020-03-01 00:05:00.000 UTC``.

    ``T`` may replace the first space, ``Z`` may replace `` UTC``, and the fraction has up to nine
    digits. Padding and offsets are invalid. Filtering on this is cheaper than filtering on a
    parsed timestamp, which Catalyst would parse once for the filter and again for the projection.
    """
    return text.rlike(_UTC_TIME_PATTERN) & _extract_date(text).isNotNull()


def has_minute_prefix(text: Column) -> Column:
    """Check that characters 1-10 are a valid date and 12-16 a valid ``HH:mm``; ignore the rest."""
    return text.rlike(_MINUTE_PREFIX_PATTERN) & _extract_date(text).isNotNull()


def extract_utc_minute(text: Column) -> Column:
    """Extract the epoch minute from a string validated by :func:`is_utc_time`."""
    return _to_epoch_minute(
        _extract_date(text), ascii_slice(text, 12, 2), ascii_slice(text, 15, 2)
    )


def extract_minute_prefix(text: Column) -> Column:
    """Extract the epoch minute from a string validated by :func:`has_minute_prefix`.

    The separator after the date can be any character, so the time's byte offset isn't fixed.
    """
    return _to_epoch_minute(
        _extract_date(text), F.substring(text, 12, 2), F.substring(text, 15, 2)
    )


def _extract_date(text: Column) -> Column:
    return ascii_slice(text, 1, 10).try_cast("date")


def _to_epoch_minute(day: Column, hour: Column, minute: Column) -> Column:
    midnight = F.unix_date(day).cast("long") * MINUTES_PER_DAY
    return midnight + hour.try_cast("int") * 60 + minute.try_cast("int")


def extract_epoch_ms(text: Column) -> Column:
    """Extract epoch milliseconds, truncated, from a string validated by :func:`is_utc_time`."""
    return F.unix_millis(text.try_cast("timestamp"))


def parse_utc_minute(text: Column) -> Column:
    """Parse a UTC timestamp string to an epoch minute, or null if it is invalid."""
    return F.when(text.rlike(_UTC_TIME_PATTERN), extract_utc_minute(text))


def parse_zoned_minute(text: Column) -> Column:
    """Like :func:`parse_utc_minute`, but also accept a ``+HHmm`` or ``-HHmm`` offset or no zone."""
    offset = F.coalesce(
        F.regexp_extract(text, _ZONED_TIME_PATTERN, 1).try_cast("int"), F.lit(0)
    )
    offset_minutes = (offset / 100).cast("int") * 60 + offset % 100
    return F.when(
        text.rlike(_ZONED_TIME_PATTERN), extract_utc_minute(text) - offset_minutes
    )


def parse_minute_prefix(text: Column) -> Column:
    """Parse the leading date and time to a UTC epoch minute, or null. Any offset is ignored."""
    return F.when(text.rlike(_MINUTE_PREFIX_PATTERN), extract_minute_prefix(text))


def timestamp_to_minute(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to an epoch minute."""
    return _to_epoch_minute(
        timestamp.cast("date"), F.hour(timestamp), F.minute(timestamp)
    )


def timestamp_to_epoch_us(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch microseconds."""
    us_of_minute = F.extract(F.lit("SECONDS"), timestamp) * 1_000_000
    return timestamp_to_minute(timestamp) * (MS_PER_MINUTE * 1000) + us_of_minute.cast(
        "long"
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``, so that times before 1970 are bucketed correctly."""
    return F.floor(value / divisor)


def minute_to_bucket(minute: Column) -> Column:
    return floor_div(minute, BUCKET_MINUTES)


def bucket_to_hour(bucket: Column) -> Column:
    return floor_div(bucket, BUCKETS_PER_HOUR)


def bucket_to_day(bucket: Column) -> Column:
    return floor_div(bucket, BUCKETS_PER_DAY)


def date_to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def epoch_day_to_date(day: Column) -> Column:
    return F.date_from_unix_date(day.cast("int"))


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``F.lit`` would apply the system time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    return F.timestamp_add(
        "MILLISECOND", epoch_ms, timestamp_literal(datetime(1970, 1, 1))
    )


def minute_to_timestamp(minute: Column) -> Column:
    return epoch_ms_to_timestamp(minute * MS_PER_MINUTE)


def bucket_start(bucket: Column) -> Column:
    return minute_to_timestamp(bucket * BUCKET_MINUTES)


def hour_start(hour: Column) -> Column:
    return minute_to_timestamp(hour * 60)


def date_key(day: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def minute_to_date(minute: Column) -> Column:
    return epoch_day_to_date(floor_div(minute, MINUTES_PER_DAY))


def build_time_keys(minute: Column, width: int = BUCKET_MINUTES) -> dict[str, Column]:
    """Build ``date_key``, ``hour_key`` and ``minute_key`` for the bucket containing ``minute``.

    Buckets of ``width`` minutes restart every hour, so the last one of an hour may be shorter.
    """
    if width <= 0:
        raise ValueError(f"the bucket width must be positive, not {width}")
    minute_of_hour = F.pmod(minute, 60).cast("int")
    return {
        "date_key": date_key(minute_to_date(minute)),
        "hour_key": floor_div(F.pmod(minute, MINUTES_PER_DAY), 60).cast("int"),
        "minute_key": minute_of_hour - minute_of_hour % width,
    }


def utc_offset_seconds(minute: Column, zone: str) -> Column:
    """Return the UTC offset of ``zone``, in seconds, at the given epoch minute."""
    seconds = minute * 60
    return (
        F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))
        - seconds
    )
