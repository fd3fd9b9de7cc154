"""Column expressions for parsing numbers, stream ids and dates from strings.

Spark's casts tolerate padding and accept values like ``NaN``, so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STREAM_ID_LENGTH = 19

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_FILENAME_DATE_PATTERN = r"(?=([0-9]{4}_[0-9]{2}_[0-9]{2})_)"


def ascii_slice(text: Column, start: int, length: int) -> Column:
    """Take a substring by byte offset, avoiding a character scan. The slice must be ASCII."""
    return F.substring(text.cast("binary"), start, length).cast("string")


def is_decimal_number(text: Column) -> Column:
    return text.rlike(_DECIMAL_PATTERN)


def whole_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def decimal_number(text: Column) -> Column:
    """Parse digits with an optional sign, fraction and exponent as a double; null if invalid."""
    return F.when(is_decimal_number(text), text.try_cast("double"))


def is_stream_title(title: Column) -> Column:
    """Check that a title is long enough for a name before its id. False for a bare id or null."""
    return title.isNotNull() & (F.substring(title, STREAM_ID_LENGTH + 1, 1) != "")


def title_id(title: Column) -> Column:
    """Parse the stream id from a title's last 19 characters; null if they aren't an integer."""
    return whole_number(ascii_slice(title, -STREAM_ID_LENGTH, STREAM_ID_LENGTH))


def name_dates(name: Column) -> Column:
    """Extract the distinct valid ``yyyy_MM_dd_`` dates anywhere in a file name, in sorted order."""
    date_strings = F.regexp_extract_all(name, F.lit(_FILENAME_DATE_PATTERN), 1)
    dates = F.transform(
        date_strings, lambda text: F.translate(text, "_", "-").try_cast("date")
    )
    return F.array_sort(F.array_distinct(F.filter(dates, lambda day: F.year(day) > 0)))
