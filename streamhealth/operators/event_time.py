"""Enrich, bucket and filter feed rows by event time."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import alias_columns, sums
from streamhealth.functions import clock
from streamhealth.functions.text import is_stream_title
from streamhealth.operators.facts import SUCCESS_UTC_OFFSET_MINUTES
from streamhealth.operators.reports import COUNT_COLUMNS


def utc_today() -> date:
    return datetime.now(UTC).date()


def with_epoch_ms(df: DataFrame, column: str = "time_text") -> DataFrame:
    """Add ``epoch_ms``, which is null unless ``column`` holds a valid UTC timestamp."""
    time_text = F.col(column)
    return df.withColumn(
        "epoch_ms",
        F.when(clock.is_utc_time(time_text), clock.extract_epoch_ms(time_text)),
    )


def with_calendar(df: DataFrame, column: str = "epoch_ms") -> DataFrame:
    """Add the UTC ``date_text``, ``minute_of_hour`` and time keys from epoch milliseconds."""
    epoch_minute = clock.floor_div(F.col(column), clock.MS_PER_MINUTE)
    return df.withColumns(
        {
            "date_text": clock.minute_to_date(epoch_minute).cast("string"),
            "minute_of_hour": F.pmod(epoch_minute, 60).cast("int"),
            **clock.build_time_keys(epoch_minute),
        }
    )


def with_utc_keys(
    df: DataFrame, bucket_minutes: int = clock.BUCKET_MINUTES
) -> DataFrame:
    """Add the availability feed's UTC time keys, which are null for invalid timestamps."""
    return _with_time_keys(
        df, clock.parse_utc_minute(F.col("time_text")), bucket_minutes
    )


def with_offset_keys(
    df: DataFrame, offset_minutes: int = SUCCESS_UTC_OFFSET_MINUTES
) -> DataFrame:
    """Add the success feed's time keys from the timestamp's minute prefix and a fixed UTC offset."""
    local_minute = clock.parse_minute_prefix(F.col("time_text")) + offset_minutes
    return _with_time_keys(df, local_minute, clock.BUCKET_MINUTES)


def _with_time_keys(df: DataFrame, minute: Column, bucket_minutes: int) -> DataFrame:
    time_keys = clock.build_time_keys(F.col("decoded_minute"), bucket_minutes)
    return (
        df.withColumn("decoded_minute", minute)
        .withColumns(time_keys)
        .drop("decoded_minute")
    )


def aggregate_by_bucket(
    feed: DataFrame, bucket_minutes: int, by: tuple[str, ...]
) -> DataFrame:
    """Aggregate row, error and request counts into time buckets that restart every hour.

    Raises:
        ValueError: ``bucket_minutes`` isn't positive.
    """
    time_keys = clock.build_time_keys(F.col("minute"), bucket_minutes)
    time_text = F.col("time_text")
    return (
        feed.filter(is_stream_title(F.col("title")) & clock.is_utc_time(time_text))
        .withColumn("minute", clock.extract_utc_minute(time_text))
        .withColumn("minute", F.col("minute") - F.pmod("minute", 60) % bucket_minutes)
        .groupBy(*by, "minute")
        .agg(F.count("*").alias("row_count"), *sums(*COUNT_COLUMNS))
        .select(*by, *alias_columns(time_keys), "row_count", *COUNT_COLUMNS)
    )


def is_in_date_range(first: date, last: date) -> Column:
    """Check whether ``time_text`` starts with a date from ``first`` to ``last``, inclusive.

    Comparing the raw string allows predicate pushdown, so Parquet statistics can skip the files
    for other days.
    """
    time_text = F.col("time_text")
    return (time_text >= first.isoformat()) & (
        time_text < (last + timedelta(days=1)).isoformat()
    )


def filter_today_and_yesterday(
    feed: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Return the rows from the run date or the previous day, with a ``day_label`` column.

    The run date defaults to the current UTC date. The filter uses event time, so late-arriving
    rows are included.
    """
    run_date = run_date or utc_today()
    time_text = F.col("time_text")
    day_label = F.when(time_text.startswith(run_date.isoformat()), "today").otherwise(
        "yesterday"
    )
    is_in_range = is_in_date_range(
        run_date - timedelta(days=1), run_date
    ) & clock.is_utc_time(time_text)
    return feed.filter(is_in_range).withColumn("day_label", day_label)
