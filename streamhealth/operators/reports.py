"""Validation filters and timestamp parsing for feed rows (*reports*).

Fact tables retain invalid counts so that they reconcile with the exports; analyses exclude them.
Each filter adds ``bucket``, in UTC for both feeds, and casts the counts to ``long``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import sums
from streamhealth.functions import clock
from streamhealth.functions.text import is_stream_title, title_id

COUNT_COLUMNS = ("error_count", "total_count")
HOST_KEYS = ("component", "host")


def filter_valid_time_reports(feed: DataFrame) -> DataFrame:
    """Return availability rows with a valid UTC timestamp, parsed into ``epoch_ms``."""
    time_text = F.col("time_text")
    return feed.filter(clock.is_utc_time(time_text)).withColumns(
        {
            "bucket": clock.minute_to_bucket(clock.extract_utc_minute(time_text)),
            "epoch_ms": clock.extract_epoch_ms(time_text),
            **{count_col: F.col(count_col).cast("long") for count_col in COUNT_COLUMNS},
        }
    )


def filter_valid_reports(feed: DataFrame) -> DataFrame:
    """Return reports with a valid timestamp, a stream title and valid counts.

    Counts are valid when the total is positive and errors are between zero and the total.
    """
    errors, total = map(F.col, COUNT_COLUMNS)
    has_valid_counts = (total > 0) & (errors >= 0) & (errors <= total)
    return filter_valid_time_reports(
        feed.filter(has_valid_counts & is_stream_title(F.col("title")))
    )


def filter_host_reports(feed: DataFrame) -> DataFrame:
    """Return valid reports with a non-null host."""
    return filter_valid_reports(feed.filter(F.col("host").isNotNull()))


def filter_stream_reports(feed: DataFrame) -> DataFrame:
    """Return valid reports whose title ends in a valid ID, extracted as ``stream_id``."""
    reports = filter_valid_reports(feed).withColumn(
        "stream_id", title_id(F.col("title"))
    )
    return reports.filter(F.col("stream_id").isNotNull())


def filter_complete_success_reports(feed: DataFrame) -> DataFrame:
    """Return success rows with a parseable ``minute`` and a non-null stream ID and counts."""
    time_text = F.col("time_text")
    complete_df = feed.filter(
        F.col("stream_id").isNotNull()
        & F.col("failures").isNotNull()
        & F.col("successes").isNotNull()
        & clock.has_minute_prefix(time_text)
    )
    return complete_df.withColumn(
        "minute", clock.extract_minute_prefix(time_text)
    ).withColumns(
        {
            "bucket": clock.minute_to_bucket(F.col("minute")),
            "failures": F.col("failures").cast("long"),
            "successes": F.col("successes").cast("long"),
        }
    )


def filter_valid_success_reports(feed: DataFrame) -> DataFrame:
    """Return complete success reports with at least one request and no negative counts."""
    failures = F.col("failures")
    successes = F.col("successes")
    has_valid_counts = (
        (failures >= 0) & (successes >= 0) & ((failures > 0) | (successes > 0))
    )
    return filter_complete_success_reports(feed.filter(has_valid_counts))


def sum_counts(reports: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the error and request counts per key."""
    return reports.groupBy(*keys).agg(*sums(*COUNT_COLUMNS))


def utc_date() -> Column:
    return clock.epoch_day_to_date(clock.bucket_to_day(F.col("bucket"))).alias(
        "utc_date"
    )


def utc_date_key() -> Column:
    return clock.date_key(
        clock.epoch_day_to_date(clock.bucket_to_day(F.col("bucket")))
    ).alias("date_key")


def utc_hour() -> Column:
    return clock.bucket_to_hour(F.col("bucket")).alias("hour")


def bucket_start() -> Column:
    return clock.bucket_start(F.col("bucket")).alias("bucket_start")


def hour_start() -> Column:
    return clock.hour_start(F.col("hour")).alias("hour_start")
