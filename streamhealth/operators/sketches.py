"""Approximate distinct counts from sketches that can be stored and merged later.

Theta sketches are used because they depend only on the set of values, not on input order or
duplicates. They are exact up to 16,384 values, and beyond that have a standard error of 0.8%.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import alias_columns, sums
from streamhealth.functions.text import is_stream_title
from streamhealth.operators.reports import filter_valid_time_reports, utc_date

LOG2_SKETCH_SIZE = 14

_SKETCH_COLUMNS = ("titles", "pairs")


def build_daily_activity_sketches(feed: DataFrame) -> DataFrame:
    """Return the row count and sketches of streams and stream-host pairs per component and day."""
    stream_reports = feed.filter(
        F.col("host").isNotNull() & is_stream_title(F.col("title"))
    )
    return (
        filter_valid_time_reports(stream_reports)
        .groupBy("component", utc_date())
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64("title"), LOG2_SKETCH_SIZE).alias("titles"),
            F.theta_sketch_agg(F.xxhash64("title", "host"), LOG2_SKETCH_SIZE).alias(
                "pairs"
            ),
        )
    )


def estimate_distinct_activity(
    sketches: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge the daily sketches per group and estimate distinct streams and stream-host pairs."""
    estimates = {
        f"approx_{name}": F.theta_sketch_estimate(
            F.theta_union_agg(name, LOG2_SKETCH_SIZE)
        )
        for name in _SKETCH_COLUMNS
    }
    return sketches.groupBy(*group_cols).agg(
        *sums("row_count"), *alias_columns(estimates)
    )
