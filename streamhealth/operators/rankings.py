"""Top-N stream rankings by traffic and errors.

Each ranking filters on ``row_number``, so Spark keeps only the top rows of each task before the
shuffle, regardless of how many streams a group contains.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import sums
from streamhealth.functions.health import availability, error_rate, compare_error_rate
from streamhealth.functions.text import is_stream_title
from streamhealth.operators.reports import (
    COUNT_COLUMNS,
    hour_start,
    sum_counts,
    filter_valid_reports,
    utc_date,
    utc_hour,
)


def rank_busiest_streams(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` streams by requests per component and hour, with their traffic share."""
    reports = filter_valid_reports(feed).select(
        "component", utc_hour(), "title", *COUNT_COLUMNS
    )
    ranked_df = _rank_top_titles(
        reports, ["component", "hour"], COUNT_COLUMNS, "total_count", top_n
    )
    return ranked_df.select(
        "component",
        hour_start(),
        F.col("rank").alias("traffic_rank"),
        *("title", *COUNT_COLUMNS),
        availability().alias("availability"),
        (F.col("total_count") / F.col("group_sum")).alias("traffic_share"),
    )


def find_top_error_sources(
    feed: DataFrame, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return the streams that account for at least ``min_share`` of their component's errors.

    Per-stream sums are small enough to compute exactly, so no approximate sketch is needed. At
    most ``1 / min_share`` streams can qualify, so limiting the ranking to that many drops none.
    """
    error_reports = feed.filter(
        (F.col("error_count") > 0) & is_stream_title(F.col("title"))
    )
    max_streams = floor(1 / min_share)
    ranked_df = _rank_top_titles(
        error_reports, ["component"], ["error_count"], "error_count", max_streams
    )
    return ranked_df.filter(
        compare_error_rate(min_share, "error_count", "group_sum") >= 0
    ).select(
        "component",
        "title",
        F.col("group_sum").alias("component_errors"),
        "error_count",
    )


def _rank_top_titles(
    df: DataFrame,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
    measure: str,
    top_n: int,
) -> DataFrame:
    """Return each group's top titles by summed ``measure``, with ``rank`` and ``group_sum``.

    The group's subtotal row is included in the ranking and sorts first, so a single scan yields
    both the title totals and the group total.
    """
    totals = df.groupingSets(
        [[*group_cols, "title"], group_cols], *group_cols, "title"
    ).agg(*sums(*sum_cols))
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc(measure), F.asc_nulls_first("title")
    )
    return (
        totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n + 1)
        .withColumn("group_sum", F.max(measure).over(Window.partitionBy(*group_cols)))
        .filter(F.col("title").isNotNull())
        .withColumn("rank", F.col("place") - 1)
    )


def rank_worst_streams(
    feed: DataFrame, top_n: int = 10, min_requests: int = 1000
) -> DataFrame:
    """Return the least available streams per component and day, each with its top host by errors.

    Streams with no errors or fewer than ``min_requests`` requests that day are excluded.
    """
    day_keys = ["component", "utc_date"]
    host_counts = sum_counts(
        filter_valid_reports(feed), "component", utc_date(), "title", "host"
    )
    host_sort_key = F.struct(
        (-F.col("error_count")).alias("order"),
        F.col("host").isNull(),
        "host",
        "error_count",
    )
    rank_window = Window.partitionBy(*day_keys).orderBy(
        error_rate().desc(), F.desc("error_count"), "title"
    )
    return (
        host_counts.groupBy(*day_keys, "title")
        .agg(*sums(*COUNT_COLUMNS), F.min(host_sort_key).alias("worst"))
        .filter((F.col("total_count") >= min_requests) & (F.col("error_count") > 0))
        .withColumn("worst_rank", F.row_number().over(rank_window))
        .filter(F.col("worst_rank") <= top_n)
        .select(
            *(*day_keys, "worst_rank", "title", *COUNT_COLUMNS),
            availability().alias("availability"),
            F.col("worst.host").alias("worst_host"),
            F.col("worst.error_count").alias("worst_host_errors"),
        )
    )
