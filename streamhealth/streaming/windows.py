"""Streaming aggregations over time buckets and sliding windows."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamhealth.frames import run_concurrently, sums
from streamhealth.functions import clock
from streamhealth.functions.clock import BUCKETS_PER_HOUR
from streamhealth.functions.health import availability
from streamhealth.operators import cross_feed
from streamhealth.operators.reports import (
    COUNT_COLUMNS,
    bucket_start,
    filter_valid_reports,
    utc_date_key,
)
from streamhealth.plans.merge import merge_sums
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse
from streamhealth.streaming import runner
from streamhealth.streaming.arrivals import join_delivery_arrivals

REGION_WINDOWS = TableSpec("region_spans", sliced_by="date_key")
PUBLISHED_BUCKETS = TableSpec("published_buckets", sliced_by="date_key")
LATE_ROWS = TableSpec("late_rows")
STREAM_BUCKETS = TableSpec("stream_buckets", sliced_by="date_key")


def start_sliding_availability(
    feed: DataFrame, warehouse: Warehouse, poll_every: str | None = None
) -> StreamingQuery:
    """Maintain each region's totals over one-hour windows that slide every 15 minutes."""
    group_keys = ["component", "c_region", "bucket"]
    sum_columns = ["row_count", *COUNT_COLUMNS]
    window_starts = F.sequence(F.col("bucket") - BUCKETS_PER_HOUR + 1, "bucket")

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        # Pre-aggregate, then explode each bucket into its four windows, keyed by their first bucket.
        windows_df = (
            batch_df.groupBy(*group_keys)
            .agg(F.count("*").alias("row_count"), *sums(*COUNT_COLUMNS))
            .withColumn("bucket", F.explode(window_starts))
            .groupBy(*group_keys)
            .agg(*sums(*sum_columns))
        )
        merge_sums(
            load, REGION_WINDOWS, windows_df.select("*", utc_date_key()), sum_columns
        )

    stream_df = filter_valid_reports(feed).select(*group_keys, *COUNT_COLUMNS)
    return runner.start(stream_df, warehouse, process_batch, poll_every)


def sliding_availability(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(REGION_WINDOWS).select(
        *("component", "c_region", bucket_start().alias("span_start")),
        clock.bucket_start(F.col("bucket") + BUCKETS_PER_HOUR).alias("span_end"),
        *("row_count", *COUNT_COLUMNS, availability().alias("availability")),
    )


def start_late_cutoff(
    feed: DataFrame,
    read_deliveries: Callable[[], DataFrame],
    warehouse: Warehouse,
    allowed_lateness: timedelta = timedelta(hours=3),
    poll_every: str | None = None,
) -> StreamingQuery:
    """Maintain totals per component and bucket, finalized ``allowed_lateness`` after the bucket ends.

    Rows delivered after that cutoff go to the ``late_rows`` table and update only the late
    counters. Lateness is based on the recorded arrival time rather than processing time, so replays
    are deterministic. ``read_deliveries`` is called for every batch, and rows are buffered until
    their delivery is recorded.
    """
    microsecond = timedelta(microseconds=1)
    bucket_end_us = (F.col("bucket") + 1) * (
        timedelta(minutes=clock.BUCKET_MINUTES) // microsecond
    )
    is_past_cutoff = (
        F.col("arrived_us") > bucket_end_us + allowed_lateness // microsecond
    )
    is_late = F.col("late")
    counters = {
        "error_count": F.when(is_late, 0).otherwise(F.col("error_count")),
        "total_count": F.when(is_late, 0).otherwise(F.col("total_count")),
        "late_rows": is_late.cast("int"),
        "late_total": F.when(is_late, F.col("total_count")).otherwise(0),
    }

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        reports_df = filter_valid_reports(
            join_delivery_arrivals(load, batch_df, read_deliveries())
        )
        flagged_df = reports_df.withColumn("late", is_past_cutoff)
        buckets_df = (
            flagged_df.groupBy("component", "bucket")
            .agg(*(F.sum(value).alias(name) for name, value in counters.items()))
            .select("*", utc_date_key())
        )
        merge_totals = partial(
            merge_sums, load, PUBLISHED_BUCKETS, buckets_df, list(counters)
        )
        append_late_rows = partial(
            load.append, LATE_ROWS, flagged_df.filter(is_late).select(*feed.columns)
        )
        run_concurrently(warehouse.spark, [merge_totals, append_late_rows])

    return runner.start(feed, warehouse, process_batch, poll_every)


def published_buckets(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(PUBLISHED_BUCKETS).select(
        *("component", bucket_start(), *COUNT_COLUMNS),
        *(availability().alias("availability"), "late_rows", "late_total"),
    )


def start_feed_join(
    availability_feed: DataFrame,
    success_feed: DataFrame,
    warehouse: Warehouse,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Maintain both feeds' totals per stream and bucket, regardless of which feed arrives first."""

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        totals_df = cross_feed.aggregate_unioned_feeds(batch_df).select(
            "*", utc_date_key()
        )
        merge_sums(load, STREAM_BUCKETS, totals_df, cross_feed.COUNTER_COLUMNS)

    unioned_df = cross_feed.union_feeds(availability_feed, success_feed)
    return runner.start(unioned_df, warehouse, process_batch, poll_every)


def confirmed_outages(warehouse: Warehouse) -> DataFrame:
    """Return the buckets currently degraded in both feeds. Later rows may retract a result."""
    return cross_feed.filter_degraded_in_both(warehouse.read(STREAM_BUCKETS))
