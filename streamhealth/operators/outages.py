"""Detect stream outages, facility-wide outages and gaps in host reporting."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import sums
from streamhealth.functions import clock
from streamhealth.functions.clock import BUCKET_MINUTES
from streamhealth.functions.health import availability, is_degraded
from streamhealth.operators.reports import (
    COUNT_COLUMNS,
    HOST_KEYS,
    bucket_start,
    filter_complete_success_reports,
    filter_host_reports,
    filter_stream_reports,
    sum_counts,
    filter_valid_time_reports,
    filter_valid_reports,
)
from streamhealth.scratch import materialize


def with_run_id(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run``, an id shared by consecutive buckets of the same key (gaps and islands).

    The input has one row per key and bucket, so a window partition holds at most 96 rows per day.
    """
    window = Window.partitionBy(*keys).orderBy("bucket")
    return buckets.withColumn("run", F.col("bucket") - F.row_number().over(window))


def _find_degraded_runs(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find maximal runs of degraded buckets, from ``first_bucket`` to ``end_bucket`` (exclusive)."""
    degraded_buckets = sum_counts(reports, *keys, "bucket").filter(is_degraded())
    runs = with_run_id(degraded_buckets, keys).groupBy(*keys, "run")
    return runs.agg(
        F.min("bucket").alias("first_bucket"),
        (F.max("bucket") + 1).alias("end_bucket"),
        *sums(*COUNT_COLUMNS),
        F.min(availability()).alias("worst_availability"),
    ).withColumns(
        {
            "started_at": clock.bucket_start(F.col("first_bucket")),
            "ended_at": clock.bucket_start(F.col("end_bucket")),
        }
    )


def find_stream_outages(feed: DataFrame) -> DataFrame:
    """Find outages per component and stream, with duration, impact and time since the previous one.

    An outage ends at the first bucket that is healthy or has no rows.
    """
    keys = ["component", "title"]
    first_bucket = F.col("first_bucket")
    end_bucket = F.col("end_bucket")
    previous_end = F.lag(end_bucket).over(
        Window.partitionBy(*keys).orderBy(first_bucket)
    )
    return _find_degraded_runs(filter_valid_reports(feed), keys).select(
        *(*keys, "started_at", "ended_at"),
        ((end_bucket - first_bucket) * BUCKET_MINUTES).alias("duration_minutes"),
        *(*COUNT_COLUMNS, "worst_availability"),
        ((first_bucket - previous_end) * BUCKET_MINUTES).alias(
            "minutes_since_previous"
        ),
    )


def count_failures_during_outages(
    availability_feed: DataFrame, success_feed: DataFrame, buckets_after: int = 2
) -> DataFrame:
    """Sum a stream's success feed counts over each outage and the next ``buckets_after`` buckets.

    Each outage is exploded into its buckets, which turns the range join into an equi-join against
    one pre-aggregated row per stream and bucket.
    """
    outage_columns = ["stream_id", "started_at", "ended_at", "error_count"]
    bucket_range = F.sequence("first_bucket", F.col("end_bucket") - 1 + buckets_after)
    outage_buckets = _find_degraded_runs(
        filter_stream_reports(availability_feed), ["stream_id"]
    ).select(*outage_columns, F.explode(bucket_range).alias("bucket"))
    success_columns = ["success_rows", "failures", "successes"]
    success_buckets = (
        filter_complete_success_reports(success_feed)
        .groupBy("stream_id", "bucket")
        .agg(F.count("*").alias("success_rows"), *sums("failures", "successes"))
    )
    return (
        outage_buckets.join(success_buckets, ["stream_id", "bucket"], "left")
        .groupBy(*outage_columns)
        .agg(
            *(
                F.coalesce(F.sum(column), F.lit(0)).alias(column)
                for column in success_columns
            )
        )
    )


def filter_facility_reports(feed: DataFrame) -> DataFrame:
    """Return the valid reports that have both a host and a facility."""
    return filter_host_reports(feed.filter(F.col("c_facility").isNotNull()))


def find_facility_outages(feed: DataFrame) -> DataFrame:
    """Find the buckets in which a majority of a facility's hosts, and at least two, were degraded.

    Outages are rare, so affected streams are counted in a second pass over the failed hosts only.
    """
    keys = ["c_facility", "bucket"]
    reports = filter_facility_reports(feed)
    host_buckets = materialize(sum_counts(reports, *keys, "host")).withColumn(
        "degraded", is_degraded()
    )
    degraded_host_count = F.col("degraded_hosts")
    outages = (
        host_buckets.groupBy(*keys)
        .agg(
            F.count("*").alias("host_count"),
            F.count_if("degraded").alias("degraded_hosts"),
            *sums(*COUNT_COLUMNS),
        )
        .filter(
            (degraded_host_count >= 2) & (2 * degraded_host_count > F.col("host_count"))
        )
    )
    failed_hosts = materialize(
        host_buckets.filter("degraded").select(*keys, "host").join(outages, keys)
    )
    return (
        reports.filter(F.col("error_count") > 0)
        .select(*keys, "host", "title")
        .join(failed_hosts, [*keys, "host"])
        .groupBy(*outages.columns)
        .agg(F.count_distinct("title").alias("titles_hit"))
        .select(
            "c_facility",
            bucket_start(),
            "host_count",
            "degraded_hosts",
            "titles_hit",
            *COUNT_COLUMNS,
        )
    )


def find_reporting_gaps(
    feed: DataFrame, gap_threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find periods longer than ``gap_threshold`` in which a host sent no reports.

    These gaps don't show up in availability metrics. The threshold must be at least one bucket
    long, so only the first and last timestamp of each bucket are needed.
    """
    if gap_threshold < timedelta(minutes=BUCKET_MINUTES):
        raise ValueError(
            f"gaps must be at least {BUCKET_MINUTES} minutes, not {gap_threshold}"
        )
    host_window = Window.partitionBy(*HOST_KEYS).orderBy("bucket")
    return (
        filter_valid_time_reports(feed.filter(F.col("host").isNotNull()))
        .groupBy(*HOST_KEYS, "bucket")
        .agg(F.min("epoch_ms").alias("first_ms"), F.max("epoch_ms").alias("last_ms"))
        .withColumn("before_ms", F.lag("last_ms").over(host_window))
        .withColumn(
            "empty_buckets", F.col("bucket") - F.lag("bucket").over(host_window) - 1
        )
        .withColumn("gap_ms", F.col("first_ms") - F.col("before_ms"))
        .filter(F.col("gap_ms") > gap_threshold // timedelta(milliseconds=1))
        .select(
            *HOST_KEYS,
            clock.epoch_ms_to_timestamp(F.col("before_ms")).alias("last_seen_at"),
            clock.epoch_ms_to_timestamp(F.col("first_ms")).alias("next_seen_at"),
            *("gap_ms", "empty_buckets"),
        )
    )
