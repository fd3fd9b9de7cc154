"""Compare the availability and success feeds per stream ID and UTC bucket.

The feeds are unioned and aggregated rather than joined, which takes one shuffle and avoids join
skew from hot streams.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import sums
from streamhealth.functions.health import availability, is_degraded
from streamhealth.operators.reports import (
    COUNT_COLUMNS,
    bucket_start,
    filter_stream_reports,
    filter_valid_success_reports,
)

JOIN_KEYS = ("stream_id", "bucket")
COUNTER_COLUMNS = (*COUNT_COLUMNS, "failures", "successes")


def union_feeds(availability_feed: DataFrame, success_feed: DataFrame) -> DataFrame:
    """Union both feeds' valid reports, batch or streaming; the other feed's counters are null."""
    availability_rows = filter_stream_reports(availability_feed).select(
        *JOIN_KEYS, *COUNT_COLUMNS
    )
    success_rows = filter_valid_success_reports(success_feed).select(
        *JOIN_KEYS, "failures", "successes"
    )
    return availability_rows.unionByName(success_rows, allowMissingColumns=True)


def aggregate_unioned_feeds(unioned: DataFrame) -> DataFrame:
    return unioned.groupBy(*JOIN_KEYS).agg(*sums(*COUNTER_COLUMNS))


def compare_feeds(availability_feed: DataFrame, success_feed: DataFrame) -> DataFrame:
    """Return each stream's availability and success percentage for every bucket in either feed."""
    success_total = F.col("failures") + F.col("successes")
    presence = (
        F.when(success_total.isNull(), "availability_only")
        .when(F.col("total_count").isNull(), "success_only")
        .otherwise("both")
    )
    return aggregate_unioned_feeds(union_feeds(availability_feed, success_feed)).select(
        "stream_id",
        bucket_start(),
        F.col("total_count").alias("availability_total"),
        availability().alias("availability"),
        success_total.alias("success_total"),
        availability("failures", success_total).alias("success_pct"),
        presence.alias("presence"),
    )


def filter_degraded_in_both(totals: DataFrame) -> DataFrame:
    """Filter the output of :func:`aggregate_unioned_feeds` to buckets degraded in both feeds."""
    degraded_in_both = is_degraded() & is_degraded(
        "failures", F.col("failures") + F.col("successes")
    )
    return totals.filter(degraded_in_both).select(
        "stream_id", bucket_start(), *COUNTER_COLUMNS
    )
