"""Compute alerts and error bursts per host from one aggregated row per host and bucket."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import sums
from streamhealth.functions.health import compare_error_rate
from streamhealth.operators.reports import COUNT_COLUMNS, HOST_KEYS

# Hysteresis prevents flapping: an alert opens above the first rate and closes below the second.
ALERT_OPEN_RATE = Fraction(2, 100)
ALERT_CLOSE_RATE = Fraction(5, 1000)

BURST_SESSION_GAP = timedelta(minutes=20)


def build_daily_alert_segments(buckets: DataFrame) -> DataFrame:
    """Group each host's buckets per day into segments that share the last threshold crossed.

    ``crossing`` is true for the open threshold, false for the close threshold, and null until
    either is crossed that day. Each day's segments are therefore independent of other days.
    """
    host_day_keys = [*HOST_KEYS, "date_key"]
    day_window = Window.partitionBy(*host_day_keys).orderBy("bucket")
    crossing = F.when(compare_error_rate(ALERT_OPEN_RATE) > 0, True).when(
        compare_error_rate(ALERT_CLOSE_RATE) < 0, False
    )
    state_changed = ~F.col("crossing").eqNullSafe(F.lag("crossing").over(day_window))
    return (
        buckets.withColumn(
            "crossing", F.last(crossing, ignorenulls=True).over(day_window)
        )
        .withColumn("stretch", F.count_if(state_changed).over(day_window))
        .groupBy(*host_day_keys, "stretch", "crossing")
        .agg(
            F.min("bucket").alias("bucket"),
            F.count("*").alias("buckets"),
            *sums("error_count"),
        )
        .drop("stretch")
    )


def build_host_alerts(segments: DataFrame) -> DataFrame:
    """Merge each host's segments into alerts from ``opened_bucket`` to ``closed_bucket``, if any.

    No loop is needed: an alert is open exactly when the most recent threshold crossed was the open
    threshold. The closing bucket is excluded from the alert's totals.
    """
    host_window = Window.partitionBy(*HOST_KEYS).orderBy("bucket")
    is_open = F.col("is_open")
    was_open = F.col("was_open")
    latest_crossing = F.last("crossing", ignorenulls=True).over(host_window)
    return (
        segments.withColumn("is_open", F.coalesce(latest_crossing, F.lit(False)))
        .withColumn("was_open", F.lag("is_open", default=False).over(host_window))
        .filter(is_open | was_open)
        .withColumn("alert", F.count_if(~was_open).over(host_window))
        .groupBy(*HOST_KEYS, "alert")
        .agg(
            F.min("bucket").alias("opened_bucket"),
            F.max(F.when(~is_open, F.col("bucket"))).alias("closed_bucket"),
            F.sum(F.when(is_open, F.col("buckets"))).alias("bucket_count"),
            F.sum(F.when(is_open, F.col("error_count"))).alias("error_count"),
        )
        .drop("alert")
    )


def build_burst_fragments(reports: DataFrame) -> DataFrame:
    """Build one fragment per host and bucket. Buckets are shorter than the gap, so never split."""
    return reports.groupBy(*HOST_KEYS, "bucket").agg(
        F.min("epoch_ms").alias("first_ms"),
        F.max("epoch_ms").alias("last_ms"),
        F.count("*").alias("row_count"),
        *sums(*COUNT_COLUMNS),
    )


def merge_bursts(pieces: DataFrame, keys: Sequence[str] = HOST_KEYS) -> DataFrame:
    """Merge each key's ``first_ms`` to ``last_ms`` intervals that are at most a session gap apart.

    The output rows are valid fragments too, so they can be merged incrementally with later ones.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_ms", "last_ms")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap_ms = F.col("first_ms") - F.max("last_ms").over(preceding_window)
    return (
        pieces.withColumn(
            "starts", gap_ms > BURST_SESSION_GAP // timedelta(milliseconds=1)
        )
        .withColumn("burst", F.count_if("starts").over(cumulative_window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            *sums("row_count", *COUNT_COLUMNS),
        )
        .drop("burst")
    )
