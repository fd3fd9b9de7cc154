"""Version analysis for the versioned component. Versions are strings, so 1.1 and 1.10 differ."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.feeds import VERSIONED_COMPONENT
from streamhealth.frames import sums
from streamhealth.functions import clock
from streamhealth.functions.health import availability, error_rate
from streamhealth.operators.reports import (
    COUNT_COLUMNS,
    filter_host_reports,
    sum_counts,
    filter_valid_time_reports,
    filter_valid_reports,
    utc_date,
)
from streamhealth.scratch import materialize


def _filter_versioned_component(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("component") == VERSIONED_COMPONENT)


def _filter_known_host_and_version(feed: DataFrame) -> DataFrame:
    return _filter_versioned_component(feed).filter(
        F.col("host").isNotNull() & (F.col("app_version") != "")
    )


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build each host's version history (SCD Type 2) from the most frequent version per bucket.

    Gaps in reporting don't end a period, and a rollback starts a new one. The current period has a
    null ``valid_to``.
    """
    version_sort_key = F.struct((-F.col("count")).alias("order"), "app_version")
    time_window = Window.partitionBy("host").orderBy("bucket")
    version_changed = ~F.col("app_version").eqNullSafe(
        F.lag("app_version").over(time_window)
    )
    periods = (
        filter_valid_time_reports(_filter_known_host_and_version(feed))
        .groupBy("host", "bucket", "app_version")
        .count()
        .groupBy("host", "bucket")
        .agg(F.min(version_sort_key)["app_version"].alias("app_version"))
        .withColumn("changed", version_changed)
        .withColumn("period", F.count_if("changed").over(time_window))
        .groupBy("host", "period", "app_version")
        .agg(F.min("bucket").alias("bucket"), F.count("*").alias("bucket_count"))
    )
    return periods.select(
        "host",
        clock.bucket_start(F.col("bucket")).alias("valid_from"),
        clock.bucket_start(F.lead("bucket").over(time_window)).alias("valid_to"),
        "app_version",
        F.lag("app_version").over(time_window).alias("previous_version"),
        "bucket_count",
    )


def compare_versions(feed: DataFrame) -> DataFrame:
    """Compare each version's daily traffic share and availability with all other versions."""
    day_window = Window.partitionBy("utc_date")
    day_errors, day_total = (
        F.sum(count_col).over(day_window) for count_col in COUNT_COLUMNS
    )
    other_errors = day_errors - F.col("error_count")
    other_total = day_total - F.col("total_count")
    return (
        filter_valid_reports(_filter_versioned_component(feed))
        .groupBy(utc_date(), "app_version")
        .agg(F.count_distinct("host").alias("host_count"), *sums(*COUNT_COLUMNS))
        .withColumns(
            {
                "availability": availability(),
                "traffic_share": F.col("total_count") / day_total,
                "others_availability": availability(other_errors, other_total),
                "error_ratio": F.try_divide(
                    error_rate(), error_rate(other_errors, other_total)
                ),
            }
        )
    )


def compute_upgrade_impact(
    feed: DataFrame, span: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Compute each host's availability in the ``span`` before and after it first ran a new version.

    Time is binned into blocks of length ``span``. An upgrade's window overlaps only its own block
    and the two adjacent ones, so the range join becomes an equi-join on host and block.
    """
    span_ms = span // timedelta(milliseconds=1)
    reports = filter_host_reports(_filter_known_host_and_version(feed))
    timestamp_counts = materialize(
        sum_counts(reports, "host", "app_version", "epoch_ms")
    )
    upgrade_block = clock.floor_div(F.col("upgraded_ms"), span_ms)
    upgrades = (
        timestamp_counts.groupBy("host", "app_version")
        .agg(F.min("epoch_ms").alias("upgraded_ms"))
        .withColumn("first_ms", F.min("upgraded_ms").over(Window.partitionBy("host")))
        .filter(F.col("upgraded_ms") > F.col("first_ms"))
        .withColumn(
            "block", F.explode(F.sequence(upgrade_block - 1, upgrade_block + 1))
        )
    )
    binned_df = timestamp_counts.drop("app_version").withColumn(
        "block", clock.floor_div(F.col("epoch_ms"), span_ms)
    )
    offset_ms = F.col("epoch_ms") - F.col("upgraded_ms")
    period_filters = {
        "before": offset_ms.between(-span_ms, -1),
        "after": offset_ms.between(0, span_ms - 1),
    }
    return (
        binned_df.join(upgrades, ["host", "block"])
        .groupBy("host", "app_version", "upgraded_ms")
        .agg(
            *(
                F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(
                    f"{prefix}_{period}"
                )
                for period, condition in period_filters.items()
                for prefix, count_col in {
                    "errors": "error_count",
                    "total": "total_count",
                }.items()
            )
        )
        .select(
            *("host", "app_version"),
            clock.epoch_ms_to_timestamp(F.col("upgraded_ms")).alias("upgraded_at"),
            *("total_before", "total_after"),
            availability("errors_before", "total_before").alias("availability_before"),
            availability("errors_after", "total_after").alias("availability_after"),
        )
    )
