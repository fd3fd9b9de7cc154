"""Availability aggregated by time, location and component.

Percentages are computed as ratios of sums, so each stream is weighted by its traffic.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import sums
from streamhealth.functions import clock
from streamhealth.functions.health import (
    ERROR_BUDGET_RATE,
    availability,
    availability_ratio,
    error_budget_burn_rate,
    compare_error_rate,
)
from streamhealth.functions.text import is_stream_title, title_id
from streamhealth.operators.event_time import is_in_date_range
from streamhealth.operators.facts import SUCCESS_UTC_OFFSET_MINUTES
from streamhealth.operators.reports import (
    COUNT_COLUMNS,
    filter_complete_success_reports,
    hour_start,
    sum_counts,
    filter_valid_reports,
    utc_date,
    utc_hour,
)

_LOCATION_COLUMNS = ("c_region", "c_facility", "host")


def compute_weighted_availability(
    feed: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the fraction of error-free requests per group, over all rows with a stream title."""
    stream_reports = feed.filter(is_stream_title(F.col("title")))
    return sum_counts(stream_reports, *group_cols).withColumn(
        "availability_ratio", availability_ratio()
    )


def profile_titles(feed: DataFrame) -> DataFrame:
    """Return each distinct title with its stream ID, traffic and load validation status."""
    title = F.col("title")
    status = (
        F.when(~is_stream_title(title), "filtered")
        .when(F.col("stream_id").isNull(), "bad_stream_id")
        .otherwise("ok")
    )
    return (
        feed.groupBy("title")
        .agg(F.count("*").alias("row_count"), *sums("total_count"))
        .withColumn("stream_id", F.when(is_stream_title(title), title_id(title)))
        .select(
            "title",
            status.alias("title_status"),
            "stream_id",
            "row_count",
            "total_count",
        )
    )


def compute_daily_success_rates(success_feed: DataFrame) -> DataFrame:
    """Compute each stream's daily success percentage and the mean rate reported by the exporter.

    Day boundaries use the same UTC offset as the success fact table.
    """
    day = clock.floor_div(
        F.col("minute") + SUCCESS_UTC_OFFSET_MINUTES, clock.MINUTES_PER_DAY
    )
    errors = F.col("error_count")
    successes = F.col("success_count")
    return (
        filter_complete_success_reports(success_feed)
        .groupBy("component", "c_region", "stream_id", day.alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("failures").alias("error_count"),
            F.sum("successes").alias("success_count"),
            F.avg("success_rate").alias("mean_rate"),
        )
        .select(
            *("component", "c_region", "stream_id"),
            clock.date_key(clock.epoch_day_to_date(F.col("day"))).alias("date_key"),
            *("row_count", "error_count", "success_count"),
            availability(errors, errors + successes).alias("success_pct"),
            (F.col("mean_rate") * 100).alias("reported_pct"),
        )
    )


def compute_hourly_stream_availability(feed: DataFrame) -> DataFrame:
    """Compute hourly availability per stream, with the non-empty bucket count and worst bucket."""
    bucket_counts = sum_counts(
        filter_valid_reports(feed), "component", "title", "bucket"
    ).withColumns(
        {"bucket_count": F.lit(1), "worst_bucket_availability": availability()}
    )
    return _aggregate_by_period(
        bucket_counts, clock.hour_start(clock.bucket_to_hour(F.col("bucket")))
    )


def compute_daily_stream_availability(hourly_df: DataFrame) -> DataFrame:
    """Roll up hourly stream availability to days, so that the two grains always reconcile."""
    return _aggregate_by_period(
        hourly_df, F.col("period_start").cast("date").cast("timestamp_ntz")
    )


def _aggregate_by_period(df: DataFrame, period_start: Column) -> DataFrame:
    worst_col = "worst_bucket_availability"
    period_totals = df.groupBy(
        period_start.alias("period_start"), "component", "title"
    ).agg(*sums(*COUNT_COLUMNS, "bucket_count"), F.min(worst_col).alias(worst_col))
    return period_totals.select(
        *("period_start", "component", "title", *COUNT_COLUMNS),
        availability().alias("availability"),
        *("bucket_count", worst_col),
    )


def rollup_by_location(feed: DataFrame) -> DataFrame:
    """Compute daily availability per component, with subtotals per region, facility and host.

    ``depth`` is the number of location columns in the grouping set. It distinguishes a subtotal
    from a null in the data.
    """
    day_keys = ["utc_date", "component"]
    base_counts = sum_counts(
        filter_valid_reports(feed), utc_date(), "component", *_LOCATION_COLUMNS, "title"
    )
    grouping_sets = [
        [*day_keys, *_LOCATION_COLUMNS[:depth]]
        for depth in range(len(_LOCATION_COLUMNS) + 1)
    ]
    depth = sum(1 - F.grouping(column).cast("int") for column in _LOCATION_COLUMNS)
    subtotals = base_counts.groupingSets(
        grouping_sets, *day_keys, *_LOCATION_COLUMNS
    ).agg(
        depth.alias("depth"),
        *sums(*COUNT_COLUMNS),
        F.count_distinct("title").alias("title_count"),
    )
    return subtotals.select(
        *day_keys,
        "depth",
        *_LOCATION_COLUMNS,
        *COUNT_COLUMNS,
        availability().alias("availability"),
        "title_count",
    )


def compare_day_over_day(feed: DataFrame, run_date: date) -> DataFrame:
    """Compare each stream's traffic and availability on the run date with the previous day."""
    reports = filter_valid_reports(
        feed.filter(is_in_date_range(run_date - timedelta(days=1), run_date))
    )
    is_today = F.col("time_text").startswith(run_date.isoformat())
    pivoted_df = reports.groupBy("component", "title").agg(
        *(
            F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(
                f"{prefix}_{day}"
            )
            for day, condition in {"today": is_today, "yesterday": ~is_today}.items()
            for prefix, count_col in {
                "errors": "error_count",
                "total": "total_count",
            }.items()
        )
    )
    current_pct = availability("errors_today", "total_today")
    previous_pct = availability("errors_yesterday", "total_yesterday")
    presence = (
        F.when(previous_pct.isNull(), "new")
        .when(current_pct.isNull(), "gone")
        .otherwise("both")
    )
    return pivoted_df.select(
        *("component", "title", "total_today", "total_yesterday"),
        current_pct.alias("availability_today"),
        previous_pct.alias("availability_yesterday"),
        (current_pct - previous_pct).alias("change_points"),
        presence.alias("presence"),
    )


def compute_error_budget(feed: DataFrame) -> DataFrame:
    """Compute each stream's month-to-date error budget consumption for every day.

    ``first_breach_date`` stays set for the rest of the month, even after a recovery.
    """
    month_to_date = (
        Window.partitionBy("component", "title", "month")
        .orderBy("utc_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_breach = F.min(F.when(F.col("breached"), F.col("utc_date"))).over(
        month_to_date
    )
    return (
        sum_counts(filter_valid_reports(feed), "component", "title", utc_date())
        .withColumn("month", F.trunc("utc_date", "month"))
        .withColumn("month_errors", F.sum("error_count").over(month_to_date))
        .withColumn("month_total", F.sum("total_count").over(month_to_date))
        .withColumn(
            "budget_used", error_budget_burn_rate("month_errors", "month_total")
        )
        .withColumn(
            "breached",
            compare_error_rate(ERROR_BUDGET_RATE, "month_errors", "month_total") > 0,
        )
        .withColumn("first_breach_date", first_breach)
        .drop("month")
    )


def compute_end_to_end_availability(feed: DataFrame) -> DataFrame:
    """Compute each stream's hourly availability as the product across all components.

    The ratios are multiplied because a request passes through the components in series.
    """
    component_ratios = sum_counts(
        filter_valid_reports(feed), "title", utc_hour(), "component"
    ).withColumn("ratio", availability_ratio())
    combined_df = component_ratios.groupBy("title", "hour").agg(
        F.count("*").alias("component_count"),
        F.product("ratio").alias("combined"),
        F.min(F.struct("ratio", "component")).alias("weakest"),
    )
    return combined_df.select(
        "title",
        hour_start(),
        "component_count",
        (F.col("combined") * 100).alias("combined_availability"),
        F.col("weakest.component").alias("weakest_component"),
        (F.col("weakest.ratio") * 100).alias("weakest_availability"),
    )
