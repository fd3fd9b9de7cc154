"""Availability reports by stream, host, location and version."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.frames import union_all
from streamhealth.operators import (
    cross_feed,
    distributions,
    rankings,
    sampling,
    series,
    sketches,
    summaries,
    versions,
)
from streamhealth.queries.common import (
    LAST_EXPORT_DATE,
    availability_feed,
    round_trip_table,
    success_feed,
)
from streamhealth.sinks.warehouse import TableSpec, Warehouse


def availability_time_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly and daily stream availability tables and union them with a ``grain`` column."""
    warehouse = Warehouse.scratch(spark)
    tables = {
        "hour": TableSpec("hourly_availability"),
        "day": TableSpec("daily_availability"),
    }
    with warehouse.load() as load:
        hourly_df = summaries.compute_hourly_stream_availability(
            availability_feed(spark, data_dir)
        )
        load.append(tables["hour"], hourly_df)
        load.append(
            tables["day"],
            summaries.compute_daily_stream_availability(load.read(tables["hour"])),
        )
    return union_all(
        warehouse.read(table).select(F.lit(grain).alias("grain"), "*")
        for grain, table in tables.items()
    )


def availability_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily availability with subtotals from component down to host."""
    return summaries.rollup_by_location(availability_feed(spark, data_dir))


def top_streams_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest streams per component and hour."""
    return rankings.rank_busiest_streams(availability_feed(spark, data_dir))


def worst_streams_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten streams with the lowest availability per component and day."""
    return rankings.rank_worst_streams(availability_feed(spark, data_dir))


def day_over_day_availability(
    spark: SparkSession, data_dir: str, run_date: date = LAST_EXPORT_DATE
) -> DataFrame:
    """Compare each stream's availability and traffic on ``run_date`` with the previous day."""
    return summaries.compare_day_over_day(availability_feed(spark, data_dir), run_date)


def rolling_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's availability over trailing one-hour and 24-hour windows."""
    return series.compute_rolling_availability(availability_feed(spark, data_dir))


def daily_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream's monthly error budget consumption against a 99.9% SLO."""
    return summaries.compute_error_budget(availability_feed(spark, data_dir))


def availability_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of 15-minute availability."""
    return distributions.compute_daily_percentiles(availability_feed(spark, data_dir))


def dense_day_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled time series for every day on which a host reported."""
    return series.fill_missing_buckets(availability_feed(spark, data_dir))


def smoothed_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each host's error rate over its full history."""
    return series.smooth_error_rates(availability_feed(spark, data_dir))


def cross_feed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stream's availability and success percentage on aligned timestamps."""
    feed_dfs = availability_feed(spark, data_dir), success_feed(spark, data_dir)
    return cross_feed.compare_feeds(*feed_dfs)


def end_to_end_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream's hourly end-to-end availability and its least available component."""
    return summaries.compute_end_to_end_availability(availability_feed(spark, data_dir))


def host_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the software versions each host ran and the period of each."""
    return versions.build_version_history(availability_feed(spark, data_dir))


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's daily share and availability with the other versions."""
    return versions.compare_versions(availability_feed(spark, data_dir))


def upgrade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare host availability in the six hours before and after each upgrade."""
    return versions.compute_upgrade_impact(availability_feed(spark, data_dir))


def approx_active_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stream and stream-host pair counts per day and overall (null date)."""
    sketches_df = round_trip_table(
        sketches.build_daily_activity_sketches(availability_feed(spark, data_dir)),
        "activity",
    )
    daily_df = sketches.estimate_distinct_activity(
        sketches_df, ["component", "utc_date"]
    )
    overall_df = sketches.estimate_distinct_activity(sketches_df, ["component"])
    return daily_df.unionByName(overall_df, allowMissingColumns=True)


def approx_availability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower percentiles of per-report availability in each region."""
    return distributions.estimate_regional_quantiles(availability_feed(spark, data_dir))


def approx_top_error_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streams that account for at least 1% of their component's errors."""
    top_sources_df = rankings.find_top_error_sources(availability_feed(spark, data_dir))
    return top_sources_df.withColumnRenamed("error_count", "approx_errors")


def detail_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with all high-error reports and a weighted 5% sample of the rest."""
    return round_trip_table(
        sampling.downsample_reports(availability_feed(spark, data_dir)), "detail_sample"
    )
