"""Data quality checks for exports, deliveries and feed rows."""

from pyspark.sql import DataFrame, SparkSession

from streamhealth.feeds import AVAILABILITY, SUCCESS
from streamhealth.operators import duplicates, quality
from streamhealth.queries.common import (
    availability_feed,
    deliveries,
    round_trip_table,
    success_feed,
)
from streamhealth.sources import inspection
from streamhealth.sources.tables import read_table


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each pending export to detect schema drift before loading."""
    return inspection.infer_column_types(*_read_inbox(spark, data_dir), "file_id")


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarantine table of the lines in loadable exports that lose data when parsed."""
    malformed_df = inspection.find_malformed_lines(
        *_read_inbox(spark, data_dir), "file_id"
    )
    return round_trip_table(malformed_df, "malformed_lines")


def _read_inbox(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "inbox_lines"), read_table(
        spark, data_dir, "inbox_files"
    )


def dedupe_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated table with the latest row for each availability measurement."""
    feed_df = availability_feed(spark, data_dir)
    deliveries_df = deliveries(spark, data_dir)
    return round_trip_table(
        duplicates.deduplicate_measurements(feed_df, deliveries_df), "measurements"
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find availability deliveries that duplicate another delivery's content under a new ID."""
    return duplicates.find_duplicate_deliveries(availability_feed(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row and request counts of each availability delivery."""
    return quality.reconcile_deliveries(availability_feed(spark, data_dir))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scheduled hourly export as missing, empty, late or OK."""
    feed_dfs = {
        AVAILABILITY.name: availability_feed(spark, data_dir),
        SUCCESS.name: success_feed(spark, data_dir),
    }
    schedule_df = read_table(spark, data_dir, "load_schedule")
    return quality.check_delivery_completeness(
        schedule_df, deliveries(spark, data_dir), feed_dfs
    )


def late_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of rows in both feeds."""
    feed_dfs = availability_feed(spark, data_dir), success_feed(spark, data_dir)
    return quality.profile_lateness(*feed_dfs, deliveries(spark, data_dir))


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the availability feed's data quality defects by component and export day."""
    return quality.profile_defects(
        availability_feed(spark, data_dir), deliveries(spark, data_dir)
    )


def reported_rate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose exported rate does not match the rate computed from their counts."""
    feed_dfs = availability_feed(spark, data_dir), success_feed(spark, data_dir)
    return quality.find_rate_mismatches(*feed_dfs)
