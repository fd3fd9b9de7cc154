"""Queries that compute facts, detail records and time keys directly from the feed tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.feeds import VERSIONED_COMPONENT
from streamhealth.frames import union_all
from streamhealth.functions.clock import TIME_KEYS
from streamhealth.functions.health import availability_ratio
from streamhealth.operators import event_time, feed_sql, summaries
from streamhealth.operators.facts import (
    AVAILABILITY_FACTS,
    PER_DELIVERY,
    SUCCESS_FACTS,
    SuccessModel,
    filter_accepted,
    filter_rejected,
)
from streamhealth.queries.common import (
    availability_feed,
    round_trip_table,
    success_feed,
)


def _read_versioned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability_feed(spark, data_dir).filter(
        F.col("component") == VERSIONED_COMPONENT
    )


def _read_unversioned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability_feed(spark, data_dir).filter(
        F.col("component") != VERSIONED_COMPONENT
    )


def availability_facts_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error-free request percentage per stream, host, version and 15-minute bucket."""
    facts_df = AVAILABILITY_FACTS.facts(_read_versioned_rows(spark, data_dir), by=())
    return facts_df.withColumnRenamed("availability", "error_free")


def availability_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute facts for the unversioned components across all deliveries."""
    return AVAILABILITY_FACTS.facts(_read_unversioned_rows(spark, data_dir))


def success_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute success facts across all deliveries, at a fixed UTC-5 offset."""
    return SUCCESS_FACTS.facts(success_feed(spark, data_dir))


def success_facts_in_zone(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Compute success facts in a local time zone, accounting for daylight saving time."""
    return SuccessModel(zone).facts(success_feed(spark, data_dir))


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unversioned components' sums and ratio per bucket, before validation."""
    groups_df = AVAILABILITY_FACTS.rollup(_read_unversioned_rows(spark, data_dir)).drop(
        "version"
    )
    return groups_df.withColumn("availability_ratio", availability_ratio())


def availability_rollup_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the versioned component's sums and ratio per bucket and version, before validation."""
    groups_df = AVAILABILITY_FACTS.rollup(_read_versioned_rows(spark, data_dir), by=())
    return groups_df.withColumn("availability_ratio", availability_ratio())


def success_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the success feed's counts and rates per bucket, before validation."""
    return SUCCESS_FACTS.rollup(success_feed(spark, data_dir))


def availability_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarantine table of the availability groups that fail validation."""
    rejects_df = AVAILABILITY_FACTS.rejects(
        availability_feed(spark, data_dir), PER_DELIVERY
    )
    return round_trip_table(rejects_df, "availability_rejects")


def success_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarantine table of the success groups that fail validation."""
    rejects_df = SUCCESS_FACTS.rejects(success_feed(spark, data_dir), PER_DELIVERY)
    return round_trip_table(rejects_df, "success_rejects")


def availability_facts_blanked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability facts per delivery, with a blank record for each rejected group."""
    model = AVAILABILITY_FACTS
    groups_df = model.judge(
        model.rollup(availability_feed(spark, data_dir), PER_DELIVERY)
    )
    return model.blanked_facts_of(groups_df, PER_DELIVERY)


def availability_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one detail record per valid availability row."""
    return filter_accepted(
        AVAILABILITY_FACTS.judge_rows(availability_feed(spark, data_dir), PER_DELIVERY)
    )


def success_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one detail record per valid success row."""
    return filter_accepted(
        SUCCESS_FACTS.judge_rows(success_feed(spark, data_dir), PER_DELIVERY)
    )


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from both feeds that fail row-level validation, with their reject reasons."""
    rows_by_model = {
        AVAILABILITY_FACTS: availability_feed(spark, data_dir),
        SUCCESS_FACTS: success_feed(spark, data_dir),
    }
    return union_all(
        filter_rejected(model.judge_rows(rows, PER_DELIVERY)).select(
            F.lit(model.feed.name).alias("feed"),
            *(*PER_DELIVERY, "time_text", "host", "stream_id", "reject_reason"),
        )
        for model, rows in rows_by_model.items()
    )


def sql_over_feed(
    spark: SparkSession, data_dir: str, view_name: str = "success_rows"
) -> DataFrame:
    """Select the success feed and its time keys using SQL over a view named ``view_name``."""
    feed_df = success_feed(spark, data_dir)
    return feed_sql.query_feed(feed_df, view_name, feed_sql.SUCCESS_PROJECTION)


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive epoch milliseconds and UTC calendar columns for every availability row."""
    normalized_df = event_time.with_calendar(
        event_time.with_epoch_ms(availability_feed(spark, data_dir))
    )
    return normalized_df.select(
        *("delivery_id", "host", "time_text", "epoch_ms", "date_text"),
        *("date_key", "hour_key", "minute_of_hour", "minute_key"),
    )


def utc_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count availability rows per delivery and UTC bucket, including rows with no bucket."""
    keyed_df = event_time.with_utc_keys(availability_feed(spark, data_dir))
    return keyed_df.groupBy("delivery_id", *TIME_KEYS).agg(
        F.count("*").alias("row_count")
    )


def offset_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count success rows per delivery and feed-local time bucket, including rows with no bucket."""
    keyed_df = event_time.with_offset_keys(success_feed(spark, data_dir))
    return keyed_df.groupBy("delivery_id", *TIME_KEYS).agg(
        F.count("*").alias("row_count")
    )


def minute_buckets(spark: SparkSession, data_dir: str, width: int = 7) -> DataFrame:
    """Aggregate counters per component and region into buckets of ``width`` minutes."""
    feed_df = availability_feed(spark, data_dir)
    return event_time.aggregate_by_bucket(feed_df, width, by=("component", "c_region"))


def relative_day_slice(
    spark: SparkSession, data_dir: str, run_date: date | None = date(2020, 3, 1)
) -> DataFrame:
    """Return availability rows for ``run_date`` (today if None) and the previous day."""
    return event_time.filter_today_and_yesterday(
        availability_feed(spark, data_dir), run_date
    ).select(
        "day_label",
        *PER_DELIVERY,
        "time_text",
        "title",
        "host",
        "error_count",
        "total_count",
    )


def extract_stream_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each title's stream ID and report how much traffic the title rules filter out."""
    return summaries.profile_titles(availability_feed(spark, data_dir))


def weighted_availability(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("component", "c_facility", "app_version"),
) -> DataFrame:
    """Compute request-weighted availability grouped by the given feed columns."""
    return summaries.compute_weighted_availability(
        availability_feed(spark, data_dir), by
    )


def success_rate_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream's daily success percentage from counts, alongside the exporter's value."""
    return summaries.compute_daily_success_rates(success_feed(spark, data_dir))
