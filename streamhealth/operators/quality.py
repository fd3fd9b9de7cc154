"""Data quality checks on the feeds: completeness, timeliness and validity.

Rows are aggregated per delivery before they are joined to the deliveries table, so one very large
delivery can't skew the join.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.feeds import AVAILABILITY, SUCCESS, Feed
from streamhealth.frames import alias_columns, repartition_by_keys, sums, union_all
from streamhealth.functions import clock
from streamhealth.functions.health import availability
from streamhealth.functions.text import is_stream_title, title_id
from streamhealth.operators.duplicates import MEASUREMENT_KEYS
from streamhealth.operators.facts import AVAILABILITY_FACTS, PER_DELIVERY

# Exporters round rates to a few decimals; a larger difference indicates a stale or misscaled rate.
RATE_TOLERANCE_POINTS = 0.0625


def reconcile_deliveries(feed: DataFrame) -> DataFrame:
    """Count the input, filtered, rejected and loaded rows and requests per availability delivery."""
    model = AVAILABILITY_FACTS
    validated_df = model.judge(model.sum_up(model.keyed(feed), PER_DELIVERY))
    is_valid = F.col("reject_reason").isNull()
    outcome_conditions = {
        "in": F.lit(True),
        "filtered": ~model.in_scope(),
        "rejected": model.in_scope() & ~is_valid,
        "loaded": model.in_scope() & is_valid,
    }
    return validated_df.groupBy("delivery_id").agg(
        *(
            F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).alias(
                f"{prefix}_{outcome}"
            )
            for prefix, column in {"rows": "row_count", "total": "total_count"}.items()
            for outcome, condition in outcome_conditions.items()
        )
    )


def check_delivery_completeness(
    schedule: DataFrame,
    deliveries: DataFrame,
    feeds: Mapping[str, DataFrame],
    grace_period: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Classify each scheduled hourly export as ``missing``, ``empty``, ``late`` or ``ok``.

    The check covers every hour from the earliest to the latest export hour in ``deliveries``. An
    export is late if it first arrived more than ``grace_period`` after its load was due.
    """
    deliveries = deliveries.withColumn("hour", _export_hour())
    row_counts = union_all(
        df.groupBy("delivery_id").count().withColumn("feed", F.lit(feed_name))
        for feed_name, df in feeds.items()
    )
    keys = ["component", "feed", "hour"]
    delivery_stats = (
        deliveries.join(row_counts, ["feed", "delivery_id"], "left")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("delivery_count"),
            F.sum("count").alias("row_count"),
            F.min("arrived_at").alias("first_arrival"),
        )
    )
    first_hour, last_hour = (
        F.lit(hour).cast("long")
        for hour in deliveries.agg(F.min("hour"), F.max("hour")).first()
    )
    due_at = clock.minute_to_timestamp((F.col("hour") + 1) * 60 + F.col("run_minute"))
    status = (
        F.when(F.col("delivery_count") == 0, "missing")
        .when(F.col("row_count") == 0, "empty")
        .when(F.col("first_arrival") > due_at + grace_period, "late")
        .otherwise("ok")
    )
    return (
        schedule.withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .join(delivery_stats, keys, "left")
        .fillna(0, ["delivery_count", "row_count"])
        .select(
            *(
                "component",
                "feed",
                clock.hour_start(F.col("hour")).alias("export_hour"),
            ),
            *("delivery_count", "row_count", "first_arrival", status.alias("status")),
        )
    )


def profile_lateness(
    availability_feed: DataFrame, success_feed: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute the distribution of the lag in hours between event time and export hour.

    This shows how long buckets keep receiving late-arriving rows.
    """
    time_text = F.col("time_text")

    def count_by_delivery_and_hour(
        feed: Feed, df: DataFrame, event_minute: Column
    ) -> DataFrame:
        event_hour = clock.floor_div(event_minute, 60).alias("row_hour")
        return (
            df.groupBy(*PER_DELIVERY, event_hour)
            .count()
            .withColumn("feed", F.lit(feed.name))
        )

    hourly_counts = count_by_delivery_and_hour(
        AVAILABILITY,
        availability_feed.filter(clock.is_utc_time(time_text)),
        clock.extract_utc_minute(time_text),
    ).unionByName(
        count_by_delivery_and_hour(
            SUCCESS,
            success_feed.filter(clock.has_minute_prefix(time_text)),
            clock.extract_minute_prefix(time_text),
        )
    )
    source_window = Window.partitionBy("feed", "component")
    cumulative_count = F.sum("row_count").over(source_window.orderBy("hours_late"))
    return (
        hourly_counts.join(
            deliveries.select("delivery_id", "export_hour"), "delivery_id"
        )
        .groupBy(
            "feed",
            "component",
            (_export_hour() - F.col("row_hour")).alias("hours_late"),
        )
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "cumulative_share",
            cumulative_count / F.sum("row_count").over(source_window),
        )
    )


def profile_defects(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the availability rows with each type of defect, per component and export date."""
    title = F.col("title")
    error_count = F.col("error_count")
    total_count = F.col("total_count")

    def is_blank(column: str) -> Column:
        return F.coalesce(column, F.lit("")) == ""

    defect_conditions = {
        "bad_time": ~F.coalesce(clock.is_utc_time(F.col("time_text")), F.lit(False)),
        "short_title": ~is_stream_title(title),
        "bad_stream_id": is_stream_title(title) & title_id(title).isNull(),
        "missing_place": is_blank("c_facility")
        | is_blank("c_region")
        | is_blank("host"),
        "null_count": error_count.isNull() | total_count.isNull(),
        "zero_total": total_count == 0,
        "impossible_count": (error_count < 0)
        | (total_count < 0)
        | (error_count > total_count),
    }
    occurrences = F.col("count")
    aggregates = {
        "row_count": F.sum(occurrences),
        **{
            name: F.sum(F.when(condition, occurrences).otherwise(0))
            for name, condition in defect_conditions.items()
        },
        "repeated_rows": F.sum(occurrences - 1),
    }
    export_dates = deliveries.select(
        "delivery_id", F.col("export_hour").cast("date").alias("export_date")
    )
    return (
        repartition_by_keys(feed, ["delivery_id", *MEASUREMENT_KEYS], feed.count())
        .groupBy(*feed.columns)
        .count()
        .groupBy(*PER_DELIVERY)
        .agg(*alias_columns(aggregates))
        .join(export_dates, "delivery_id", "left")
        .groupBy("component", "export_date")
        .agg(*sums(*aggregates))
    )


def find_rate_mismatches(
    availability_feed: DataFrame,
    success_feed: DataFrame,
    tolerance: float = RATE_TOLERANCE_POINTS,
) -> DataFrame:
    """Find rows in either feed whose reported rate differs from the rate computed from their counts."""

    def select_rates(feed: Feed, df: DataFrame, reported_pct: Column) -> DataFrame:
        return df.filter(F.col("total_count") > 0).select(
            *(F.lit(feed.name).alias("feed"), *PER_DELIVERY, "time_text", "host"),
            reported_pct.alias("reported_pct"),
            availability().alias("computed_pct"),
        )

    availability_rows = availability_feed.withColumn(
        "total_count", _as_long("total_count")
    )
    success_rows = success_feed.withColumns(
        {
            "error_count": F.col("failures"),
            "total_count": _as_long("failures") + _as_long("successes"),
        }
    )
    rates = select_rates(
        AVAILABILITY, availability_rows, F.col("availability_pct")
    ).unionByName(select_rates(SUCCESS, success_rows, F.col("success_rate") * 100))
    return rates.filter(
        F.abs(F.col("reported_pct") - F.col("computed_pct")) > tolerance
    )


def _as_long(column: str) -> Column:
    return F.col(column).cast("long")


def _export_hour() -> Column:
    return clock.floor_div(clock.timestamp_to_minute(F.col("export_hour")), 60)
