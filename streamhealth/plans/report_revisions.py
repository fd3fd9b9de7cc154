"""Daily availability per stream, published the next morning and corrected by numbered revisions.

The report runs daily at 01:10 UTC. Each delivery is read and aggregated once. Its sums are staged
until the first run after both its arrival and the end of their event day. A run adds them to that
day's latest revision, so processing is incremental and published revisions are immutable.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import collect_distinct_values, join_null_safe, sums
from streamhealth.functions import clock
from streamhealth.functions.health import availability
from streamhealth.functions.text import is_stream_title
from streamhealth.plans.ledger import Claim, ingest_new_deliveries
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse

#: The minute of the UTC day at which the report runs.
RUN_MINUTE = 70

LEDGER = TableSpec("reported_deliveries")
PENDING_SUMS = TableSpec("unreported_sums", sliced_by="run_day")
RUNS = TableSpec("report_runs")
REVISIONS = TableSpec("report_revisions", sliced_by="day")

_REPORT_KEYS = ("component", "title", "day")
_COUNT_COLUMNS = ("error_count", "total_count")


def publish_revisions(
    warehouse: Warehouse,
    rows: DataFrame,
    deliveries: DataFrame,
    before: datetime | None = None,
) -> int:
    """Execute all pending runs, or those before a UTC time, and return the new revision count.

    Rows are included if they have a stream title, a valid timestamp and valid counts, and their
    delivery is listed. Re-exports are summed, not deduplicated. A delivery that is listed only
    after its scheduled run is included in the next one.
    """

    def stage_sums(load: Load, claim: Claim) -> int:
        return load.append(
            PENDING_SUMS,
            _aggregate_by_run(
                claim.rows_of(rows, "arrived_at"), _get_last_run_day(load)
            ),
        )

    def publish_due_runs(load: Load) -> int:
        due_df = load.published(PENDING_SUMS)
        if before:
            due_df = due_df.filter(
                F.col("run_day") < _first_run_day_at_or_after(before)
            )
        affected_days_df = due_df.select("run_day", "day").distinct()
        if not load.append(RUNS, affected_days_df) and warehouse.exists(REVISIONS):
            return 0
        affected_days_df = load.written(RUNS)
        load.clear(PENDING_SUMS, collect_distinct_values(affected_days_df, "run_day"))
        return load.append(
            REVISIONS,
            _build_revisions(
                due_df, _get_latest_revisions(load, due_df, affected_days_df)
            ),
        )

    arrived_df = deliveries.select("delivery_id", "arrived_at").filter(
        F.col("arrived_at").isNotNull()
    )
    ingest_new_deliveries(warehouse, LEDGER, lambda: arrived_df, stage_sums, [RUNS])
    return warehouse.apply(publish_due_runs)


def read_revisions(warehouse: Warehouse) -> DataFrame:
    """Return all published revisions, each with the previous revision's availability, if any."""
    return warehouse.read(REVISIONS).select(
        "component",
        "title",
        clock.epoch_day_to_date(F.col("day")).alias("utc_date"),
        *(
            "published_at",
            "revision",
            *_COUNT_COLUMNS,
            "availability",
            "previous_availability",
        ),
    )


def _get_last_run_day(load: Load) -> int | None:
    if not load.warehouse.exists(RUNS):
        return None
    return load.published(RUNS).agg(F.max("run_day")).first()[0]


def _first_run_day_at_or_after(timestamp: datetime) -> int:
    shifted = timestamp - timedelta(minutes=RUN_MINUTE)
    return clock.date_to_epoch_day(shifted.date()) + (shifted.time() > time.min)


def _aggregate_by_run(rows: DataFrame, last_run_day: int | None) -> DataFrame:
    time_text, errors, total = F.col("time_text"), *map(F.col, _COUNT_COLUMNS)
    valid_df = rows.filter(
        is_stream_title(F.col("title"))
        & clock.is_utc_time(time_text)
        & (total > 0)
        & errors.between(0, total)
    )
    event_day = clock.floor_div(
        clock.extract_utc_minute(time_text), clock.MINUTES_PER_DAY
    )
    shifted_arrival_minute = clock.timestamp_to_minute(F.col("arrived_at")) - RUN_MINUTE
    last_missed_run_day = clock.floor_div(shifted_arrival_minute, clock.MINUTES_PER_DAY)
    run_day = F.greatest("day", last_missed_run_day, F.lit(last_run_day)) + 1
    keyed_df = valid_df.withColumn("day", event_day).withColumn("run_day", run_day)
    return keyed_df.groupBy(*_REPORT_KEYS, "run_day").agg(*sums(*_COUNT_COLUMNS))


def _get_latest_revisions(
    load: Load, due_df: DataFrame, affected_days_df: DataFrame
) -> DataFrame:
    """Return each report's latest revision on the affected days as a ``last`` struct column."""
    if load.warehouse.exists(REVISIONS):
        days = collect_distinct_values(affected_days_df, "day")
        published_df = load.published(REVISIONS).filter(F.col("day").isin(days))
    else:
        published_df = due_df.limit(0).withColumn("revision", F.lit(0))
    return published_df.groupBy(*_REPORT_KEYS).agg(
        F.max(F.struct("revision", *_COUNT_COLUMNS)).alias("last")
    )


def _build_revisions(due_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Build one revision per report and run.

    Pre-aggregation limits each window partition to one row per run, regardless of stream volume.
    """
    increments_df = due_df.groupBy(*_REPORT_KEYS, "run_day").agg(*sums(*_COUNT_COLUMNS))
    cumulative_window = Window.partitionBy(*_REPORT_KEYS).orderBy("run_day")
    errors, total = (
        F.sum(column).over(cumulative_window) + F.coalesce(f"last.{column}", F.lit(0))
        for column in _COUNT_COLUMNS
    )
    run_minute = F.col("run_day") * clock.MINUTES_PER_DAY + RUN_MINUTE
    previous_availability = availability(
        errors - F.col("error_count"), total - F.col("total_count")
    )
    return join_null_safe(increments_df, latest_df, _REPORT_KEYS, "left").select(
        *_REPORT_KEYS,
        clock.minute_to_timestamp(run_minute).alias("published_at"),
        (
            F.row_number().over(cumulative_window)
            + F.coalesce("last.revision", F.lit(0))
        ).alias("revision"),
        errors.alias("error_count"),
        total.alias("total_count"),
        availability(errors, total).alias("availability"),
        previous_availability.alias("previous_availability"),
    )
