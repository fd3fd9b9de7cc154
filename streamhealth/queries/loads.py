"""Table load and maintenance jobs, replayed over the historical data in a data directory."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamhealth.feeds import AVAILABILITY, FEEDS, SUCCESS, VERSIONED_COMPONENT
from streamhealth.frames import run_concurrently, union_all
from streamhealth.functions.clock import timestamp_literal
from streamhealth.operators.facts import (
    AVAILABILITY_FACTS,
    PER_COMPONENT,
    PER_DELIVERY,
    SUCCESS_FACTS,
    FactModel,
)
from streamhealth.plans import (
    database_load,
    history,
    hourly_load,
    maintenance,
    reexport,
    replay,
    report_revisions,
    retention,
    scheduled_loads,
    stream_catalog,
    upsert,
    withdrawal,
)
from streamhealth.plans.hourly_load import FeedTables
from streamhealth.plans.ledger import filter_by_feed
from streamhealth.queries.common import (
    CLEAN_UP_DATE,
    FIRST_RUN_AT,
    availability_feed,
    deliveries,
    split_by_arrival,
    success_feed,
)
from streamhealth.sinks.database import Database
from streamhealth.sinks.job_store import JobStore
from streamhealth.sinks.warehouse import Warehouse
from streamhealth.sources.tables import read_table

_log = logging.getLogger(__name__)


def availability_hourly_load(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return availability facts after an initial load, an incremental load and a no-op rerun."""
    feed_df = availability_feed(spark, data_dir)
    deliveries_df = deliveries(spark, data_dir)
    return _run_hourly_loads(AVAILABILITY_FACTS, feed_df, deliveries_df, first_run_at)


def success_hourly_load(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return success facts after an initial load, an incremental load and a no-op rerun."""
    feed_df = success_feed(spark, data_dir)
    deliveries_df = deliveries(spark, data_dir)
    return _run_hourly_loads(SUCCESS_FACTS, feed_df, deliveries_df, first_run_at)


def _run_hourly_loads(
    model: FactModel, rows: DataFrame, deliveries_df: DataFrame, first_run_at: datetime
) -> DataFrame:
    warehouse = Warehouse.scratch(rows.sparkSession)
    initial_df, _ = split_by_arrival(deliveries_df, first_run_at)
    for batch_df in (initial_df, deliveries_df, deliveries_df):
        hourly_load.load_new_deliveries(warehouse, model, rows, batch_df)
    return _read_delivery_facts(warehouse, model)


def _read_delivery_facts(warehouse: Warehouse, model: FactModel) -> DataFrame:
    facts_df = warehouse.read(FeedTables.of(model.feed).facts)
    return facts_df.select(*PER_DELIVERY, *model.fact_columns)


def load_archive_expire_cycle(
    spark: SparkSession,
    data_dir: str,
    cleanup_dates: Sequence[date] = (
        date(2020, 3, 3),
        date(2020, 3, 4),
        date(2020, 3, 6),
    ),
) -> DataFrame:
    """Return the availability delivery inventory after a load, archive cleanups and a rerun."""
    warehouse = Warehouse.scratch(spark)
    feed_df = availability_feed(spark, data_dir)
    deliveries_df = deliveries(spark, data_dir)
    hourly_load.load_new_deliveries(
        warehouse, AVAILABILITY_FACTS, feed_df, deliveries_df
    )
    for run_date in cleanup_dates:
        hourly_load.expire_archive(warehouse, AVAILABILITY, run_date)
    hourly_load.load_new_deliveries(
        warehouse, AVAILABILITY_FACTS, feed_df, deliveries_df
    )
    return hourly_load.build_delivery_inventory(
        warehouse, AVAILABILITY, summed="total_count"
    )


def load_history_compaction(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = tuple(datetime(2020, 3, day) for day in (3, 5, 7)),
) -> DataFrame:
    """Return each availability delivery's outcome after compacting the load history twice."""
    warehouse = Warehouse.scratch(spark)
    tables = FeedTables.of(AVAILABILITY)
    feed_df = availability_feed(spark, data_dir)
    deliveries_df = deliveries(spark, data_dir)
    run_load = partial(
        hourly_load.load_new_deliveries, warehouse, AVAILABILITY_FACTS, feed_df
    )
    batches = [split_by_arrival(deliveries_df, run_at)[0] for run_at in run_times] + [
        deliveries_df
    ]
    for run_number, batch_df in enumerate(batches, start=1):
        run_load(batch_df, run_number)
        if run_number >= len(run_times):
            compaction_result = history.compact_history(warehouse, tables.history)
            _log.info("compacted after run %s: %s", run_number, compaction_result)
    run_load(deliveries_df)
    return hourly_load.summarize_delivery_outcomes(warehouse, AVAILABILITY)


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    component: str = VERSIONED_COMPONENT,
    faulty_since: datetime = datetime(2020, 3, 3),
    detected_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Summarize stored availability deliveries after a withdrawal races with two hourly loads."""
    warehouse = Warehouse.scratch(spark)
    feed_df = availability_feed(spark, data_dir)
    deliveries_df = deliveries(spark, data_dir)
    load = partial(
        hourly_load.load_new_deliveries, warehouse, AVAILABILITY_FACTS, feed_df
    )
    initial_df, _ = split_by_arrival(
        filter_by_feed(deliveries_df, AVAILABILITY.name), detected_at
    )
    load(initial_df)
    faulty_df = _filter_exported_since(initial_df, component, faulty_since)
    withdraw = partial(
        withdrawal.withdraw_deliveries, warehouse, AVAILABILITY, faulty_df
    )
    run_concurrently(
        spark, [withdraw, partial(load, deliveries_df), partial(load, deliveries_df)]
    )
    load(deliveries_df)
    return withdrawal.summarize_delivery_storage(warehouse, AVAILABILITY)


def withdrawal_after_backfill(
    spark: SparkSession,
    data_dir: str,
    component: str = VERSIONED_COMPONENT,
    faulty_since: datetime = datetime(2020, 3, 2, 12),
    backfill_range: tuple[date, date] = (date(2020, 2, 29), date(2020, 3, 2)),
) -> DataFrame:
    """Return availability facts after withdrawing faulty deliveries that a backfill had merged."""
    warehouse = Warehouse.scratch(spark)
    read_feed = partial(availability_feed, spark, data_dir)
    deliveries_df = filter_by_feed(deliveries(spark, data_dir), AVAILABILITY.name)
    hourly_load.load_new_deliveries(
        warehouse, AVAILABILITY_FACTS, read_feed(), deliveries_df
    )
    maintenance.backfill(warehouse, AVAILABILITY_FACTS, read_feed, *backfill_range)
    faulty_df = _filter_exported_since(deliveries_df, component, faulty_since)
    withdrawal.withdraw_deliveries(warehouse, AVAILABILITY, faulty_df, read_feed)
    return _read_delivery_facts(warehouse, AVAILABILITY_FACTS)


def _filter_exported_since(
    deliveries_df: DataFrame, component: str, since: datetime
) -> DataFrame:
    is_recent = F.col("export_hour") >= timestamp_literal(since)
    return deliveries_df.filter((F.col("component") == component) & is_recent)


def archive_retention(
    spark: SparkSession, data_dir: str, run_date: date = CLEAN_UP_DATE
) -> DataFrame:
    """Return the archived files of both feeds that the retention job expires on ``run_date``."""
    expired_df = _run_retention(spark, data_dir, run_date, catch_up=False)
    return expired_df.select("file_path", "feed", "size_bytes")


def archive_retention_catch_up(
    spark: SparkSession, data_dir: str, run_date: date = CLEAN_UP_DATE
) -> DataFrame:
    """Return the archived files due to expire, including those missed by earlier cleanups."""
    return _run_retention(spark, data_dir, run_date, catch_up=True).drop("expired_on")


def _run_retention(
    spark: SparkSession, data_dir: str, run_date: date, catch_up: bool
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    retention.overwrite_listing(
        warehouse, read_table(spark, data_dir, "archive_listing")
    )
    retention.expire_files(warehouse, list(FEEDS), run_date, catch_up=catch_up)
    return warehouse.read(retention.EXPIRED_FILES)


def availability_sql_append(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append availability facts to a database (by default the session's) and read them back."""
    return _append_and_read(
        AVAILABILITY_FACTS, availability_feed(spark, data_dir), database
    )


def success_sql_append(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append success facts to a database (by default the session's) and read them back."""
    return _append_and_read(SUCCESS_FACTS, success_feed(spark, data_dir), database)


def _append_and_read(
    model: FactModel, rows: DataFrame, database: Database | None
) -> DataFrame:
    spark = rows.sparkSession
    database = database or Database.of_session(spark)
    fact_dfs = [
        model.facts(rows.limit(0), by=()).select(F.lit("").alias("table_name"), "*")
    ]
    for component in database_load.append_feed(database, model, rows):
        table = model.feed.fact_table(component)
        table_df = database.read_facts(spark, table).withColumn(
            "table_name", F.lit(table)
        )
        fact_dfs.append(model.from_table_rows(table_df, component, "table_name"))
    return union_all(fact_dfs)


def availability_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2020, 2, 29),
    last: date = date(2020, 3, 2),
) -> DataFrame:
    """Return the per-delivery fact table after backfilling a date range from all deliveries."""
    warehouse = Warehouse.scratch(spark)
    feed_df = availability_feed(spark, data_dir)
    maintenance.rebuild_facts(warehouse, AVAILABILITY_FACTS, feed_df)
    maintenance.backfill(warehouse, AVAILABILITY_FACTS, feed_df, first, last)
    return _read_delivery_facts(warehouse, AVAILABILITY_FACTS)


def split_bucket_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table and return the facts that were merged from multiple rows."""
    warehouse = Warehouse.scratch(spark)
    model = AVAILABILITY_FACTS
    maintenance.rebuild_facts(warehouse, model, availability_feed(spark, data_dir))
    maintenance.compact(warehouse, model)
    merged_df = warehouse.read(FeedTables.of(AVAILABILITY).facts).filter(
        F.col("merged_facts") > 1
    )
    return merged_df.select(*PER_COMPONENT, *model.fact_columns, "merged_facts")


def availability_fact_upsert(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Upsert two batches, replay the second and return one availability fact per bucket."""
    feed_df = availability_feed(spark, data_dir)
    deliveries_df = deliveries(spark, data_dir)
    return _run_upserts(AVAILABILITY_FACTS, feed_df, deliveries_df, first_run_at)


def success_fact_upsert(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Upsert two batches, replay the second and return one success fact per bucket."""
    feed_df = success_feed(spark, data_dir)
    deliveries_df = deliveries(spark, data_dir)
    return _run_upserts(SUCCESS_FACTS, feed_df, deliveries_df, first_run_at)


def _run_upserts(
    model: FactModel, rows: DataFrame, deliveries_df: DataFrame, first_run_at: datetime
) -> DataFrame:
    warehouse = Warehouse.scratch(rows.sparkSession)
    initial_df, incremental_df = split_by_arrival(deliveries_df, first_run_at)
    for batch_df in (initial_df, incremental_df, incremental_df):
        upsert.merge_new_deliveries(warehouse, model, rows, batch_df)
    return upsert.current_facts(warehouse, model, "delivery_count")


def reexport_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts from each hour's latest export after re-exports replace the originals."""
    warehouse = Warehouse.scratch(spark)
    feed_df = availability_feed(spark, data_dir)
    window = Window.partitionBy("feed", *reexport.HOUR_KEYS).orderBy(
        "arrived_at", "delivery_id"
    )
    deliveries_df = deliveries(spark, data_dir).withColumn(
        "first", F.row_number().over(window) == 1
    )
    for batch_df in (deliveries_df.filter("first"), deliveries_df.filter("NOT first")):
        reexport.apply_exports(warehouse, AVAILABILITY_FACTS, feed_df, batch_df)
    return reexport.read_latest_facts(warehouse, AVAILABILITY_FACTS)


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Build the stream catalog from the initial deliveries, then upsert the remaining ones."""
    warehouse = Warehouse.scratch(spark)
    feed_dfs = availability_feed(spark, data_dir), success_feed(spark, data_dir)
    for batch_df in split_by_arrival(deliveries(spark, data_dir), first_run_at):
        stream_catalog.update_catalog(warehouse, *feed_dfs, batch_df)
    return warehouse.read(stream_catalog.CATALOG)


def daily_report_revisions(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return daily reports and their revisions after initial, incremental and repeated runs."""
    warehouse = Warehouse.scratch(spark)
    feed_df = availability_feed(spark, data_dir)
    deliveries_df = deliveries(spark, data_dir)
    initial_df, _ = split_by_arrival(deliveries_df, first_run_at)
    for batch_df, cutoff in (
        (initial_df, first_run_at),
        (deliveries_df, None),
        (deliveries_df, None),
    ):
        report_revisions.publish_revisions(warehouse, feed_df, batch_df, cutoff)
    return report_revisions.read_revisions(warehouse)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantined availability rows twice and return the recovered facts."""
    warehouse = Warehouse.scratch(spark)
    replay.store_with_quarantine(warehouse, availability_feed(spark, data_dir))
    for _ in range(2):
        replay.replay_quarantine(warehouse)
    *dimension_cols, error_col, total_col, pct_col = AVAILABILITY_FACTS.fact_columns
    released_df = warehouse.read(replay.RELEASES)
    return released_df.select(
        *PER_DELIVERY, *dimension_cols, "released_rows", error_col, total_col, pct_col
    )


def overlapping_component_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every scheduled load twice concurrently on one store and summarize loaded deliveries."""
    store = JobStore.scratch(spark)
    jobs = scheduled_loads.get_scheduled_jobs(
        read_table(spark, data_dir, "load_schedule")
    )
    feed_dfs = {
        AVAILABILITY.name: availability_feed(spark, data_dir),
        SUCCESS.name: success_feed(spark, data_dir),
    }
    scheduled_loads.run_jobs_concurrently(
        store, jobs * 2, feed_dfs, deliveries(spark, data_dir)
    )
    return scheduled_loads.summarize_loaded_deliveries(store, jobs)
