"""Queries that run the streaming jobs until all available feed data has been processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streamhealth.operators.facts import AVAILABILITY_FACTS, SUCCESS_FACTS
from streamhealth.plans.upsert import current_facts
from streamhealth.queries.common import deliveries
from streamhealth.sinks.warehouse import Warehouse
from streamhealth.sources.tables import stream_table
from streamhealth.streaming import dedupe, facts, hosts, windows


def _read_availability_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "availability_feed")


def streaming_availability_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current 15-minute availability facts."""
    feed_df = _read_availability_stream(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts.start_facts(feed_df, warehouse, AVAILABILITY_FACTS).awaitTermination()
    return current_facts(warehouse, AVAILABILITY_FACTS)


def streaming_success_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current 15-minute success facts."""
    feed_df = stream_table(spark, data_dir, "success_feed")
    warehouse = Warehouse.scratch(spark)
    facts.start_facts(feed_df, warehouse, SUCCESS_FACTS).awaitTermination()
    return current_facts(warehouse, SUCCESS_FACTS)


def streaming_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated availability rows."""
    feed_df = _read_availability_stream(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dedupe.start_dedupe(feed_df, warehouse).awaitTermination()
    return dedupe.distinct_rows(warehouse)


def streaming_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals finalized three hours after their bucket, with counts of late-arriving data."""
    feed_df = _read_availability_stream(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    read_deliveries = partial(deliveries, spark, data_dir)
    windows.start_late_cutoff(feed_df, read_deliveries, warehouse).awaitTermination()
    return windows.published_buckets(warehouse)


def streaming_sliding_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's availability over a one-hour window that slides every 15 minutes."""
    feed_df = _read_availability_stream(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    windows.start_sliding_availability(feed_df, warehouse).awaitTermination()
    return windows.sliding_availability(warehouse)


def streaming_feed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets in which both feeds report a stream as degraded."""
    feed_dfs = _read_availability_stream(spark, data_dir), stream_table(
        spark, data_dir, "success_feed"
    )
    warehouse = Warehouse.scratch(spark)
    windows.start_feed_join(*feed_dfs, warehouse).awaitTermination()
    return windows.confirmed_outages(warehouse)


def streaming_error_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's bursts of reports with a high error rate."""
    feed_df = _read_availability_stream(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    hosts.start_error_bursts(feed_df, warehouse).awaitTermination()
    return hosts.error_bursts(warehouse)


def streaming_host_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each host."""
    feed_df = _read_availability_stream(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    read_deliveries = partial(deliveries, spark, data_dir)
    hosts.start_host_status(feed_df, read_deliveries, warehouse).awaitTermination()
    return hosts.host_status(warehouse)


def streaming_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return host alerts, which open above a 2% error rate and close below 0.5%."""
    feed_df = _read_availability_stream(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    hosts.start_alerts(feed_df, warehouse).awaitTermination()
    return hosts.alerts(warehouse)
