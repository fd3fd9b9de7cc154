"""Streaming jobs that maintain each host's latest status, error bursts and alerts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamhealth.frames import collect_distinct_values, sums
from streamhealth.functions import clock
from streamhealth.functions.health import is_degraded
from streamhealth.operators.alerts import (
    build_burst_fragments,
    build_daily_alert_segments,
    build_host_alerts,
    merge_bursts,
)
from streamhealth.operators.reports import (
    COUNT_COLUMNS,
    HOST_KEYS,
    filter_host_reports,
    sum_counts,
    utc_date_key,
)
from streamhealth.plans.merge import merge, merge_sums
from streamhealth.scratch import cached
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse
from streamhealth.streaming import runner
from streamhealth.streaming.arrivals import join_delivery_arrivals

HOST_STATUS = TableSpec("host_status")
DAILY_BURSTS = TableSpec("daily_error_bursts", sliced_by="date_key")
HOST_BUCKETS = TableSpec("host_buckets", sliced_by="date_key")
ALERT_INTERVALS = TableSpec("host_alert_stretches", sliced_by="date_key")


def start_host_status(
    feed: DataFrame,
    read_deliveries: Callable[[], DataFrame],
    warehouse: Warehouse,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per host with its latest report and the totals of that report's bucket.

    Late rows never overwrite a newer report. Rows with an event time after their delivery's
    arrival can only come from clock skew and are ignored. ``read_deliveries`` is called for every
    batch, and rows are buffered until their delivery is recorded.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        summaries_df = (
            filter_host_reports(
                join_delivery_arrivals(load, batch_df, read_deliveries())
            )
            .filter(F.col("epoch_ms") * 1000 <= F.col("arrived_us"))
            .groupBy(*HOST_KEYS, "bucket", "app_version")
            .agg(
                F.max("epoch_ms").alias("last_ms"),
                *sums(*COUNT_COLUMNS),
                F.count("*").alias("rows_seen"),
            )
        )
        merge(
            load,
            HOST_STATUS,
            _get_latest_bucket(summaries_df),
            _get_latest_bucket,
            _add_status_columns,
        )

    stream_df = feed.select(
        "delivery_id", *HOST_KEYS, "time_text", "title", "app_version", *COUNT_COLUMNS
    )
    return runner.start(stream_df, warehouse, process_batch, poll_every)


def host_status(warehouse: Warehouse) -> DataFrame:
    columns = ["last_seen_at", "app_version", *COUNT_COLUMNS, "status", "rows_seen"]
    return warehouse.read(HOST_STATUS).select(*HOST_KEYS, *columns)


def _get_latest_bucket(summaries_df: DataFrame) -> DataFrame:
    """Return each host's latest bucket. Earlier buckets contribute only to ``rows_seen``."""
    buckets_df = summaries_df.groupBy(*HOST_KEYS, "bucket").agg(
        F.max(F.struct("last_ms", "app_version")).alias("last"),
        *sums(*COUNT_COLUMNS, "rows_seen"),
    )
    latest = F.max(
        F.struct("bucket", "last.last_ms", "last.app_version", *COUNT_COLUMNS)
    )
    hosts_df = buckets_df.groupBy(*HOST_KEYS).agg(
        latest.alias("latest"), *sums("rows_seen")
    )
    return hosts_df.select(*HOST_KEYS, "latest.*", "rows_seen")


def _add_status_columns(hosts: DataFrame) -> DataFrame:
    return hosts.withColumns(
        {
            "last_seen_at": clock.epoch_ms_to_timestamp(F.col("last_ms")),
            "status": F.when(is_degraded(), "degraded").otherwise("healthy"),
        }
    )


def start_error_bursts(
    feed: DataFrame, warehouse: Warehouse, poll_every: str | None = None
) -> StreamingQuery:
    """Maintain each host's bursts of degraded reports. A late row can merge two bursts.

    Stored bursts are split at midnight, so a row only affects its own date partition.
    """
    merge_daily_bursts = partial(merge_bursts, keys=[*HOST_KEYS, "date_key"])

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        fragments_df = build_burst_fragments(batch_df).select("*", utc_date_key())
        merge(load, DAILY_BURSTS, merge_daily_bursts(fragments_df), merge_daily_bursts)

    degraded_df = filter_host_reports(feed).filter(is_degraded())
    stream_df = degraded_df.select(*HOST_KEYS, "bucket", "epoch_ms", *COUNT_COLUMNS)
    return runner.start(stream_df, warehouse, process_batch, poll_every)


def error_bursts(warehouse: Warehouse) -> DataFrame:
    return merge_bursts(warehouse.read(DAILY_BURSTS)).select(
        *HOST_KEYS,
        clock.epoch_ms_to_timestamp(F.col("first_ms")).alias("first_at"),
        clock.epoch_ms_to_timestamp(F.col("last_ms")).alias("last_at"),
        *("row_count", *COUNT_COLUMNS),
    )


def start_alerts(
    feed: DataFrame, warehouse: Warehouse, poll_every: str | None = None
) -> StreamingQuery:
    """Maintain each host's alerts, recomputing them when late rows change a bucket.

    Alerts are stored as daily segments and merged on read, so a batch reads and rewrites only its
    own date partitions, even if clock skew puts one of them decades in the past.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        with cached(
            sum_counts(batch_df, *HOST_KEYS, "bucket").select("*", utc_date_key())
        ) as updates_df:
            merge_sums(load, HOST_BUCKETS, updates_df, COUNT_COLUMNS)
            affected_dates = collect_distinct_values(updates_df, "date_key")
        load.replace(
            ALERT_INTERVALS,
            build_daily_alert_segments(load.written(HOST_BUCKETS)),
            affected_dates,
        )

    stream_df = filter_host_reports(feed).select(*HOST_KEYS, "bucket", *COUNT_COLUMNS)
    return runner.start(stream_df, warehouse, process_batch, poll_every)


def alerts(warehouse: Warehouse) -> DataFrame:
    return build_host_alerts(warehouse.read(ALERT_INTERVALS)).select(
        *HOST_KEYS,
        clock.bucket_start(F.col("opened_bucket")).alias("opened_at"),
        clock.bucket_start(F.col("closed_bucket")).alias("closed_at"),
        *("bucket_count", "error_count"),
    )
