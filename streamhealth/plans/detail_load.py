"""Load CSV exports into one table of typed, unaggregated records per feed and component.

Each line is parsed once, with no caching or shuffle: a single write routes a feed's lines to its
component tables and its quarantine table. With ``blank_rejects``, each rejected line also produces
a blank placeholder record in its component's table, for consumers that count those.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.feeds import (
    AVAILABILITY,
    DETAIL_TABLE_PATTERN,
    FEEDS,
    Feed,
    list_components,
)
from streamhealth.frames import run_concurrently, union_all
from streamhealth.operators.facts import FACT_MODELS, PER_EXPORT, blank_rejected_records
from streamhealth.plans import outbox
from streamhealth.plans.history import keep_short
from streamhealth.sinks.connector import Connector
from streamhealth.sinks.warehouse import LOAD_ID, Load, TableSpec, Warehouse
from streamhealth.sources.exports import empty_exports_df, read_exports
from streamhealth.sources.manifest import get_validated_paths

#: Uniquely identifies a record within a table, even when source lines are duplicated.
RECORD_KEY = (LOAD_ID, "record_number")

_DESTINATION = "connector"


def detail_table(feed: Feed, component: str) -> TableSpec:
    """Return a component's detail table, prefixed by feed as the warehouse has one namespace."""
    return TableSpec(
        f"{feed.name}_{feed.detail_table(component)}",
        sliced_by="date_key",
        regroup=False,
    )


def line_quarantine(feed: Feed) -> TableSpec:
    return TableSpec(f"{feed.name}_rejected_export_lines")


def load_details(
    warehouse: Warehouse,
    manifest: DataFrame,
    connector: Connector | None = None,
    blank_rejects: bool = False,
) -> dict[str, int]:
    """Load every line of a manifest's exports as a typed record and return row counts per table.

    With a ``connector``, the committed records are then replicated to its ``<component>_raw`` table
    in the feed's namespace, including the ``export`` and ``RECORD_KEY`` columns.

    Raises:
        Refused: an export failed validation, and nothing was written. Apply ``filter_loadable`` to
            the manifest to skip invalid exports.
        CopyFailed: the records were committed but not fully replicated. Retry with
            :func:`resume_replication`.
    """
    components_by_feed: dict[Feed, list[str]] = {}
    for feed, component in get_validated_paths(manifest):
        components_by_feed.setdefault(feed, []).append(component)

    def write_feeds(load: Load) -> tuple[int, dict[str, int]]:
        write_feed = partial(_write_details, load, manifest, blank_rejects)
        results = run_concurrently(
            warehouse.spark,
            [partial(write_feed, *item) for item in components_by_feed.items()],
        )
        row_counts = {
            name: count for result in results for name, count in result.items()
        }
        if connector:
            outbox.enqueue(load, _DESTINATION, row_counts)
        return load.number, row_counts

    load_id, row_counts = warehouse.apply(write_feeds)
    keep_short(warehouse, list(map(line_quarantine, components_by_feed)))
    if connector:
        send_fn = partial(_send, connector, is_retry=False)
        outbox.replicate_pending(
            warehouse, _DESTINATION, dict.fromkeys(row_counts, [load_id]), send_fn
        )
    return row_counts


def resume_replication(warehouse: Warehouse, connector: Connector) -> dict[str, int]:
    """Replicate the records missing from the external store and return row counts per table.

    Raises:
        CopyFailed: some tables failed again; all others were replicated.
    """
    pending_loads = outbox.get_pending_loads(warehouse, _DESTINATION)
    send_fn = partial(_send, connector, is_retry=True)
    return outbox.replicate_pending(warehouse, _DESTINATION, pending_loads, send_fn)


def read_details(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the detail records of all of a feed's components into one DataFrame."""
    snapshot = warehouse.snapshot()
    dfs = [
        snapshot.read(detail_table(feed, component))
        for component in _list_components(warehouse, feed)
    ]
    return _union_details(warehouse.spark, feed, dfs)


def read_pending_details(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's records whose replication has not been confirmed."""
    pending_loads = outbox.get_pending_loads(warehouse, _DESTINATION).items()
    dfs = [
        outbox.rows_of(warehouse, *item)
        for item in pending_loads
        if _resolve_external_table(item[0])[0] == feed
    ]
    return _union_details(warehouse.spark, feed, dfs)


def read_replicated_details(
    warehouse: Warehouse, feed: Feed, connector: Connector
) -> DataFrame:
    """Read a feed's records from the external store."""
    snapshot, dfs = warehouse.snapshot(), []
    for component in _list_components(warehouse, feed):
        schema = _select_replicated_columns(
            feed, snapshot.read(detail_table(feed, component), with_load_id=True)
        ).schema
        dfs.append(
            connector.read(
                warehouse.spark, feed.name, feed.detail_table(component), schema
            )
        )
    return _union_details(warehouse.spark, feed, dfs)


def compute_detail_totals(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Aggregate a feed's record, error and request counts by detail table, date and stream."""
    error_count, other_count = (
        F.col(name).cast("decimal(20)") for name in FACT_MODELS[feed.name].counts
    )
    request_count = other_count if feed == AVAILABILITY else error_count + other_count
    table_name = F.format_string(
        DETAIL_TABLE_PATTERN.format(component="%s"), "component"
    )
    group_keys = (
        F.lit(feed.name).alias("feed"),
        table_name.alias("table_name"),
        "date_key",
        "stream_id",
    )
    return (
        read_details(warehouse, feed)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("record_count"),
            F.sum(error_count).try_cast("long").alias("error_count"),
            F.sum(request_count).try_cast("long").alias("request_count"),
        )
    )


def _write_details(
    load: Load,
    manifest: DataFrame,
    blank_rejects: bool,
    feed: Feed,
    components: Sequence[str],
) -> dict[str, int]:
    lines_df = FACT_MODELS[feed.name].judge_rows(
        read_exports(feed, manifest), PER_EXPORT
    )
    record_columns = [*lines_df.drop("reject_reason").columns, "record_number"]
    tables = [detail_table(feed, component) for component in components]
    columns_by_table = {
        **dict.fromkeys(tables, record_columns),
        line_quarantine(feed): lines_df.columns,
    }
    if blank_rejects:
        lines_df = _with_blank_placeholders(lines_df)
    component_table = F.format_string(
        _table_pattern(feed).format(component="%s"), "component"
    )
    target_table = F.when(F.isnull("reject_reason"), component_table).otherwise(
        line_quarantine(feed).name
    )
    numbered_df = lines_df.withColumn("record_number", F.monotonically_increasing_id())
    row_counts = load.append_split(numbered_df, target_table, columns_by_table).counts
    return {table.name: row_counts[table] for table in tables}


def _with_blank_placeholders(lines_df: DataFrame) -> DataFrame:
    """Add a blank placeholder record, with a null ``reject_reason``, for each rejected line."""
    reason = F.col("reason")
    is_placeholder = F.col("is_twin")
    placeholder_flags = F.when(reason.isNull(), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    df = lines_df.withColumnRenamed("reject_reason", "reason")
    df = df.withColumn("is_twin", F.explode(placeholder_flags))
    df = df.withColumn("reject_reason", F.when(is_placeholder, reason))
    df = blank_rejected_records(df, keep=(*PER_EXPORT, "reason", "is_twin"))
    return df.withColumn("reject_reason", F.when(~is_placeholder, reason))


def _send(
    connector: Connector, table_name: str, records: DataFrame, is_retry: bool
) -> int:
    feed, external_table = _resolve_external_table(table_name)
    if is_retry:
        return connector.append_missing(
            feed.name,
            external_table,
            _select_replicated_columns(feed, records),
            RECORD_KEY,
        )
    return connector.append(
        feed.name, external_table, _select_replicated_columns(feed, records)
    )


def _select_replicated_columns(feed: Feed, records: DataFrame) -> DataFrame:
    return records.select(
        *FACT_MODELS[feed.name].detail_columns, *PER_EXPORT, *RECORD_KEY
    )


def _resolve_external_table(table_name: str) -> tuple[Feed, str]:
    feed_name, _, external_table = table_name.partition("_")
    return FEEDS[feed_name], external_table


def _table_pattern(feed: Feed) -> str:
    return f"{feed.name}_{DETAIL_TABLE_PATTERN}"


def _list_components(warehouse: Warehouse, feed: Feed) -> list[str]:
    return list_components(warehouse.table_names(), _table_pattern(feed))


def _union_details(
    spark: SparkSession, feed: Feed, dfs: Sequence[DataFrame]
) -> DataFrame:
    model = FACT_MODELS[feed.name]
    dfs = dfs or [model.judge_rows(empty_exports_df(spark, feed), PER_EXPORT)]
    return union_all(df.select(*PER_EXPORT, *model.detail_columns) for df in dfs)
