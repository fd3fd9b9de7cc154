"""Withdraw a faulty exporter's deliveries from the tables maintained by the hourly load.

The fact, quarantine and archive tables are updated in a single load, so a withdrawal is atomic for
readers and hourly runs can continue concurrently. Only partitions containing rows of those
deliveries are rewritten, and loads that precede the earliest of them are not scanned.

A backfill or compaction merges facts from several deliveries. One delivery's contribution can't be
subtracted from a merged fact, because the remainder may no longer be valid. Instead, the affected
dates are recomputed from the feed in the same load.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.feeds import Feed
from streamhealth.frames import run_concurrently, collect_distinct_values, union_all
from streamhealth.functions import clock
from streamhealth.operators.facts import FACT_MODELS, FactModel
from streamhealth.plans.hourly_load import FeedTables, with_row_counts
from streamhealth.plans.maintenance import backfill_dates
from streamhealth.scratch import materialize
from streamhealth.sinks.catalog import partition_name_column
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse


class MergedFactsError(ValueError):
    """Raised when a delivery's facts were merged with other deliveries' and can't be separated."""


def withdraw_deliveries(
    warehouse: Warehouse,
    feed: Feed,
    deliveries: DataFrame,
    open_feed: Callable[[], DataFrame] | None = None,
) -> int:
    """Permanently delete each ``delivery_id``'s rows and return the newly withdrawn delivery count.

    The withdrawn deliveries table records how many rows were removed for each. Later runs and
    repairs skip these deliveries, even those that were never loaded. Withdrawal is idempotent.

    ``open_feed`` returns the feed's rows and is called only if these deliveries' facts were merged.
    The affected dates are then backfilled without them, so the feed must still contain all rows for
    those dates. The recorded fact count includes only a delivery's unmerged facts.

    Raises:
        MergedFactsError: The feed is required but was not provided or is missing rows of these
            deliveries. Nothing is withdrawn in that case.
    """
    requested_df = (
        deliveries.select(F.col("delivery_id").cast("long")).dropna().distinct()
    )
    with warehouse.turn():
        return warehouse.apply(
            lambda load: _withdraw_deliveries(load, feed, requested_df, open_feed)
        )


def summarize_delivery_storage(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return stored row counts and the removed fact count per loaded or withdrawn delivery."""
    tables = FeedTables.of(feed)
    snapshot = warehouse.snapshot()
    deliveries_df = snapshot.read(tables.ledger).select("delivery_id")
    if warehouse.exists(tables.withdrawn):
        deliveries_df = deliveries_df.join(
            snapshot.read(tables.withdrawn), "delivery_id", "full"
        )
    else:
        deliveries_df = deliveries_df.withColumn(
            "removed_facts", F.lit(None).cast("long")
        )
    dfs_by_metric = {
        "fact_rows": snapshot.read(tables.facts),
        "rejected_groups": snapshot.read(tables.rejects),
        "archived_rows": snapshot.read(tables.archive),
    }
    is_withdrawn = F.col("removed_facts").isNotNull().alias("withdrawn")
    counts_df = with_row_counts(deliveries_df, **dfs_by_metric)
    return counts_df.select(
        "delivery_id", is_withdrawn, *dfs_by_metric, "removed_facts"
    ).fillna(0)


def _withdraw_deliveries(
    load: Load,
    feed: Feed,
    requested_df: DataFrame,
    open_feed: Callable[[], DataFrame] | None,
) -> int:
    tables = FeedTables.of(feed)
    if load.warehouse.exists(tables.withdrawn):
        requested_df = requested_df.join(
            load.published(tables.withdrawn), "delivery_id", "left_anti"
        )
    requested_df = materialize(
        requested_df.join(load.published(tables.audit), "delivery_id", "left")
    )
    delivery_count, first_load, min_id, max_id = requested_df.agg(
        F.count("*"), F.min("loaded_by"), F.min("delivery_id"), F.max("delivery_id")
    ).first()
    if not delivery_count:
        return 0

    # Rows only ever move to later loads, so earlier loads can be skipped.
    since_load = first_load or load.number
    ids_df = requested_df.select("delivery_id")
    tables_by_metric = {
        "removed_facts": tables.facts,
        "removed_rejects": tables.rejects,
        "removed_archived_rows": tables.archive,
    }
    # One pass finds both the removal counts and the partitions to rewrite. The ID range filter is
    # pushed down to the scans.
    counts_df = union_all(
        _count_rows_by_partition(load, table, since_load, metric)
        for metric, table in tables_by_metric.items()
    )
    in_range_df = counts_df.filter(F.col("delivery_id").between(min_id, max_id))
    matched_df = materialize(in_range_df.join(ids_df, "delivery_id", "left_semi"))
    totals = (
        F.sum(F.when(F.col("of") == metric, F.col("count"))).alias(metric)
        for metric in tables_by_metric
    )
    removed_counts_df = matched_df.groupBy("delivery_id").agg(*totals)
    load.append(
        tables.withdrawn,
        ids_df.join(removed_counts_df, "delivery_id", "left").fillna(0),
    )
    withdrawals_df = load.written(tables.withdrawn).join(requested_df, "delivery_id")
    merged_facts_df = load.published(tables.facts, since_load).filter(
        F.isnull("delivery_id")
    )
    merged_dates_df = merged_facts_df.select("date_key").distinct()
    merged_deliveries_df = _find_merged_deliveries(
        withdrawals_df, load.published(tables.rejects, since_load), merged_dates_df
    )
    if merged_delivery := merged_deliveries_df.first():
        if not open_feed:
            raise MergedFactsError(
                f"facts of delivery {merged_delivery.delivery_id} were merged; give the feed"
            )
        _backfill_affected_dates(
            load,
            FACT_MODELS[feed.name],
            open_feed(),
            materialize(merged_deliveries_df),
            merged_dates_df,
        )
    partitions_by_metric = dict(
        matched_df.groupBy("of").agg(F.collect_set("partition")).collect()
    )
    removal_tasks = [
        partial(load.remove, table, ids_df, found=partitions_by_metric.get(metric, []))
        for metric, table in tables_by_metric.items()
    ]
    run_concurrently(load.warehouse.spark, removal_tasks)
    return delivery_count


def _count_rows_by_partition(
    load: Load, table: TableSpec, since_load: int, metric: str
) -> DataFrame:
    """Count rows per delivery and partition, labeled with ``metric`` in the ``of`` column."""
    rows = load.published(table, since_load, with_load_id=True)
    counts_df = rows.groupBy("delivery_id", *table.partitioning).count()
    partition = partition_name_column(table.partitioning).alias("partition")
    return counts_df.select(
        "delivery_id", F.lit(metric).alias("of"), partition, "count"
    )


def _find_merged_deliveries(
    withdrawals_df: DataFrame, rejects_df: DataFrame, merged_dates_df: DataFrame
) -> DataFrame:
    """Return deliveries with missing facts or with rejected counts a backfill may have merged."""
    mergeable_rejects_df = rejects_df.filter(
        F.col("reject_reason").isin("null_count", "null_rate")
    )
    possibly_merged_df = mergeable_rejects_df.join(
        merged_dates_df, "date_key", "left_semi"
    )
    has_missing_facts = F.col("removed_facts") < F.col("facts_written")
    return with_row_counts(withdrawals_df, absorbed=possibly_merged_df).filter(
        has_missing_facts | (F.col("absorbed") > 0)
    )


def _backfill_affected_dates(
    load: Load,
    model: FactModel,
    rows: DataFrame,
    merged_deliveries_df: DataFrame,
    merged_dates_df: DataFrame,
) -> None:
    """Backfill the dates in ``merged_dates_df`` on which the merged deliveries have rows."""
    delivery_rows_df = rows.join(merged_deliveries_df, "delivery_id", "left_semi")
    if (
        incomplete_delivery := with_row_counts(
            merged_deliveries_df, found=delivery_rows_df
        )
        .filter("found < rows_read")
        .first()
    ):
        raise MergedFactsError(
            f"the feed no longer has all rows of delivery {incomplete_delivery.delivery_id}"
        )
    buckets_df = (
        model.keyed(delivery_rows_df)
        .filter(model.in_scope())
        .select("bucket")
        .distinct()
    )
    date_key = clock.build_time_keys(F.col("bucket") * clock.BUCKET_MINUTES)["date_key"]
    delivery_dates_df = buckets_df.select(date_key.alias("date_key"))
    if date_keys := collect_distinct_values(
        delivery_dates_df.join(merged_dates_df, "date_key", "left_semi"), "date_key"
    ):
        affected_dates = [
            date(key // 10_000, key // 100 % 100, key % 100) for key in date_keys
        ]
        backfill_dates(load, model, rows, affected_dates)
