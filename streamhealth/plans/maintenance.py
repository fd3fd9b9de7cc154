"""Rebuild, backfill and compact the per-delivery fact table that the hourly load maintains.

Once the hourly load has run, repairs exclude the deliveries it has not ingested yet, since its next
run will append them and they would be double-counted. Withdrawn deliveries are also excluded.

A DataFrame's file listing is fixed when it is opened, so it misses data that a concurrent run has
loaded since. A repair given a DataFrame therefore raises ``ConcurrentLoadError`` on a commit
conflict. Given a function that opens the feed, it retries instead.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.functions import clock
from streamhealth.operators.event_time import is_in_date_range
from streamhealth.operators.facts import PER_COMPONENT, PER_DELIVERY, FactModel
from streamhealth.plans.hourly_load import FeedTables, with_merge_count
from streamhealth.sinks.warehouse import Load, Warehouse

RowSource = DataFrame | Callable[[], DataFrame]


def rebuild_facts(warehouse: Warehouse, model: FactModel, rows: RowSource) -> int:
    """Overwrite the whole fact table with one fact per delivery and group in ``rows``."""

    def rebuild(load: Load, feed_df: DataFrame) -> int:
        facts_df = with_merge_count(
            model.facts(_filter_loaded_rows(load, model, feed_df), PER_DELIVERY)
        )
        return load.replace(FeedTables.of(model.feed).facts, facts_df)

    return _run_repair(warehouse, rows, rebuild)


def backfill(
    warehouse: Warehouse, model: FactModel, rows: RowSource, first: date, last: date
) -> int:
    """Overwrite a date range with one fact per group, aggregated across all deliveries.

    The new facts have a null ``delivery_id``. Other date partitions are not read or rewritten, and
    a date that no longer has facts is left empty. Returns the number of facts written.
    """
    if last < first:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    dates = [first + timedelta(days=n) for n in range((last - first).days + 1)]
    return _run_repair(
        warehouse,
        rows,
        lambda load, feed_df: backfill_dates(load, model, feed_df, dates),
    )


def backfill_dates(
    load: Load, model: FactModel, rows: DataFrame, dates: Collection[date]
) -> int:
    """Run a :func:`backfill` of one or more dates within an existing load."""
    one_day = timedelta(days=1)
    first = max(min(dates), date.min + one_day)
    last = min(max(dates), date.max - one_day)
    # A feed's clock may differ by up to a day from the UTC date in its timestamp string.
    candidates_df = _filter_loaded_rows(load, model, rows).filter(
        is_in_date_range(first - one_day, last + one_day)
    )
    # Catalyst would inline the timestamp parsing six times into a range filter on the date key.
    in_range = clock.bucket_to_day(F.col("bucket")).isin(
        [clock.date_to_epoch_day(day) for day in dates]
    )
    keyed_df = model.keyed(candidates_df).filter(model.in_scope() & in_range)
    facts_df = model.facts_of(
        model.judge(model.sum_up(keyed_df, PER_COMPONENT)), PER_COMPONENT
    )
    merged_df = with_merge_count(facts_df).withColumn(
        "delivery_id", F.lit(None).cast("long")
    )
    date_keys = [int(f"{day:%Y%m%d}") for day in dates]
    return load.replace(FeedTables.of(model.feed).facts, merged_df, date_keys)


def compact(
    warehouse: Warehouse, model: FactModel, date_keys: Sequence[int] | None = None
) -> int:
    """Merge the facts of buckets split across deliveries, for the given dates or for all dates.

    ``merged_facts`` counts the source facts of each row, and only unmerged rows keep their
    ``delivery_id``. Totals are unchanged. Returns the resulting row count for those dates.
    """
    table = FeedTables.of(model.feed).facts

    def merge_partitions(load: Load) -> int:
        facts_df = load.published(table)
        merged_df = model.merge_facts(
            (
                facts_df
                if date_keys is None
                else facts_df.filter(table.in_slices(date_keys))
            ),
            PER_COMPONENT,
            F.sum("merged_facts").alias("merged_facts"),
            F.when(F.count("*") == 1, F.max("delivery_id")).alias("delivery_id"),
        )
        return load.replace(table, merged_df, date_keys)

    return warehouse.apply(merge_partitions)


def _run_repair(
    warehouse: Warehouse, rows: RowSource, write_fn: Callable[[Load, DataFrame], int]
) -> int:
    if callable(rows):
        return warehouse.apply(lambda load: write_fn(load, rows()))
    with warehouse.load() as load:
        return write_fn(load, rows)


def _filter_loaded_rows(load: Load, model: FactModel, rows: DataFrame) -> DataFrame:
    tables = FeedTables.of(model.feed)
    for table, join_type in (
        (tables.ledger, "left_semi"),
        (tables.withdrawn, "left_anti"),
    ):
        if load.warehouse.exists(table):
            rows = rows.join(load.read(table), "delivery_id", join_type)
    return rows
