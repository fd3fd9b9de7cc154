"""Upsert late-arriving rows into one current fact per bucket.

Sums are stored for all groups, since later rows may make a rejected group valid. Each batch only
appends its partial sums as a delta. Deltas are merged and validated on read.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import sums
from streamhealth.functions.clock import TIME_KEYS
from streamhealth.operators.facts import PER_COMPONENT, PER_DELIVERY, FactModel
from streamhealth.plans.deltas import AggregateTable
from streamhealth.plans.ledger import Claim, filter_by_feed, ingest_new_deliveries
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse

# With hourly batches, the deltas are compacted about once a day.
MAX_DELTAS = 24

_COUNTER_COLUMNS = ("row_count", "delivery_count")


def get_current_table(model: FactModel) -> AggregateTable:
    return AggregateTable(
        f"{model.feed.name}_group_sums", "date_key", partial(_aggregate_groups, model)
    )


def merge_new_deliveries(
    warehouse: Warehouse, model: FactModel, rows: DataFrame, deliveries: DataFrame
) -> int:
    """Merge the listed deliveries that aren't merged yet and return the affected group count.

    This is idempotent. Since each delivery is merged exactly once, ``delivery_count`` is additive
    like any other sum.
    """
    ledger = TableSpec(f"{model.feed.name}_merged_deliveries")

    def write_batch(load: Load, claim: Claim) -> int:
        groups_df = model.rollup(claim.rows_of(rows), PER_DELIVERY)
        counted_df = groups_df.withColumn("delivery_count", F.lit(1))
        return get_current_table(model).add(load, _aggregate_groups(model, counted_df))

    group_counts = ingest_new_deliveries(
        warehouse,
        ledger,
        lambda: filter_by_feed(deliveries, model.feed.name),
        write_batch,
    )
    fold_if_due(warehouse, model)
    return sum(group_counts)


def fold_if_due(warehouse: Warehouse, model: FactModel) -> None:
    get_current_table(model).fold(warehouse, MAX_DELTAS)


def read_current_groups(warehouse: Warehouse, model: FactModel) -> DataFrame:
    """Return each group's current sums, with a ``reject_reason`` if they fail validation."""
    return model.judge(get_current_table(model).read(warehouse))


def current_facts(
    warehouse: Warehouse, model: FactModel, *counter_columns: str
) -> DataFrame:
    return model.facts_of(
        read_current_groups(warehouse, model), PER_COMPONENT, *counter_columns
    )


def _aggregate_groups(model: FactModel, groups_df: DataFrame) -> DataFrame:
    counter_columns = (
        column for column in _COUNTER_COLUMNS if column in groups_df.columns
    )
    grouped = groups_df.groupBy(*PER_COMPONENT, *TIME_KEYS, *model.dimensions)
    return grouped.agg(*sums(*counter_columns), *model.measure_sums())
