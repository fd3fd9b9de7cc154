"""A persistent record of the deliveries that a job has ingested.

The ledger is committed atomically with the job's other tables, so a delivery is either recorded
and present in all of them, or in none.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.plans.history import keep_short
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse

T = TypeVar("T")

# Maximum batch size, since delivery IDs are collected to the driver and inlined into a filter.
DELIVERIES_PER_LOAD = 10_000


@dataclass(frozen=True)
class Claim:
    """The batch of deliveries that one load ingests, and their ``ids``."""

    deliveries: DataFrame
    ids: list[int]

    def rows_of(self, feed: DataFrame, *columns: str) -> DataFrame:
        """Return the feed rows of these deliveries, joined with the given delivery columns.

        A join alone would scan the feed's full history in every hourly run. The ID filter is
        pushed down to the scan, which then skips the files of other deliveries.
        """
        id_literals = ", ".join(f"{delivery_id}L" for delivery_id in self.ids)
        feed = feed.filter(f"delivery_id IN ({id_literals or 'NULL'})")
        if not columns:
            return feed
        return feed.join(self.deliveries.select("delivery_id", *columns), "delivery_id")

    def split_by(self, column: str) -> dict[Any, "Claim"]:
        """Split the batch into one claim per distinct value of ``column``."""
        ids_by_value: dict[Any, list[int]] = {}
        for delivery_id, value in self.deliveries.select(
            "delivery_id", column
        ).collect():
            ids_by_value.setdefault(value, []).append(delivery_id)
        return {
            value: Claim(
                self.deliveries.filter(F.col(column).eqNullSafe(value)), delivery_ids
            )
            for value, delivery_ids in ids_by_value.items()
        }


def filter_by_feed(deliveries: DataFrame, feed_name: str) -> DataFrame:
    return deliveries.filter(F.col("feed") == feed_name)


def ingest_new_deliveries(
    warehouse: Warehouse,
    ledger: TableSpec,
    get_candidates: Callable[[], DataFrame],
    write_batch: Callable[[Load, Claim], T],
    history_tables: Sequence[TableSpec] = (),
) -> list[T]:
    """Load the candidate deliveries missing from the ledger and return ``write_batch``'s results.

    A backlog is processed in batches, each recorded and committed separately. A load that conflicts
    with a concurrent run retries with the remaining deliveries. ``get_candidates`` is called on
    every attempt. Afterwards, the ledger and ``history_tables`` are compacted if needed.
    """

    def ingest_next_batch(load: Load) -> tuple[list[T], int]:
        # The first load always runs, even if empty, to create the job's tables.
        is_first_load = ledger.name not in load.marks
        claim = _claim_next_batch(load, ledger, get_candidates())
        if not claim.ids and not is_first_load:
            return [], 0
        load.marks[ledger.name] = load.marks.get(ledger.name, 0) + len(claim.ids)
        load.append(ledger, claim.deliveries.coalesce(1))
        return [write_batch(load, claim)], len(claim.ids)

    results, batch_size = [], DELIVERIES_PER_LOAD
    while batch_size == DELIVERIES_PER_LOAD:
        batch_results, batch_size = warehouse.apply(ingest_next_batch)
        results += batch_results
    if results:
        keep_short(warehouse, [ledger, *history_tables])
    return results


def _claim_next_batch(load: Load, ledger: TableSpec, deliveries: DataFrame) -> Claim:
    """Materialize the next batch so that all writes see the same deliveries, even if more arrive."""
    deliveries = deliveries.filter(F.col("delivery_id").isNotNull())
    if load.warehouse.exists(ledger):
        deliveries = deliveries.join(load.published(ledger), "delivery_id", "left_anti")
    arrow_table = deliveries.orderBy("delivery_id").limit(DELIVERIES_PER_LOAD).toArrow()
    batch_df = load.warehouse.spark.createDataFrame(arrow_table, deliveries.schema)
    return Claim(batch_df, arrow_table["delivery_id"].to_pylist())
