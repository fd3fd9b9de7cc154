"""Maintain a fact table that holds only the latest export for each component and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import collect_distinct_values
from streamhealth.functions import clock
from streamhealth.operators.facts import PER_DELIVERY, FactModel
from streamhealth.plans.ledger import Claim, filter_by_feed, ingest_new_deliveries
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse

HOUR_KEYS = ["component", "export_hour"]


def get_latest_facts_table(model: FactModel) -> TableSpec:
    """Return the table spec, partitioned by export date so a delivery's facts share a partition."""
    return TableSpec(f"{model.feed.name}_newest_facts", sliced_by="export_date_key")


def apply_exports(
    warehouse: Warehouse, model: FactModel, rows: DataFrame, deliveries: DataFrame
) -> None:
    """Load the latest delivery for each component and hour, and delete the facts it supersedes.

    The latest is chosen by arrival time, then by highest ID, and fully replaces the stored delivery
    even if it is empty. Older exports are ignored, so the result does not depend on load order.
    """
    ledger = TableSpec(f"{model.feed.name}_applied_exports")
    table = get_latest_facts_table(model)
    candidates_df = filter_by_feed(deliveries, model.feed.name).select(
        *(*HOUR_KEYS, "arrived_at", "delivery_id"),
        clock.date_key(F.col("export_hour")).alias(table.sliced_by),
    )

    def read_applied_exports() -> DataFrame:
        return (
            warehouse.read(ledger)
            if warehouse.exists(table)
            else candidates_df.limit(0)
        )

    def write_batch(load: Load, claim: Claim) -> None:
        batch_df = claim.rows_of(rows, table.sliced_by)
        facts_df = model.facts(batch_df, [*PER_DELIVERY, table.sliced_by])
        if warehouse.exists(table):
            superseded_df = load.published(ledger).join(
                claim.deliveries, HOUR_KEYS, "left_semi"
            )
            date_keys = collect_distinct_values(superseded_df, table.sliced_by)
            existing_df = load.published(table).filter(table.in_slices(date_keys))
            facts_df = facts_df.unionByName(
                existing_df.join(superseded_df, "delivery_id", "left_anti")
            )
            load.clear(table, date_keys)
        load.append(table, facts_df)

    ingest_new_deliveries(
        warehouse,
        ledger,
        lambda: _get_latest_export_per_hour(
            read_applied_exports().unionByName(candidates_df)
        ),
        write_batch,
    )


def read_latest_facts(warehouse: Warehouse, model: FactModel) -> DataFrame:
    return warehouse.read(get_latest_facts_table(model)).select(
        *PER_DELIVERY, *model.fact_columns
    )


def _get_latest_export_per_hour(exports_df: DataFrame) -> DataFrame:
    non_key_columns = [
        column for column in exports_df.columns if column not in HOUR_KEYS
    ]
    latest_df = exports_df.groupBy(*HOUR_KEYS).agg(
        F.max(F.struct(*non_key_columns)).alias("newest")
    )
    return latest_df.select(*HOUR_KEYS, "newest.*")
