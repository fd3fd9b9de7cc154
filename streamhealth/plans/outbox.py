"""Transactional outbox for resumable replication of committed rows to external stores.

A load writes its outbox entries in the same commit as its rows, and an entry is removed only after
replication completes. After any failure, the outbox lists what is still pending and the warehouse
holds those rows, so the exports do not need to be reloaded.

A warehouse replicates to one store per destination type. Do not resume while another replication is
running unless the store rejects or merges duplicate keys, as a SQL database's receipts do.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import run_concurrently, create_metadata_df
from streamhealth.sinks.warehouse import LOAD_ID, Load, TableSpec, Warehouse

#: One row per table and load whose replication has not been confirmed.
OUTBOX = TableSpec("outbox")

#: Takes a table name and rows that include ``load_id``, and returns the number of rows added.
SendFn = Callable[[str, DataFrame], int]

_KEY_SCHEMA = "destination string, table_name string, loaded_by long"


class CopyFailed(RuntimeError):
    """Some tables failed to replicate. Their loads are committed and remain in the outbox."""

    def __init__(
        self, errors: Mapping[str, Exception], replicated_counts: Mapping[str, int]
    ) -> None:
        reasons = "; ".join(f"{table}: {error}" for table, error in errors.items())
        super().__init__(f"resume these copies later, without loading again: {reasons}")
        self.errors = errors
        self.copied = replicated_counts


def enqueue(load: Load, destination: str, row_counts: Mapping[str, int]) -> None:
    """Enqueue the rows that a load wrote to the given tables for replication."""
    entries = [
        (destination, table, load.number, count) for table, count in row_counts.items()
    ]
    entries_df = create_metadata_df(
        load.warehouse.spark, entries, f"{_KEY_SCHEMA}, rows long"
    )
    load.append(OUTBOX, entries_df.coalesce(1))


def get_pending_loads(warehouse: Warehouse, destination: str) -> dict[str, list[int]]:
    """Return the IDs of the loads awaiting replication, per table."""
    if not warehouse.exists(OUTBOX):
        return {}
    entries_df = warehouse.read(OUTBOX).filter(F.col("destination") == destination)
    return dict(
        entries_df.groupBy("table_name").agg(F.collect_list("loaded_by")).collect()
    )


def rows_of(warehouse: Warehouse, table_name: str, load_ids: list[int]) -> DataFrame:
    df = warehouse.snapshot().read(TableSpec(table_name), with_load_id=True)
    return df.filter(F.col(LOAD_ID).isin(load_ids))


def replicate_pending(
    warehouse: Warehouse,
    destination: str,
    pending_loads: Mapping[str, list[int]],
    send_fn: SendFn,
) -> dict[str, int]:
    """Replicate each table's pending loads and return the number of rows added per table.

    Raises:
        CopyFailed: some tables failed. Raised after all other tables have been replicated
            and removed from the outbox.
    """
    replicated_counts: dict[str, int] = {}
    errors: dict[str, Exception] = {}

    def replicate_table(table_name: str) -> None:
        try:
            pending_df = rows_of(warehouse, table_name, pending_loads[table_name])
            replicated_counts[table_name] = send_fn(table_name, pending_df)
        except Exception as error:
            errors[table_name] = error

    run_concurrently(
        warehouse.spark,
        [partial(replicate_table, table_name) for table_name in pending_loads],
    )
    if completed_keys := [
        (destination, table, load_id)
        for table in replicated_counts
        for load_id in pending_loads[table]
    ]:
        warehouse.apply(
            lambda load: load.remove(
                OUTBOX, create_metadata_df(warehouse.spark, completed_keys, _KEY_SCHEMA)
            )
        )
    if errors:
        raise CopyFailed(errors, replicated_counts) from next(iter(errors.values()))
    return replicated_counts
