"""Compaction of the ledger, audit and quarantine tables that every run appends to.

Each load adds a partition to these tables, and each run scans some of them in full. Compaction
keeps that cost constant. It runs as a regular load, so an interrupted or concurrent run cannot lose
or duplicate rows, and no row is modified.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from streamhealth.frames import run_concurrently
from streamhealth.sinks.catalog import partition_name
from streamhealth.sinks.warehouse import LOAD_ID, Load, TableSpec, Warehouse

# Jobs compact their own history tables once a table has more partitions than this.
MAX_PIECES = 16

# A partition this large is skipped while it has at least as many rows as all smaller ones combined.
# Partition sizes then grow geometrically, which limits both their number and write amplification.
LARGE_PIECE_ROWS = 10_000_000


class CompactionState(NamedTuple):
    before: int
    after: int


def compact_history(
    warehouse: Warehouse, tables: Sequence[TableSpec], max_partitions: int = 1
) -> dict[str, CompactionState]:
    """Compact the tables with more than ``max_partitions`` partitions, in a single commit.

    Tables with a ``sliced_by`` partition column are not supported.
    """
    if partitioned_tables := [table.name for table in tables if table.sliced_by]:
        raise ValueError(
            f"{', '.join(partitioned_tables)} can't be gathered, as each slice is a piece"
        )
    counts_before = counts_after = {table: warehouse.pieces(table) for table in tables}
    if tables_to_compact := [
        table for table in tables if counts_before[table] > max_partitions
    ]:
        warehouse.sweep()
        warehouse.apply(
            lambda load: run_concurrently(
                warehouse.spark,
                [
                    partial(_compact_partitions, load, table)
                    for table in tables_to_compact
                ],
            )
        )
        counts_after = {table: warehouse.pieces(table) for table in tables}
    return {
        table.name: CompactionState(counts_before[table], counts_after[table])
        for table in tables
    }


def keep_short(warehouse: Warehouse, tables: Sequence[TableSpec]) -> None:
    """Compact the tables that exceed ``MAX_PIECES`` partitions after a run. Usually a no-op."""
    compact_history(warehouse, tables, MAX_PIECES)


def _compact_partitions(load: Load, table: TableSpec) -> None:
    sizes = load.published(table, with_load_id=True).groupBy(LOAD_ID).count().collect()
    sizes = sorted((row_count, load_id) for load_id, row_count in sizes)
    while sizes and sizes[-1][0] >= max(
        LARGE_PIECE_ROWS, sum(row_count for row_count, _ in sizes[:-1])
    ):
        sizes.pop()
    if len(sizes) > 1:
        partitions = [partition_name(load_id=load_id) for _, load_id in sizes]
        load.rewrite(table, partitions, lambda df: df.hint("rebalance"))
