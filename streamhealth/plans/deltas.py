"""A merge-on-read aggregate table that accepts late-arriving rows without rewriting data.

Each batch appends its partial aggregates as a *delta*, so write cost is independent of table size.
Readers merge the deltas with the base table. Only partitions that have deltas are re-aggregated;
the rest are read as is. Deltas are periodically compacted into their base partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from streamhealth.frames import collect_distinct_values
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse


@dataclass(frozen=True)
class AggregateTable:
    """An aggregate table stored as a partitioned base table plus append-only deltas.

    ``add_up`` aggregates to one row per key. The partition column ``sliced_by`` must be one of the
    key columns.
    """

    name: str
    sliced_by: str
    add_up: Callable[[DataFrame], DataFrame]

    @property
    def folded(self) -> TableSpec:
        """The base table, with one row per key as of the last compaction."""
        return TableSpec(self.name, self.sliced_by)

    @property
    def deltas(self) -> TableSpec:
        """The deltas table, unpartitioned so that a batch spanning many dates writes few files."""
        return TableSpec(f"{self.name}_deltas")

    def add(self, load: Load, delta_df: DataFrame) -> int:
        return load.append(self.deltas, delta_df)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return one row per key. Partition column filters are pushed down to both table scans."""
        snapshot = warehouse.snapshot()
        delta_df = snapshot.read(self.deltas)
        if not warehouse.exists(self.folded):
            return self.add_up(delta_df)
        base_df = snapshot.read(self.folded)
        has_deltas = self.folded.in_slices(
            collect_distinct_values(delta_df, self.sliced_by)
        )
        merged_df = self.add_up(delta_df.unionByName(base_df.filter(has_deltas)))
        return merged_df.unionByName(base_df.filter(~has_deltas))

    def fold(self, warehouse: Warehouse, max_deltas: int = 0) -> int:
        """Compact if there are over ``max_deltas`` deltas. Return the rewritten partition count."""
        return (
            warehouse.apply(self._fold)
            if warehouse.pieces(self.deltas) > max_deltas
            else 0
        )

    def _fold(self, load: Load) -> int:
        df = load.published(self.deltas)
        partitions = collect_distinct_values(df, self.sliced_by)
        if load.warehouse.exists(self.folded):
            affected_df = load.published(self.folded).filter(
                self.folded.in_slices(partitions)
            )
            df = df.unionByName(affected_df)
        load.replace(self.folded, self.add_up(df), partitions)
        load.clear(self.deltas)
        return len(partitions)
