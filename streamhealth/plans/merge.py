"""Upsert a batch of changes into an aggregate table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import collect_distinct_values, sums
from streamhealth.scratch import cached
from streamhealth.sinks.warehouse import Load, TableSpec

Transform = Callable[[DataFrame], DataFrame]


def merge(
    load: Load,
    table: TableSpec,
    changes_df: DataFrame,
    combine: Transform,
    finalize: Transform = lambda df: df,
    has_unique_keys: bool = True,
) -> None:
    """Upsert the changes, combining them with existing rows that have the same key.

    Only the affected partitions are read and rewritten.

    Args:
        changes_df: the batch's partial aggregates.
        combine: reduces aggregates with the same key to one row.
        finalize: adds the columns derived from a complete aggregate.
        has_unique_keys: whether ``changes_df`` already has one row per key.
    """
    if not load.warehouse.exists(table):
        load.append(
            table, finalize(changes_df if has_unique_keys else combine(changes_df))
        )
        return
    existing_df = load.published(table).select(*changes_df.columns)
    if not table.sliced_by:
        load.replace(table, finalize(combine(existing_df.unionByName(changes_df))))
        return
    with cached(changes_df):
        if partition_values := collect_distinct_values(changes_df, table.sliced_by):
            affected_df = existing_df.filter(
                F.col(table.sliced_by).isin(partition_values)
            )
            load.replace(
                table,
                finalize(combine(affected_df.unionByName(changes_df))),
                partition_values,
            )


def merge_sums(
    load: Load,
    table: TableSpec,
    changes_df: DataFrame,
    summed: Sequence[str],
    finalize: Transform = lambda df: df,
) -> None:
    """Upsert the additive ``summed`` columns with :func:`merge`, keyed by all other columns."""
    key_columns = [column for column in changes_df.columns if column not in summed]
    merge(
        load,
        table,
        changes_df,
        lambda df: df.groupBy(*key_columns).agg(*sums(*summed)),
        finalize,
    )
