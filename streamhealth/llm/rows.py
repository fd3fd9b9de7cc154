"""Helpers for preserving input columns through an operator and joining results back to the input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import alias_columns
from streamhealth.scratch import repartition_for_write, materialize_with_count

MAX_BROADCAST_ROWS = 500_000


def stash_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns and rename the input columns by position to avoid name collisions."""
    stashed_names = [f"input_{i}" for i in range(len(rows.columns))]
    return rows.select("*", *alias_columns(working_cols)).toDF(
        *stashed_names, *working_cols
    )


def restore_columns(
    rows: DataFrame, columns: Sequence[str], **result_cols: Column
) -> DataFrame:
    """Restore the stashed columns and append result columns, replacing any with the same name."""
    restored_cols = [
        F.col(f"input_{i}").alias(name)
        for i, name in enumerate(columns)
        if name.lower() not in result_cols
    ]
    return rows.select(*restored_cols, *alias_columns(result_cols))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow materialized table of at most ``MAX_BROADCAST_ROWS`` rows.

    Broadcasting avoids shuffling the other side of the join, which usually holds the document text.
    """
    return _with_broadcast_hint(materialized_df, materialized_df.count())


@dataclass(frozen=True)
class NarrowTableStore:
    """Materializes narrow numeric tables in files sized for up to ``expected_rows`` rows."""

    expected_rows: int

    def gathered(self, rows: DataFrame) -> DataFrame:
        return repartition_for_write(rows, self.expected_rows)

    def counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return the materialized table, with a broadcast hint if small, and its row count."""
        materialized_df, row_count = materialize_with_count(self.gathered(rows))
        return _with_broadcast_hint(materialized_df, row_count), row_count

    def for_join(self, rows: DataFrame) -> DataFrame:
        """Materialize the table so a join on it handles hot keys by broadcast or skew splitting."""
        return self.counted(rows)[0]


def _with_broadcast_hint(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: str, **key_cols: Column
) -> DataFrame:
    """Return documents whose join key is (``left_semi``) or is not (``left_anti``) in ``keys``."""
    probe_cols = {f"own_{name}": column for name, column in key_cols.items()}
    join_condition = [F.col(f"own_{name}").eqNullSafe(F.col(name)) for name in key_cols]
    joined_df = stash_columns(docs, **probe_cols).join(
        broadcast_if_small(keys.select(*key_cols)), join_condition, how
    )
    return restore_columns(joined_df, docs.columns)
