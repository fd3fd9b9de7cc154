"""DataFrame helpers shared across jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
# Sorting or grouping this many feed rows takes a few hundred megabytes.
ROWS_PER_TASK = 400_000
# This many rows of file metadata take a few tens of megabytes.
MAX_BROADCAST_ROWS = 100_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sort_prefix(keys: Sequence[str]) -> Column:
    """Return a hash to prepend to string sort keys in a window or a struct aggregation.

    The grouping is unchanged, but nearly every sort comparison is resolved on the numeric hash.
    """
    return F.xxhash64(*keys).alias("sort_prefix")


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate how many partitions ``row_count`` rows need for each to fit in task memory."""
    min_partitions = row_count // ROWS_PER_TASK + 1
    return (
        max(min_partitions, spark.sparkContext.defaultParallelism)
        if min_partitions > 1
        else 1
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition up to ``row_count`` rows by ``keys`` before grouping by them or a superset.

    When nearly every row is its own group, Spark's partial aggregation saves nothing, yet buffers
    a whole input split and spills it. Repartitioning first bounds the number of rows per task.
    """
    num_partitions = estimate_partition_count(rows.sparkSession, row_count)
    return rows.repartition(num_partitions, *keys) if num_partitions > 1 else rows


def with_join_hint(rows: DataFrame, row_count: int) -> DataFrame:
    """Mark the small side of a join as the build side, so that the large side is never sorted.

    Uses a broadcast join, or a shuffle hash join if ``row_count`` is too large to broadcast.
    """
    return rows.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "shuffle_hash")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of file or table metadata, via Arrow so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_distinct_values(rows: DataFrame, column: str) -> list[Any]:
    """Collect the distinct values of a table or partition key, such as component or date."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently. All of them finish before any error is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
