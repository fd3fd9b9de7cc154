"""Exact order statistics for arbitrarily large groups.

Spark's exact ``percentile`` and ``median`` hold all values of a group in one task's memory. This
module first reduces each group to a histogram of distinct values and their counts. If any group
still has more than ``SORT_LIMIT`` distinct values, its range is split into bins, and every bin
that contains no target position is collapsed into a single value. This preserves the values at
the target positions, and is repeated until the remaining data is small enough to sort.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import join_null_safe, sort_prefix, sums
from streamhealth.scratch import materialize

SORT_LIMIT = 1_000_000
NUM_BINS = 4096
_NUM_HASH_BUCKETS = 4096

#: Maps the number of values in a group to a 1-based position in ascending order.
PositionFn = Callable[[Column], Column]


def nearest_rank(percent: int) -> PositionFn:
    """Return the position function for a nearest-rank percentile (no interpolation)."""
    return lambda count: F.greatest(F.ceil(count * percent / 100), F.lit(1))


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    positions: Mapping[str, PositionFn],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return ``value_count`` and the value at each position per group. Values must be finite."""
    values_df = df.select(
        *keys, (F.col(value) if isinstance(value, str) else value).alias("value")
    )
    histogram = materialize(
        values_df.filter(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("weight"))
    )
    return compute_histogram_statistics(histogram, keys, positions, sort_limit)


def compute_histogram_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, PositionFn],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Like :func:`compute_order_statistics`, for distinct ``value`` rows with a ``weight`` each.

    The histogram is scanned several times, so it should be materialized first.
    """
    histogram = histogram.select(*keys, "value", "weight", F.lit(0).alias("band"))
    while _has_oversized_bin(histogram, keys, sort_limit):
        histogram = _refine_bins(histogram, keys, positions)
    return (
        _with_cumulative_counts(histogram, keys)
        .groupBy("sort_prefix", *keys)
        .agg(
            F.max("value_count").alias("value_count"),
            *(
                F.max(F.when(_contains_position(fn), F.col("value"))).alias(name)
                for name, fn in positions.items()
            ),
        )
        .drop("sort_prefix")
    )


def compute_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    output_col: str,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return ``value_count`` and the median per group, averaging the middle two for even counts."""
    middle_positions = {
        "lower": nearest_rank(50),
        "upper": lambda count: F.shiftright(count, 1) + 1,
    }
    median = (F.col("lower").cast("double") + F.col("upper")) / 2
    stats_df = compute_order_statistics(df, keys, value, middle_positions, sort_limit)
    return stats_df.select(*keys, "value_count", median.alias(output_col))


def _has_oversized_bin(histogram: DataFrame, keys: Sequence[str], limit: int) -> bool:
    def any_group_exceeds_limit(*group_cols: Column | str) -> bool:
        return (
            not histogram.groupBy(*group_cols)
            .count()
            .filter(F.col("count") > limit)
            .isEmpty()
        )

    # Counting per hash bucket is much cheaper, and usually makes the exact check unnecessary.
    hash_bucket = F.pmod(F.xxhash64(*keys, "band"), _NUM_HASH_BUCKETS)
    return any_group_exceeds_limit(hash_bucket) and any_group_exceeds_limit(
        *keys, "band"
    )


def _with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's cumulative count (``last_place``) and the group total (``value_count``)."""
    value_window = Window.partitionBy("sort_prefix", *keys).orderBy("value")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return histogram.select("*", sort_prefix(keys)).withColumns(
        {
            "last_place": F.sum("weight").over(
                value_window.rowsBetween(start, Window.currentRow)
            ),
            "value_count": F.sum("weight").over(value_window.rowsBetween(start, end)),
        }
    )


def _contains_position(position_fn: PositionFn) -> Column:
    target = position_fn(F.col("value_count"))
    last_position = F.col("last_place")
    return (target > last_position - F.col("weight")) & (target <= last_position)


def _refine_bins(
    histogram: DataFrame, keys: Sequence[str], positions: Mapping[str, PositionFn]
) -> DataFrame:
    """Split each bin into sub-bins and collapse those that contain no target position."""
    bin_ranges = histogram.groupBy(*keys, "band").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    # Use halved doubles, because decimal or integer differences could overflow.
    value, low, high = (
        F.col(name).cast("double") / 2 for name in ("value", "low", "high")
    )
    sub_bin_id = F.coalesce(
        F.floor(F.try_divide(value - low, high - low) * NUM_BINS), F.col("value")
    )
    binned_df = join_null_safe(histogram, bin_ranges, [*keys, "band"]).withColumn(
        "part", sub_bin_id
    )
    sub_bins = binned_df.groupBy(*keys, "band", "part").agg(
        F.min("value").alias("value"), *sums("weight")
    )
    sub_bins = materialize(
        _with_cumulative_counts(sub_bins, keys)
        .withColumn("wanted", reduce(or_, map(_contains_position, positions.values())))
        .withColumn("new_band", F.col("last_place"))
    )
    target_bins = sub_bins.filter("wanted").select(*keys, "band", "part", "new_band")
    columns = [*keys, "value", "weight", F.col("new_band").alias("band")]
    candidates_df = join_null_safe(
        binned_df, target_bins, [*keys, "band", "part"]
    ).select(*columns)
    return materialize(
        candidates_df.unionByName(sub_bins.filter(~F.col("wanted")).select(*columns))
    )
