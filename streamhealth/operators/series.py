"""Time series per host or facility.

Reports are pre-aggregated per bucket before any window function runs. A window partition therefore
holds at most 96 rows per day of history, regardless of key skew.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streamhealth.frames import alias_columns
from streamhealth.functions import clock
from streamhealth.functions.clock import BUCKETS_PER_DAY, BUCKETS_PER_HOUR
from streamhealth.functions.health import (
    ERROR_BUDGET_RATE,
    availability,
    error_budget_burn_rate,
    error_rate,
    compare_error_rate,
)
from streamhealth.operators.reports import (
    COUNT_COLUMNS,
    HOST_KEYS,
    bucket_start,
    filter_host_reports,
    sum_counts,
    filter_valid_reports,
)

# Thresholds for paging and for opening a ticket, as multiples of the budgeted error rate.
PAGE_BURN_RATE = 14
TICKET_BURN_RATE = 6

_SCAN_FAN_IN = 16


def aggregate_host_buckets(feed: DataFrame) -> DataFrame:
    """Sum the error and request counts per component, host and bucket."""
    return sum_counts(filter_host_reports(feed), *HOST_KEYS, "bucket")


def with_trailing_sums(
    bucket_counts: DataFrame, keys: Sequence[str], window_sizes: Mapping[str, int]
) -> DataFrame:
    """Add ``errors_<name>`` and ``total_<name>`` for each trailing time window, sized in buckets.

    Each is computed as the difference of two running sums, because a sliding frame would
    re-aggregate the whole window for every row.
    """
    time_window = Window.partitionBy(*keys).orderBy("bucket")

    def running_sum(column: str, lag_buckets: int) -> Column:
        frame = time_window.rangeBetween(Window.unboundedPreceding, -lag_buckets)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    trailing_sums = {
        f"{prefix}_{name}": running_sum(column, 0) - running_sum(column, size)
        for name, size in window_sizes.items()
        for prefix, column in zip(("errors", "total"), COUNT_COLUMNS, strict=True)
    }
    return bucket_counts.withColumns(trailing_sums)


def compute_rolling_availability(feed: DataFrame) -> DataFrame:
    """Compute each host's availability over the 1-hour and 24-hour windows ending at each bucket."""
    window_sizes = {"1h": BUCKETS_PER_HOUR, "24h": BUCKETS_PER_DAY}
    return with_trailing_sums(
        aggregate_host_buckets(feed), HOST_KEYS, window_sizes
    ).select(
        *HOST_KEYS,
        bucket_start(),
        "total_1h",
        availability("errors_1h", "total_1h").alias("availability_1h"),
        "total_24h",
        availability("errors_24h", "total_24h").alias("availability_24h"),
    )


def find_burn_rate_alerts(feed: DataFrame) -> DataFrame:
    """Return the buckets in which a facility's error budget burn rate exceeds an alert threshold.

    Each severity requires both a long window, to show that the burn is significant, and a short
    window, to show that it is ongoing.
    """
    keys = ["component", "c_facility"]
    window_sizes = {"15m": 1, "1h": BUCKETS_PER_HOUR, "6h": 6 * BUCKETS_PER_HOUR}

    def exceeds_burn_rate(window: str, threshold: int) -> Column:
        return (
            compare_error_rate(
                ERROR_BUDGET_RATE * threshold, f"errors_{window}", f"total_{window}"
            )
            > 0
        )

    severity = F.when(
        exceeds_burn_rate("15m", PAGE_BURN_RATE)
        & exceeds_burn_rate("1h", PAGE_BURN_RATE),
        "page",
    ).when(
        exceeds_burn_rate("1h", TICKET_BURN_RATE)
        & exceeds_burn_rate("6h", TICKET_BURN_RATE),
        "ticket",
    )
    burn_rates = {
        f"burn_{window}": error_budget_burn_rate(f"errors_{window}", f"total_{window}")
        for window in window_sizes
    }
    bucket_counts = sum_counts(filter_valid_reports(feed), *keys, "bucket")
    return (
        with_trailing_sums(bucket_counts, keys, window_sizes)
        .select(
            *keys,
            bucket_start(),
            *alias_columns(burn_rates),
            severity.alias("severity"),
        )
        .filter(F.col("severity").isNotNull())
    )


def fill_missing_buckets(feed: DataFrame) -> DataFrame:
    """Return all 96 buckets of every day on which a host reported.

    A bucket without reports has null availability, since missing data doesn't imply a healthy
    host. ``last_availability`` forward-fills the latest known value within the day.
    """
    day_keys = [*HOST_KEYS, "day"]
    counts_by_bucket = F.map_from_entries(
        F.collect_list(F.struct("bucket", F.struct(*COUNT_COLUMNS)))
    )
    first_bucket = F.col("day") * BUCKETS_PER_DAY
    counts = F.try_element_at("reported", "bucket")
    fill_window = (
        Window.partitionBy(*day_keys)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        aggregate_host_buckets(feed)
        .withColumn("day", clock.bucket_to_day(F.col("bucket")))
        .groupBy(*day_keys)
        .agg(counts_by_bucket.alias("reported"))
        .withColumn(
            "bucket",
            F.explode(F.sequence(first_bucket, first_bucket + BUCKETS_PER_DAY - 1)),
        )
        .withColumns(
            {
                count_col: F.coalesce(counts[count_col], F.lit(0))
                for count_col in COUNT_COLUMNS
            }
        )
        .withColumn("availability", availability())
        .withColumn(
            "last_availability",
            F.last("availability", ignorenulls=True).over(fill_window),
        )
        .select(
            *HOST_KEYS,
            bucket_start(),
            *COUNT_COLUMNS,
            "availability",
            "last_availability",
        )
    )


def smooth_error_rates(feed: DataFrame, weight: float = 0.2) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of each host's error rate.

    ``weight`` is the smoothing factor applied to the latest bucket.

    The recurrence is evaluated in two levels, over the full history and without truncation. Each
    day is an affine transform of its initial value: ``value * decay + gain``. Composing these
    transforms gives each day's initial value, and a fold over the day's buckets then gives the
    per-bucket values. The cost per day doesn't grow with the length of the history.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"the weight must be above 0 and at most 1, not {weight}")
    decay = 1 - weight

    def update_ewma(ewma: Column, point: Column) -> Column:
        return weight * point["error_rate"] + decay * ewma

    history_window = Window.partitionBy(*HOST_KEYS).orderBy("day")
    day_effect = F.struct(
        F.pow(decay, F.size("points")).alias("decay"),
        F.aggregate("points", F.lit(0.0), update_ewma).alias("gain"),
    )
    # Seed with the first rate so that the first smoothed value equals it.
    first_rate = F.first(F.col("points")[0]["error_rate"]).over(history_window)
    prev_effect = F.lag("effect").over(history_window)
    initial_ewma = F.coalesce(
        first_rate * prev_effect["decay"] + prev_effect["gain"], first_rate
    )
    smoothed_rates = F.aggregate(
        "points",
        F.array("day_start"),
        lambda acc, point: F.concat(
            acc, F.array(update_ewma(F.element_at(acc, -1), point))
        ),
    )
    daily_df = (
        aggregate_host_buckets(feed)
        .withColumn("error_rate", error_rate())
        .repartition(*HOST_KEYS)
        .groupBy(*HOST_KEYS, clock.bucket_to_day(F.col("bucket")).alias("day"))
        .agg(
            F.array_sort(F.collect_list(F.struct("bucket", "error_rate"))).alias(
                "points"
            )
        )
        .withColumn("effect", day_effect)
    )
    return (
        _prefix_scan_effects(daily_df, history_window, decay)
        .withColumn("day_start", initial_ewma)
        .withColumn("smoothed_rate", F.slice(smoothed_rates, 2, BUCKETS_PER_DAY))
        .select(*HOST_KEYS, F.inline(F.arrays_zip("points", "smoothed_rate")))
        .select(*HOST_KEYS, "points.*", "smoothed_rate")
        .select(*HOST_KEYS, bucket_start(), "error_rate", "smoothed_rate")
    )


def _prefix_scan_effects(
    daily_df: DataFrame, history_window: WindowSpec, max_decay: float
) -> DataFrame:
    """Compose each day's ``effect`` with those of all earlier days, using a lag-based prefix scan.

    Each pass multiplies the number of days an effect spans by ``_SCAN_FAN_IN``. The scan stops when
    the span covers every possible date, or when the decay underflows to zero as a double, after
    which further passes would not change the result.
    """

    def compose_effects(later: Column, earlier: Column) -> Column:
        return F.struct(
            (earlier["decay"] * later["decay"]).alias("decay"),
            (earlier["gain"] * later["decay"] + later["gain"]).alias("gain"),
        )

    span = 1
    while span < date.max.toordinal() and max_decay**span > 0:
        lagged_effects = (
            F.lag("effect", span * i).over(history_window)
            for i in range(1, _SCAN_FAN_IN)
        )
        composed_effect = F.aggregate(
            F.array_compact(F.array(*lagged_effects)), "effect", compose_effects
        )
        daily_df, span = (
            daily_df.withColumn("effect", composed_effect),
            span * _SCAN_FAN_IN,
        )
    return daily_df
