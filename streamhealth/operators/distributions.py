"""Availability distributions across cells, reports and hosts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import alias_columns, sums
from streamhealth.functions.health import availability, error_rate
from streamhealth.operators.quantiles import (
    compute_histogram_statistics,
    compute_medians,
    nearest_rank,
)
from streamhealth.operators.reports import (
    filter_host_reports,
    sum_counts,
    filter_valid_reports,
    utc_date,
)
from streamhealth.scratch import materialize

_DAY_KEYS = ("component", "utc_date")


def compute_daily_percentiles(
    feed: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50)
) -> DataFrame:
    """Compute exact availability percentiles per component and day.

    Percentiles expose the low tail that an overall ratio hides. Each *cell*, a combination of
    stream, host and bucket, has equal weight regardless of its traffic.
    """
    cells = sum_counts(
        filter_valid_reports(feed), "component", "title", "host", "bucket"
    )
    histogram = materialize(
        cells.groupBy("component", utc_date(), availability().alias("value")).agg(
            F.count("*").alias("weight"),
            F.count_if(F.col("error_count") == 0).alias("perfect_cells"),
        )
    )
    ranks = {
        "worst": nearest_rank(0),
        **{f"p{p:02}": nearest_rank(p) for p in percentiles},
    }
    error_free_counts = histogram.groupBy(*_DAY_KEYS).agg(*sums("perfect_cells"))
    daily_stats = compute_histogram_statistics(histogram, _DAY_KEYS, ranks)
    return daily_stats.withColumnRenamed("value_count", "cell_count").join(
        error_free_counts, list(_DAY_KEYS)
    )


def estimate_regional_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (1, 5, 50), accuracy: int = 5000
) -> DataFrame:
    """Compute approximate percentiles of per-report availability by component and region.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``. The
    quantile sketches are small and mergeable, so this needs one pass and a minimal shuffle.
    """
    estimates = F.percentile_approx(
        availability(), [p / 100 for p in percentiles], accuracy
    )
    percentile_columns = {
        f"p{p:02}": F.col("estimates")[index] for index, p in enumerate(percentiles)
    }
    return (
        filter_valid_reports(feed)
        .groupBy("component", "c_region")
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            "component", "c_region", "row_count", *alias_columns(percentile_columns)
        )
    )


def find_host_outliers(
    feed: DataFrame, min_requests: int = 1000, mad_multiplier: float = 3
) -> DataFrame:
    """Flag hosts whose daily error rate is unusually high for their component.

    The threshold uses the median and the median absolute deviation (MAD), which are robust to
    outliers. Hosts with fewer than ``min_requests`` requests that day are excluded.
    """
    keys = list(_DAY_KEYS)
    host_rates = materialize(
        sum_counts(filter_host_reports(feed), "component", utc_date(), "host")
        .filter(F.col("total_count") >= min_requests)
        .select(*keys, "host", error_rate().alias("error_rate"))
    )
    rate = F.col("error_rate")
    median = F.col("peer_median")
    peer_medians = compute_medians(host_rates, keys, rate, "peer_median")
    rates_with_median = host_rates.join(
        peer_medians.withColumnRenamed("value_count", "peer_count"), keys
    )
    peer_mads = compute_medians(
        rates_with_median, keys, F.abs(rate - median), "peer_spread"
    ).drop("value_count")
    return rates_with_median.join(peer_mads, keys).withColumn(
        "is_outlier", rate > median + mad_multiplier * F.col("peer_spread")
    )
