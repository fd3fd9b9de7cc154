"""Detect buckets in which a stream or host deviates from its own baseline.

Baselines are estimated per series with medians, so the anomalies themselves don't shift them.
Scores are robust z-scores. A series with little history is shrunk toward its component's baseline,
and its own baseline gains weight as its history grows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streamhealth.frames import (
    join_null_safe,
    repartition_by_keys,
    sums,
    estimate_partition_count,
)
from streamhealth.functions import clock
from streamhealth.functions.health import error_rate
from streamhealth.operators.reports import (
    COUNT_COLUMNS,
    bucket_start,
    filter_valid_reports,
)
from streamhealth.scratch import materialize, materialize_with_count

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Lower bounds on the standard deviation: about 10% for traffic, and Poisson noise for errors.
MIN_TRAFFIC_SPREAD = 0.1
MIN_ERROR_SPREAD = 1.0
# Buckets needed before a series, or one hour of its day, is scored on its own history alone.
FULL_CONFIDENCE_SERIES_BUCKETS = 24
FULL_CONFIDENCE_HOUR_BUCKETS = 9

_POOL_KEYS = ("kind", "component")
_SERIES_KEYS = (*_POOL_KEYS, "name")
# Number of sorts in which a scoring task buffers each row at once; used to size partitions.
_SORTS = 3


def score_buckets(feed: DataFrame) -> DataFrame:
    """Compute a ``traffic_score`` and an ``error_score`` for every bucket of every stream and host.

    Traffic is the geometric mean of requests per report, which is robust to duplicate rows and
    single outliers, and is compared with the same hour on other days. Errors are compared with the
    count expected at the series' baseline rate, on a square-root scale that stabilizes Poisson
    variance. Windows hold at most 96 rows per day, and the partition count scales with the feed.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    hour_window = Window.partitionBy(*_SERIES_KEYS, "hour")
    buckets, row_count = materialize_with_count(
        repartition_by_keys(_aggregate_series_buckets(feed), _SERIES_KEYS, feed.count())
        .withColumn("hour", F.pmod(clock.bucket_to_hour(F.col("bucket")), 24))
        .withColumn(
            "swing", F.col("log_traffic") - F.median("log_traffic").over(series_window)
        )
    )
    pooled_rates = buckets.groupBy(*_POOL_KEYS).agg(
        F.percentile_approx(error_rate(), 0.5).alias("pooled_rate")
    )
    hour_effects = buckets.groupBy(*_POOL_KEYS, "hour").agg(
        F.percentile_approx("swing", 0.5).alias("hour_effect")
    )
    priors = materialize(join_null_safe(hour_effects, pooled_rates, _POOL_KEYS))
    buckets = join_null_safe(buckets, priors, [*_POOL_KEYS, "hour"])

    level = F.median(F.col("log_traffic") - F.col("hour_effect")).over(series_window)
    weight = _history_weight(hour_window, FULL_CONFIDENCE_HOUR_BUCKETS)
    hourly_median = F.median("log_traffic").over(hour_window)
    baseline_traffic = weight * hourly_median + (1 - weight) * (
        level + F.col("hour_effect")
    )
    baseline_rate = _shrink_to_prior(
        F.median(error_rate()).over(series_window), F.col("pooled_rate"), series_window
    )
    expected_errors = F.col("usual_error_rate") * F.col("total_count")
    residuals = {
        "traffic_gap": F.col("log_traffic") - F.col("usual_traffic"),
        "error_gap": _anscombe_transform(F.col("error_count"))
        - _anscombe_transform(expected_errors),
    }
    scores = {
        "traffic_score": _robust_score(
            "traffic_gap", series_window, MIN_TRAFFIC_SPREAD
        ),
        "error_score": _robust_score("error_gap", series_window, MIN_ERROR_SPREAD),
    }
    return (
        buckets.repartition(
            estimate_partition_count(feed.sparkSession, _SORTS * row_count),
            *_SERIES_KEYS,
        )
        .withColumn("usual_traffic", baseline_traffic)
        .withColumn("usual_error_rate", baseline_rate)
        .withColumns(residuals)
        .withColumns(scores)
        .select(
            *(*_SERIES_KEYS, bucket_start(), *COUNT_COLUMNS),
            F.exp("log_traffic").alias("requests_per_report"),
            F.exp("usual_traffic").alias("usual_requests_per_report"),
            *(error_rate().alias("error_rate"), "usual_error_rate", *scores),
        )
    )


def find_anomalies(feed: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return the buckets whose anomaly ``score`` is at least ``threshold``.

    The larger deviation determines the ``finding``: ``error_spike``, ``traffic_drop`` or
    ``traffic_surge``. Error counts below the baseline are not anomalies.
    """
    traffic_score = F.col("traffic_score")
    error_score = F.col("error_score")
    finding = (
        F.when(error_score == F.col("score"), "error_spike")
        .when(traffic_score < 0, "traffic_drop")
        .otherwise("traffic_surge")
    )
    return (
        score_buckets(feed)
        .withColumn("score", F.greatest(F.abs(traffic_score), error_score))
        .filter(F.col("score") >= threshold)
        .withColumn("finding", finding)
    )


def _aggregate_series_buckets(feed: DataFrame) -> DataFrame:
    names_by_kind = F.create_map(F.lit("stream"), "title", F.lit("host"), "host")
    return (
        filter_valid_reports(feed)
        .select(
            "component",
            "bucket",
            *COUNT_COLUMNS,
            F.explode(names_by_kind).alias("kind", "name"),
        )
        .filter(F.col("name").isNotNull())
        .groupBy(*_SERIES_KEYS, "bucket")
        .agg(*sums(*COUNT_COLUMNS), F.avg(F.log("total_count")).alias("log_traffic"))
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which gives Poisson counts a standard deviation of about 1."""
    return 2 * F.sqrt(count + 3 / 8)


def _robust_score(
    residual_column: str, series_window: WindowSpec, min_spread: float
) -> Column:
    sigma = F.greatest(
        MAD_TO_SIGMA * F.median(F.abs(residual_column)).over(series_window),
        F.lit(min_spread),
    )
    return F.col(residual_column) / _shrink_to_prior(
        sigma, F.lit(min_spread), series_window
    )


def _history_weight(window: WindowSpec, full_confidence_buckets: int) -> Column:
    return F.least(F.count("*").over(window) / full_confidence_buckets, F.lit(1.0))


def _shrink_to_prior(
    estimate: Column, prior: Column, series_window: WindowSpec
) -> Column:
    """Blend with a geometric mean, so a new series that always fails isn't treated as normal."""
    weight = _history_weight(series_window, FULL_CONFIDENCE_SERIES_BUCKETS)
    return F.pow(estimate, weight) * F.pow(prior, 1 - weight)
