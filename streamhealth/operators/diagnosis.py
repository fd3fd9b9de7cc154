"""Root cause analysis of errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import sums, union_all
from streamhealth.functions.health import DEGRADED_ERROR_RATE, compare_error_rate
from streamhealth.operators.reports import (
    COUNT_COLUMNS,
    filter_host_reports,
    hour_start,
    sum_counts,
    filter_valid_reports,
    utc_hour,
)
from streamhealth.scratch import materialize

# Candidate dimensions in tie-break order: the earlier, more specific one takes precedence.
ROOT_CAUSE_DIMENSIONS = ("host", "title", "app_version", "c_facility", "c_region")

_HOUR_KEYS = ["component", "hour"]


def find_root_causes(feed: DataFrame, max_picks: int = 5) -> DataFrame:
    """Find the dimension values that account for the excess errors of each component and hour.

    Greedily picks the value whose rows have the most errors beyond 1% of their requests, removes
    those rows, and repeats up to ``max_picks`` times while any value has an excess. All hours are
    processed together, and an hour is dropped once it has no candidates left.
    """
    remaining_counts = materialize(
        sum_counts(
            filter_valid_reports(feed), "component", utc_hour(), *ROOT_CAUSE_DIMENSIONS
        )
    )
    picks = []
    for pick_number in range(1, max_picks + 1):
        top_candidates = materialize(_select_top_candidates(remaining_counts))
        picks.append(top_candidates.withColumn("pick_number", F.lit(pick_number)))
        if pick_number == max_picks or top_candidates.isEmpty():
            break
        row_value = F.array(*ROOT_CAUSE_DIMENSIONS)[F.col("dimension")]
        remaining_counts = (
            remaining_counts.join(top_candidates.drop(*COUNT_COLUMNS), _HOUR_KEYS)
            .filter(~row_value.eqNullSafe(F.col("value")))
            .drop("dimension", "value")
        )
    return union_all(picks).select(
        *("component", hour_start(), "pick_number"),
        F.lit(list(ROOT_CAUSE_DIMENSIONS))[F.col("dimension")].alias("dimension"),
        F.col("value").alias("dimension_value"),
        *COUNT_COLUMNS,
    )


def _select_top_candidates(counts: DataFrame) -> DataFrame:
    dimension_values = F.posexplode(F.array(*ROOT_CAUSE_DIMENSIONS)).alias(
        "dimension", "value"
    )
    candidates = counts.select(*_HOUR_KEYS, dimension_values, *COUNT_COLUMNS).filter(
        F.col("value").isNotNull()
    )
    negated_excess = (-compare_error_rate(DEGRADED_ERROR_RATE)).alias("order")
    sort_key = F.struct(negated_excess, "dimension", "value", *COUNT_COLUMNS)
    return (
        sum_counts(candidates, *_HOUR_KEYS, "dimension", "value")
        .filter(compare_error_rate(DEGRADED_ERROR_RATE) > 0)
        .groupBy(*_HOUR_KEYS)
        .agg(F.min(sort_key).alias("best"))
        .select(*_HOUR_KEYS, "best.*")
        .drop("order")
    )


def fit_fault_factors(feed: DataFrame, sweeps: int = 10) -> DataFrame:
    """Fit ``errors = requests * host factor * stream factor`` to separate host and stream faults.

    Uses iterative proportional fitting: stream factors start at 1, and each sweep updates the host
    factors and then the stream factors. It runs on one aggregated row per host and stream.
    """
    if sweeps < 1:
        raise ValueError(f"at least one sweep is needed, not {sweeps}")
    pairs = materialize(sum_counts(filter_host_reports(feed), "host", "title"))
    with_title_factor = pairs.withColumn("factor", F.lit(1.0))
    for _ in range(sweeps):
        host_factors = _update_factors(with_title_factor, "host")
        title_factors = materialize(
            _update_factors(
                pairs.join(host_factors.select("host", "factor"), "host"), "title"
            )
        )
        with_title_factor = pairs.join(title_factors.select("title", "factor"), "title")
    return union_all(
        factors.select(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("name"),
            *COUNT_COLUMNS,
            "factor",
        )
        for kind, factors in {"host": host_factors, "title": title_factors}.items()
    )


def _update_factors(pairs: DataFrame, key: str) -> DataFrame:
    """Fit each key's factor to its error count, holding the other dimension's ``factor`` fixed."""
    factor = F.try_divide(
        F.sum("error_count"), F.sum(F.col("total_count") * F.col("factor"))
    )
    return pairs.groupBy(key).agg(
        *sums(*COUNT_COLUMNS), F.coalesce(factor, F.lit(0.0)).alias("factor")
    )
