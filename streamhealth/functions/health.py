"""Rates and thresholds over request counters."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

DEGRADED_ERROR_RATE = Fraction(1, 100)
ERROR_BUDGET_RATE = Fraction(1, 1000)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def availability_ratio(
    errors: Column | str = "error_count", total: Column | str = "total_count"
) -> Column:
    """Return the unclamped fraction of error-free requests; null for a null count or zero total."""
    return F.try_divide(F.try_subtract(total, errors), total)


def availability(
    errors: Column | str = "error_count", total: Column | str = "total_count"
) -> Column:
    """Return :func:`availability_ratio` as a percentage."""
    return availability_ratio(errors, total) * 100


def error_rate(
    errors: Column | str = "error_count", total: Column | str = "total_count"
) -> Column:
    return F.try_divide(errors, total)


def compare_error_rate(
    threshold: Fraction,
    errors: Column | str = "error_count",
    total: Column | str = "total_count",
) -> Column:
    """Compare the error rate to ``threshold``: positive if above, zero if equal, negative if below.

    Unlike floating-point division, integer arithmetic is exact for counts right at the threshold.
    """
    return (
        _to_column(errors) * threshold.denominator
        - _to_column(total) * threshold.numerator
    )


def is_degraded(
    errors: Column | str = "error_count", total: Column | str = "total_count"
) -> Column:
    """Check whether more than 1% of the requests failed."""
    return compare_error_rate(DEGRADED_ERROR_RATE, errors, total) > 0


def error_budget_burn_rate(
    errors: Column | str = "error_count", total: Column | str = "total_count"
) -> Column:
    """Return the error count as a multiple of the error budget for a 99.9% availability target."""
    scaled_budget = _to_column(total) * ERROR_BUDGET_RATE.numerator
    return F.try_divide(
        _to_column(errors) * ERROR_BUDGET_RATE.denominator, scaled_budget
    )
