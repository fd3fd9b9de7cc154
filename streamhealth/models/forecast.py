"""Forecast the next day's median requests per report for each stream and hour.

The model is additive in log space: a level per component and stream, plus a daily seasonality
shared by a stream's components. The seasonality is a sinusoid, which can be fitted from a few
sparse hours, plus an hour-of-day correction that gains weight with more observations. All streams
are fitted at once from grouped sums.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.functions import clock
from streamhealth.operators.quantiles import compute_medians
from streamhealth.operators.reports import hour_start, filter_valid_reports, utc_hour

# Hourly log deviations from the series median are clipped to this magnitude.
OUTLIER_LIMIT = 2.0
# Prior strength: observed hours at which the sinusoid and an hourly correction get half weight.
SEASONAL_PRIOR_HOURS = 1.0
CORRECTION_PRIOR_HOURS = 20.0

_SERIES_KEYS = ("component", "title")


def forecast_traffic(feed: DataFrame, day: date) -> DataFrame:
    """Return ``predicted`` and ``actual`` median requests for each hour of ``day`` that has data.

    The model is trained on earlier rows only. ``baseline`` is the median of the earlier hours, and
    streams with no history are excluded. A window holds one row per component and hour of a
    stream's history.
    """
    first_hour = clock.date_to_epoch_day(day) * 24
    reports = filter_valid_reports(feed).select(
        *_SERIES_KEYS, utc_hour(), "total_count"
    )
    hourly_medians = compute_medians(
        reports.filter(F.col("hour") < first_hour + 24),
        [*_SERIES_KEYS, "hour"],
        "total_count",
        "actual",
    )
    is_training = F.col("hour") < first_hour
    series_window = Window.partitionBy(*_SERIES_KEYS)
    stream_window = Window.partitionBy("title")
    hour_window = Window.partitionBy("title", F.pmod("hour", 24))

    def training_only(value: Column) -> Column:
        return F.when(is_training, value)

    def demean(name: str) -> Column:
        return F.col(name) - F.avg(training_only(F.col(name))).over(series_window)

    angle = F.pmod("hour", 24) * (2 * math.pi / 24)
    deviation = F.log(F.col("actual") / F.col("baseline"))
    clipped = F.greatest(
        F.least(deviation, F.lit(OUTLIER_LIMIT)), F.lit(-OUTLIER_LIMIT)
    )
    sin = F.col("sin")
    cos = F.col("cos")
    y = F.col("y")
    moments = {
        "ss": sin * sin,
        "cc": cos * cos,
        "sc": sin * cos,
        "sy": sin * y,
        "cy": cos * y,
    }
    residual = training_only(y - F.col("wave"))
    correction = F.coalesce(F.sum(residual).over(hour_window), F.lit(0.0)) / (
        F.count(residual).over(hour_window) + CORRECTION_PRIOR_HOURS
    )
    return (
        hourly_medians.repartition("title")
        .withColumn(
            "baseline", F.median(training_only(F.col("actual"))).over(series_window)
        )
        .filter(F.col("baseline").isNotNull())
        .withColumns(
            {"sin": F.sin(angle), "cos": F.cos(angle), "y": training_only(clipped)}
        )
        .withColumn("level", F.avg("y").over(series_window))
        .withColumns({name: demean(name) for name in ("sin", "cos", "y")})
        .withColumns(
            {
                name: F.sum(training_only(term)).over(stream_window)
                for name, term in moments.items()
            }
        )
        .withColumn("wave", _fit_ridge_seasonality())
        .withColumn("log_factor", F.col("level") + F.col("wave") + correction)
        .withColumn("predicted", F.col("baseline") * F.exp("log_factor"))
        .filter(~is_training)
        .select(*_SERIES_KEYS, hour_start(), "actual", "baseline", "predicted")
    )


def _fit_ridge_seasonality() -> Column:
    """Return each row's seasonal term by solving the two normal equations of a ridge regression."""
    penalty = SEASONAL_PRIOR_HOURS / 2
    ss = F.col("ss") + penalty
    cc = F.col("cc") + penalty
    sc = F.col("sc")
    sy, cy = F.col("sy"), F.col("cy")
    numerator = (cc * sy - sc * cy) * F.col("sin") + (ss * cy - sc * sy) * F.col("cos")
    return numerator / (ss * cc - sc * sc)
