"""Predict which currently healthy hosts are about to become degraded.

Fits a logistic regression on features available at the end of a bucket: how close the error rate is
to the threshold, its recent history, and how often the host was degraded before.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.functions import clock
from streamhealth.functions.health import DEGRADED_ERROR_RATE, error_rate, is_degraded
from streamhealth.operators.reports import HOST_KEYS, bucket_start
from streamhealth.operators.series import aggregate_host_buckets
from streamhealth.scratch import materialize

REGULARIZATION = 0.01
TOLERANCE = 1e-4


def predict_degradation(feed: DataFrame, from_date: date) -> DataFrame:
    """Return the ``probability`` that a healthy host degrades in the next bucket, with the label.

    The model is trained on the buckets before ``from_date`` and scores those from that date onward.
    """
    first_bucket = clock.date_to_epoch_day(from_date) * clock.BUCKETS_PER_DAY
    examples = materialize(build_training_examples(feed))
    # The label comes from the next bucket, which must also precede the cutoff to avoid leakage.
    probability = _fit_model(examples.filter(F.col("bucket") + 1 < first_bucket))
    return examples.filter(F.col("bucket") >= first_bucket).select(
        *HOST_KEYS, bucket_start(), "next_degraded", probability.alias("probability")
    )


def build_training_examples(feed: DataFrame) -> DataFrame:
    """Build ``features`` and ``next_degraded`` for each healthy bucket whose next bucket exists."""
    host_window = Window.partitionBy(*HOST_KEYS).orderBy("bucket")
    last_hour_window = host_window.rangeBetween(-clock.BUCKETS_PER_HOUR, -1)
    cumulative_window = host_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scaled_error_rate = F.col("strain")
    degraded = F.col("degraded")
    features = [
        scaled_error_rate,
        scaled_error_rate * scaled_error_rate,
        F.coalesce(F.avg(scaled_error_rate).over(last_hour_window), scaled_error_rate),
        F.coalesce(F.max(degraded).over(last_hour_window), F.lit(0.0)),
        F.sum(degraded).over(cumulative_window)
        / (F.count(degraded).over(cumulative_window) + clock.BUCKETS_PER_DAY),
        # At low request volumes, a few errors are enough to cross the threshold.
        1 / F.sqrt("total_count"),
    ]
    return (
        aggregate_host_buckets(feed)
        .withColumn(
            "strain", F.least(error_rate() / float(DEGRADED_ERROR_RATE), F.lit(1.0))
        )
        .withColumn("degraded", is_degraded().cast("double"))
        .withColumn("features", F.array(*features))
        .withColumn("next_bucket", F.lead("bucket").over(host_window))
        .withColumn("next_degraded", F.lead(is_degraded()).over(host_window))
        .filter(~is_degraded() & (F.col("next_bucket") == F.col("bucket") + 1))
        .select(*HOST_KEYS, "bucket", "features", "next_degraded")
    )


def _fit_model(training: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``features``."""
    label_counts = dict(training.groupBy("next_degraded").count().collect())
    if len(label_counts) < 2:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit((label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2))
    labelled = training.select(
        array_to_vector("features").alias("features"),
        F.col("next_degraded").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=TOLERANCE).fit(labelled)
    weights = enumerate(model.coefficients.toArray().tolist())
    logit = sum(
        (F.col("features")[i] * weight for i, weight in weights), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-logit))
