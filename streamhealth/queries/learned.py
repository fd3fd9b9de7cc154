"""Queries that fit models to a data directory's availability feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streamhealth.models import anomalies, degradation, forecast, usage_clusters
from streamhealth.queries.common import LAST_EXPORT_DATE, availability_feed


def traffic_forecast(
    spark: SparkSession, data_dir: str, day: date = LAST_EXPORT_DATE
) -> DataFrame:
    """Forecast each stream's requests per report for each hour of ``day``, alongside actuals."""
    return forecast.forecast_traffic(availability_feed(spark, data_dir), day)


def degradation_prediction(
    spark: SparkSession, data_dir: str, from_date: date = date(2020, 3, 7)
) -> DataFrame:
    """Predict each healthy host's probability of degradation 15 minutes later, alongside actuals."""
    return degradation.predict_degradation(
        availability_feed(spark, data_dir), from_date
    )


def stream_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streams into four clusters by their daily request pattern."""
    return usage_clusters.cluster_streams(availability_feed(spark, data_dir))


def availability_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets where a stream's or host's traffic or errors deviate from its own baseline."""
    return anomalies.find_anomalies(availability_feed(spark, data_dir))
