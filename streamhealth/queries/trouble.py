"""Outage detection and root cause analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from streamhealth.operators import (
    co_failure,
    diagnosis,
    distributions,
    incidents,
    outages,
    series,
)
from streamhealth.queries.common import availability_feed, success_feed


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each stream's consecutive degraded buckets into outages."""
    return outages.find_stream_outages(availability_feed(spark, data_dir))


def failures_during_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures in the success feed during each outage and the following 30 minutes."""
    feed_dfs = availability_feed(spark, data_dir), success_feed(spark, data_dir)
    return outages.count_failures_during_outages(*feed_dfs)


def facility_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets in which most of a facility's hosts failed at the same time."""
    return outages.find_facility_outages(availability_feed(spark, data_dir))


def host_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes in each host's reporting."""
    return outages.find_reporting_gaps(availability_feed(spark, data_dir))


def burn_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets in which a facility's error budget burn rate triggers an alert."""
    return series.find_burn_rate_alerts(availability_feed(spark, data_dir))


def host_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's daily error rate with its peers to detect outliers."""
    return distributions.find_host_outliers(availability_feed(spark, data_dir))


def co_failing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of hosts in a facility that repeatedly fail at the same time."""
    return co_failure.find_co_failing_hosts(availability_feed(spark, data_dir))


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group degraded buckets connected by shared hosts and streams into incidents."""
    return incidents.find_incidents(availability_feed(spark, data_dir))


def root_cause_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five locations, versions or streams that explain each degraded hour."""
    return diagnosis.find_root_causes(availability_feed(spark, data_dir))


def host_stream_fault_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fault factor for each host and each stream."""
    return diagnosis.fit_fault_factors(availability_feed(spark, data_dir))
