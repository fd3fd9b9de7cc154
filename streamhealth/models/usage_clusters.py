"""Cluster streams by daily usage profile, to plan capacity and maintenance windows."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import run_concurrently
from streamhealth.functions.clock import BUCKETS_PER_DAY, floor_div
from streamhealth.operators.quantiles import compute_medians
from streamhealth.operators.reports import filter_valid_reports
from streamhealth.scratch import cached, materialize

QUARTERS = 4
KMEANS_RESTARTS = 4
PROFILES_PER_TASK = 500_000


def build_usage_profiles(feed: DataFrame) -> DataFrame:
    """Compute each stream's median requests per quarter of the UTC day, normalized to sum to 1.

    Streams with no data for a quarter are excluded.
    """
    quarter = floor_div(F.pmod("bucket", BUCKETS_PER_DAY), BUCKETS_PER_DAY // QUARTERS)
    reports = filter_valid_reports(feed).withColumn("quarter", quarter)
    requests_by_quarter = F.array_sort(F.collect_list(F.struct("quarter", "requests")))[
        "requests"
    ]
    total_requests = F.aggregate("requests", F.lit(0.0), lambda acc, x: acc + x)
    return (
        compute_medians(reports, ["title", "quarter"], "total_count", "requests")
        .groupBy("title")
        .agg(requests_by_quarter.alias("requests"))
        .filter(F.size("requests") == QUARTERS)
        .select(
            "title",
            F.transform("requests", lambda x: x / total_requests).alias("profile"),
        )
    )


def cluster_streams(feed: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each stream's ``profile`` and ``cluster_id`` from the best of several k-means runs."""
    profiles = materialize(build_usage_profiles(feed))
    return profiles.withColumn(
        "cluster_id", _nearest_centroid(_fit_centroids(profiles, clusters))
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    distinct_sample = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_sample) <= num_clusters:
        return sorted(row.profile for row in distinct_sample) or [[0.0] * QUARTERS]
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    points = (
        profiles.repartition(profiles.count() // PROFILES_PER_TASK + 1, "title")
        .sortWithinPartitions("title")
        .select(array_to_vector("profile").alias("features"))
    )
    with cached(points):
        fit_jobs = [
            partial(KMeans(k=num_clusters, seed=seed).fit, points)
            for seed in range(KMEANS_RESTARTS)
        ]
        models = run_concurrently(profiles.sparkSession, fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((F.col("profile")[i] - value) ** 2 for i, value in enumerate(centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
