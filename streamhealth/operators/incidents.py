"""Detect incidents: degradation that spans related hosts and streams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import sums
from streamhealth.functions import clock
from streamhealth.functions.health import is_degraded
from streamhealth.operators.graph import connected_components
from streamhealth.operators.outages import with_run_id
from streamhealth.operators.reports import filter_host_reports, sum_counts
from streamhealth.scratch import materialize


def find_incidents(feed: DataFrame) -> DataFrame:
    """Group degraded cells into incidents, returning one row per connected component.

    A cell is a combination of stream, host and bucket. Two cells are connected if they share a
    host or stream in the same or adjacent buckets. No pairwise self-join is needed: all cells in a
    run of consecutive buckets for one host or one stream are connected, so each cell becomes a
    single edge between its host run and its stream run.
    """
    degraded_cells = materialize(
        sum_counts(filter_host_reports(feed), "host", "title", "bucket")
        .filter(is_degraded())
        .withColumn("cell", F.monotonically_increasing_id())
    )
    cell_edges = materialize(
        degraded_cells.join(
            _label_runs(degraded_cells, "host", "a"), ["host", "bucket"]
        ).join(_label_runs(degraded_cells, "title", "b"), ["title", "bucket"])
    )
    node_groups = connected_components(cell_edges.select("a", "b"))
    return (
        cell_edges.join(node_groups, F.col("a") == F.col("node"), "left")
        .groupBy(F.coalesce("group", "a"))
        .agg(
            F.min(F.struct("bucket", "host", "title")).alias("first"),
            F.max("bucket").alias("last_bucket"),
            F.count("*").alias("cell_count"),
            F.count_distinct("host").alias("host_count"),
            F.count_distinct("title").alias("title_count"),
            *sums("error_count"),
        )
        .select(
            clock.bucket_start(F.col("first.bucket")).alias("started_at"),
            F.col("first.host").alias("first_host"),
            F.col("first.title").alias("first_title"),
            clock.bucket_start(F.col("last_bucket") + 1).alias("ended_at"),
            *("cell_count", "host_count", "title_count", "error_count"),
        )
    )


def _label_runs(cells: DataFrame, key: str, label_column: str) -> DataFrame:
    """Label each bucket of a host or stream with the minimum cell id in its run."""
    buckets = cells.groupBy(key, "bucket").agg(F.min("cell").alias("cell"))
    min_cell_id = F.min("cell").over(Window.partitionBy(key, "run"))
    return with_run_id(buckets, [key]).select(
        key, "bucket", min_cell_id.alias(label_column)
    )
