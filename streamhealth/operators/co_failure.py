"""Find hosts that repeatedly fail at the same time, which suggests a shared cause.

This is a set-overlap join over each host's degraded buckets, solved with prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006) instead of pairing all hosts of every bucket:

* Hosts with identical degraded buckets are deduplicated into one *pattern* and compared once.
* Each pattern's buckets are sorted by ascending frequency. Two patterns that share ``k`` buckets
  must share one before the last ``k - 1`` of either list, so only those prefixes generate
  candidates. One or two facility-wide outages therefore produce no candidate pairs.
* Patterns that share a prefix bucket are split into tiles, which spreads a skewed bucket across
  tasks. The exact overlap is then computed for every candidate.
* A pattern's hosts are also tiled, so no single task enumerates all pairs of a large pattern.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.functions.health import is_degraded
from streamhealth.operators.outages import filter_facility_reports
from streamhealth.operators.reports import sum_counts
from streamhealth.scratch import materialize

TILE_SIZE = 500


def find_co_failing_hosts(
    feed: DataFrame, min_shared: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return host pairs in a facility that were both degraded in at least ``min_shared`` buckets.

    ``overlap`` is the Jaccard similarity of the two hosts' degraded buckets.
    """
    hosts = materialize(_collect_degraded_buckets(feed, min_shared))
    patterns = hosts.filter(F.col("host") == F.col("pattern")).drop("host")
    intersection_size = F.size(F.array_intersect("buckets_a", "buckets_b")).cast("long")
    overlaps = (
        _find_candidate_pairs(patterns, min_shared, tile_size)
        .join(_add_side_suffix(patterns, "a"), ["c_facility", "pattern_a"])
        .join(_add_side_suffix(patterns, "b"), ["c_facility", "pattern_b"])
        .select(
            "c_facility",
            "pattern_a",
            "pattern_b",
            intersection_size.alias("shared_buckets"),
        )
        .filter(F.col("shared_buckets") >= min_shared)
    )
    tiles = _build_host_tiles(hosts, tile_size)
    # Without an explicit partition count, AQE would coalesce these few rows into one partition.
    num_partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_buckets = F.col("shared_buckets")
    return (
        overlaps.join(_add_side_suffix(tiles, "a"), ["c_facility", "pattern_a"])
        .join(_add_side_suffix(tiles, "b"), ["c_facility", "pattern_b"])
        .repartition(
            num_partitions, "c_facility", "pattern_a", "tile_a", "pattern_b", "tile_b"
        )
        .withColumn("host_a", F.explode("hosts_a"))
        .withColumn("host_b", F.explode("hosts_b"))
        .filter(F.col("host_a") < F.col("host_b"))
        .select(
            *(
                "c_facility",
                "host_a",
                "host_b",
                "shared_buckets",
                "buckets_a",
                "buckets_b",
            ),
            (
                shared_buckets
                / (F.col("buckets_a") + F.col("buckets_b") - shared_buckets)
            ).alias("overlap"),
        )
    )


def _build_host_tiles(hosts: DataFrame, tile_size: int) -> DataFrame:
    """Split each pattern's ``hosts`` into tiles of about ``tile_size``, with its bucket count."""
    pattern_keys = ["c_facility", "pattern"]
    tile_counts = hosts.groupBy(*pattern_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    return (
        hosts.join(tile_counts, pattern_keys)
        .groupBy(
            *pattern_keys,
            F.pmod(F.xxhash64("host"), "tiles").alias("tile"),
            F.size("buckets").cast("long").alias("buckets"),
        )
        .agg(F.collect_list("host").alias("hosts"))
    )


def _collect_degraded_buckets(feed: DataFrame, min_shared: int) -> DataFrame:
    """Collect each host's degraded ``buckets``, sorted by ascending frequency.

    ``pattern`` is the smallest host name in the facility with the same list. A list has at most 96
    entries per day of history.
    """
    bucket_keys = ["c_facility", "bucket"]
    degraded = materialize(
        sum_counts(filter_facility_reports(feed), *bucket_keys, "host")
        .filter(is_degraded())
        .select(*bucket_keys, "host")
    )
    bucket_frequencies = degraded.groupBy(*bucket_keys).agg(F.count("*").alias("crowd"))
    sorted_by_frequency = F.array_sort(F.collect_list(F.struct("crowd", "bucket")))
    host_buckets = (
        degraded.join(bucket_frequencies, bucket_keys)
        .groupBy("c_facility", "host")
        .agg(sorted_by_frequency["bucket"].alias("buckets"))
        .filter(F.size("buckets") >= min_shared)
    )
    patterns = host_buckets.groupBy("c_facility", "buckets").agg(
        F.min("host").alias("pattern")
    )
    return host_buckets.join(patterns, ["c_facility", "buckets"])


def _find_candidate_pairs(
    patterns: DataFrame, min_shared: int, tile_size: int
) -> DataFrame:
    """Return the ordered pattern pairs, including self-pairs, whose prefixes share a bucket."""
    bucket_keys = ["c_facility", "bucket"]
    prefix = F.slice("buckets", 1, F.size("buckets") - (min_shared - 1))
    prefix_entries = patterns.select(
        "c_facility", "pattern", F.explode(prefix).alias("bucket")
    )
    tile_counts = prefix_entries.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    prefix_entries = prefix_entries.join(tile_counts, bucket_keys)
    assigned_tile = F.pmod(F.xxhash64("pattern"), "tiles")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))

    def replicate_across_tiles(side: str, other_side: str) -> DataFrame:
        return prefix_entries.select(
            *bucket_keys,
            F.col("pattern").alias(f"pattern_{side}"),
            assigned_tile.alias(f"tile_{side}"),
            all_tiles.alias(f"tile_{other_side}"),
        )

    candidates = replicate_across_tiles("a", "b").join(
        replicate_across_tiles("b", "a"), [*bucket_keys, "tile_a", "tile_b"]
    )
    return candidates.select("c_facility", "pattern_a", "pattern_b").distinct()


def _add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    columns_to_rename = [column for column in df.columns if column != "c_facility"]
    return df.withColumnsRenamed(
        {column: f"{column}_{side}" for column in columns_to_rename}
    )
