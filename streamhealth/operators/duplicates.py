"""Row deduplication and detection of duplicate deliveries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import (
    join_null_safe,
    sort_prefix,
    repartition_by_keys,
    union_all,
)
from streamhealth.scratch import materialize

MEASUREMENT_KEYS = (
    *("component", "time_text", "title"),
    *("c_facility", "c_region", "host", "app_version"),
)


def deduplicate_measurements(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one availability row per measurement, taken from the latest delivery to arrive.

    Deliveries missing from ``deliveries`` are treated as the earliest. Ties are broken by the
    greatest delivery id, then total count, then error count. This uses an aggregate rather than a
    window, so no task has to buffer all of a measurement's duplicates.
    """
    latest_record = F.max(
        F.struct("arrived_at", "delivery_id", "total_count", "error_count")
    )
    feed_with_arrival = feed.join(
        deliveries.select("delivery_id", "arrived_at"), "delivery_id", "left"
    )
    return (
        repartition_by_keys(feed_with_arrival, MEASUREMENT_KEYS, feed.count())
        .groupBy(sort_prefix(MEASUREMENT_KEYS), *MEASUREMENT_KEYS)
        .agg(latest_record.alias("newest"), F.count("*").alias("copies"))
        .select(
            *MEASUREMENT_KEYS,
            *(
                "newest.delivery_id",
                "newest.error_count",
                "newest.total_count",
                "copies",
            ),
        )
    )


def find_duplicate_deliveries(
    feed: DataFrame, row_hash: Callable[..., Column] = F.xxhash64
) -> DataFrame:
    """Find deliveries with exactly the same rows as one with a smaller id, their ``original_id``.

    An order-independent fingerprint identifies candidates without shuffling the feed rows. Only
    the candidates are then compared with their originals row by row, so hash collisions can't
    affect the result. Mismatched candidates are compared with each other in the next iteration.
    """
    content_columns = [column for column in feed.columns if column != "delivery_id"]
    fingerprint_columns = ["row_count", "hash_sum"]
    unresolved = materialize(
        feed.groupBy("delivery_id").agg(
            F.count("*").alias("row_count"),
            F.sum(row_hash(*content_columns).cast("decimal(20,0)")).alias("hash_sum"),
        )
    )
    duplicate_dfs = []
    while True:
        originals = unresolved.groupBy(*fingerprint_columns).agg(
            F.min("delivery_id").alias("original_id")
        )
        candidates = materialize(
            unresolved.join(originals, fingerprint_columns).filter(
                "delivery_id <> original_id"
            )
        )
        mismatched = materialize(
            _find_mismatched_candidates(feed, candidates, content_columns)
        )
        duplicate_dfs.append(candidates.join(mismatched, "delivery_id", "left_anti"))
        if mismatched.isEmpty():
            return union_all(duplicate_dfs).select(
                "delivery_id", "original_id", "row_count"
            )
        unresolved = candidates.join(mismatched, "delivery_id", "left_semi").drop(
            "original_id"
        )


def _find_mismatched_candidates(
    feed: DataFrame, candidates: DataFrame, content_columns: Sequence[str]
) -> DataFrame:
    """Return the ids of candidates whose rows differ from their original's, counting duplicates.

    Both deliveries have the same row count, so an anti join in one direction is sufficient.
    """
    candidate_rows = (
        feed.join(candidates.select("delivery_id", "original_id"), "delivery_id")
        .groupBy("delivery_id", "original_id", *content_columns)
        .count()
    )
    original_rows = (
        feed.withColumnRenamed("delivery_id", "original_id")
        .join(candidates.select("original_id"), "original_id", "left_semi")
        .groupBy("original_id", *content_columns)
        .count()
    )
    unmatched = join_null_safe(
        candidate_rows, original_rows, original_rows.columns, "left_anti"
    )
    return unmatched.select("delivery_id").distinct()
