"""Streaming deduplication of rows from overlapping or redelivered exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamhealth.frames import estimate_partition_count
from streamhealth.operators.duplicates import MEASUREMENT_KEYS
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse
from streamhealth.streaming import runner

DISTINCT_ROWS = TableSpec("distinct_rows", sliced_by="hour_slice", regroup=False)


def start_dedupe(
    feed: DataFrame, warehouse: Warehouse, poll_every: str | None = None
) -> StreamingQuery:
    """Append previously unseen rows, deduplicating on all columns except ``delivery_id``.

    The output table doubles as the deduplication state, so duplicates are detected however late
    they arrive. Duplicates share the same ``time_text``, so each batch is compared only with the
    stored rows in its own hour partitions.
    """
    return runner.start(
        feed.drop("delivery_id"), warehouse, _append_new_rows, poll_every
    )


def distinct_rows(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(DISTINCT_ROWS).drop(DISTINCT_ROWS.sliced_by)


def _append_new_rows(load: Load, batch_df: DataFrame) -> None:
    # Partition by the raw date and hour digits. Any other time format goes to partition 0.
    hour_prefix = F.regexp_extract(
        "time_text", "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}", 0
    )
    hour_key = F.regexp_replace(hour_prefix, "[^0-9]", "").try_cast("long")
    incoming_df = batch_df.withColumn("hour_slice", F.coalesce(hour_key, F.lit(0)))
    counts_by_hour = dict(incoming_df.groupBy("hour_slice").count().collect())
    combined_df = incoming_df.withColumn("is_stored", F.lit(False))
    row_count = sum(counts_by_hour.values())
    if load.warehouse.exists(DISTINCT_ROWS):
        existing_df = load.published(DISTINCT_ROWS).filter(
            F.col("hour_slice").isin(list(counts_by_hour))
        )
        combined_df = combined_df.unionByName(
            existing_df.withColumn("is_stored", F.lit(True))
        )
        row_count += existing_df.count()
    # A single range shuffle co-locates duplicates and limits the hour partitions each task writes.
    range_keys = [
        "hour_slice",
        *(key for key in MEASUREMENT_KEYS if key in incoming_df.columns),
    ]
    deduplicated_df = (
        combined_df.repartitionByRange(
            estimate_partition_count(batch_df.sparkSession, row_count), *range_keys
        )
        .groupBy(*incoming_df.columns)
        .agg(F.max("is_stored").alias("is_stored"))
    )
    load.append(
        DISTINCT_ROWS, deduplicated_df.filter(~F.col("is_stored")).drop("is_stored")
    )
