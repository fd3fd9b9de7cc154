"""Join streamed rows to their deliveries, regardless of which is recorded first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.functions import clock
from streamhealth.sinks.warehouse import Load, TableSpec

PENDING_ROWS = TableSpec("waiting_rows")


def join_delivery_arrivals(
    load: Load, batch_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Return the feed rows that have a matching delivery, with its arrival time as ``arrived_us``.

    Unmatched rows are buffered in ``PENDING_ROWS`` and retried with every later batch.
    """
    rows_df = batch_df
    if load.warehouse.exists(PENDING_ROWS):
        rows_df = batch_df.unionByName(load.published(PENDING_ROWS))
    arrived_us = clock.timestamp_to_epoch_us(F.col("arrived_at")).alias("arrived_us")
    arrivals_df = deliveries_df.select("delivery_id", arrived_us)
    load.replace(PENDING_ROWS, rows_df.join(arrivals_df, "delivery_id", "left_anti"))
    return rows_df.join(arrivals_df, "delivery_id")
