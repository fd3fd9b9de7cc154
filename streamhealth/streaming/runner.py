"""Exactly-once micro-batch writes to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streamhealth.sinks.warehouse import STREAM_BATCH, Load, Warehouse


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Load, DataFrame], object],
    poll_every: str | None = None,
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a streaming query with one load per micro-batch. A warehouse supports only one stream.

    On restart, Spark can replay its last batch with the same files and batch ID. The ID is
    committed atomically with the batch's writes, so an already committed batch is skipped. The
    checkpoint is stored inside the warehouse to keep the two in sync. ``after_batch`` is called
    after each batch.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_if_new(load: Load) -> None:
            last_batch_id = load.marks.get(STREAM_BATCH, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"batch {batch_id} comes after {last_batch_id}: the checkpoint was lost"
                )
            if batch_id > last_batch_id:
                load.marks[STREAM_BATCH] = batch_id
                process_batch(load, batch_df)

        warehouse.apply(write_if_new)
        after_batch()

    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.location}/_stream_checkpoint")
        .trigger(**trigger)
        .start()
    )
