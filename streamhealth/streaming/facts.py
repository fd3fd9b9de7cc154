"""Streaming loads of fact tables from a feed or an inbox of CSV exports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamhealth.operators.facts import PER_COMPONENT, FactModel
from streamhealth.plans.export_load import follow_up, write_new_exports
from streamhealth.plans.upsert import get_current_table, fold_if_due
from streamhealth.sinks.database import Database
from streamhealth.sinks.warehouse import Load, Warehouse
from streamhealth.sources.files import escape_glob
from streamhealth.sources.manifest import list_exports_for_files
from streamhealth.streaming import runner

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_facts(
    feed: DataFrame,
    warehouse: Warehouse,
    model: FactModel,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Maintain one current fact per bucket; read them with :func:`~.plans.upsert.current_facts`."""
    keyed_df = model.keyed(feed).filter(model.in_scope())
    stream_df = keyed_df.select(
        *PER_COMPONENT, "bucket", *model.dimensions, *model.measures
    )

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        get_current_table(model).add(load, model.sum_up(batch_df, PER_COMPONENT))

    after_batch = partial(fold_if_due, warehouse, model)
    return runner.start(stream_df, warehouse, process_batch, poll_every, after_batch)


def start_inbox_load(
    inbox: str,
    warehouse: Warehouse,
    database: Database | None = None,
    poll_every: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Load each export once on arrival, into the same tables as :func:`~.export_load.load_inbox`.

    The stream contains only file names. The files are read by the batch reader, which splits large
    files and supports per-file headers. An export must appear atomically, for example by a rename.
    Spark doesn't report zero-byte files, so only a scheduled load audits those.
    """
    new_files_df = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .load(escape_glob(inbox))
        .select(F.col("_metadata.file_path").alias("file"))
    )

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        write_new_exports(
            load, list_exports_for_files(batch_df), to_copy=bool(database)
        )

    after_batch = partial(follow_up, warehouse, database)
    return runner.start(new_files_df, warehouse, process_batch, poll_every, after_batch)
