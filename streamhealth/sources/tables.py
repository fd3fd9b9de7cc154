"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``.

Explicit schemas avoid inference from file footers in every job, and streaming reads require them.
Timestamps have no time zone and are interpreted as UTC.
"""

from pyspark.sql import DataFrame, SparkSession

from streamhealth.sources.files import escape_glob

SCHEMAS = {
    # One row per line of an export.
    "availability_feed": (
        "delivery_id bigint, component string, time_text string, title string, c_facility string,"
        " c_region string, host string, app_version string, error_count int, total_count int,"
        " availability_pct double"
    ),
    "success_feed": (
        "delivery_id bigint, component string, time_text string, c_region string, host string,"
        " stream_id bigint, failures int, successes int, success_rate double"
    ),
    # One row per source export of the two feed tables.
    "deliveries": (
        "delivery_id bigint, feed string, component string, file_name string,"
        " export_hour timestamp_ntz, arrived_at timestamp_ntz"
    ),
    # One row per hourly load, with the minute at which it runs.
    "load_schedule": "component string, feed string, run_minute int",
    # Exports pending load, split into headers and data lines.
    "inbox_files": (
        "file_id bigint, feed string, component string, file_name string, header_line string"
    ),
    "inbox_lines": "file_id bigint, line_text string",
    # A listing of the file store.
    "archive_listing": (
        "file_path string, is_dir boolean, size_bytes bigint, modified_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later.

    The table must exist, even if only as an empty directory, so that a mistyped path fails instead
    of looking like an idle stream.
    """
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source needs a directory or a glob, so use a glob to support single-file tables too.
    return reader.parquet(f"{escape_glob(f'{data_dir}/{name}')}.{{parquet}}")
