"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
NARROW_ROWS_PER_FILE = 1_000_000

# Below this many files, writing and opening them is cheaper than an extra shuffle.
_REPARTITION_FILE_THRESHOLD = 64
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary directory. On a cluster it must be configured.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamhealth-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/streamhealth-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to the scratch directory as Parquet and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics, so joins broadcast
    the result if it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffle it otherwise.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, observed without an extra job."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count(F.lit(1)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def repartition_for_write(df: DataFrame, expected_rows: int) -> DataFrame:
    """Repartition a narrow DataFrame by expected row count if that avoids many small files.

    A small aggregate may otherwise be written as one file per shuffle partition, and every read
    reopens all of them. Upstream stages keep their parallelism, and large results are returned
    unchanged. An inaccurate ``expected_rows`` only affects file sizes.
    """
    num_files = expected_rows // NARROW_ROWS_PER_FILE + 1
    files_saved = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) - num_files
    )
    return (
        df.repartition(num_files) if files_saved >= _REPARTITION_FILE_THRESHOLD else df
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context for reuse by writes. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
