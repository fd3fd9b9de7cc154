"""File listing and I/O helpers that use the session's configured Hadoop file systems."""

import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df
from streamhealth.functions.clock import epoch_ms_to_timestamp

_PATHS_PER_TASK = 5_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


class TextFiles:
    """The non-hidden text files at or under the given paths. Files are opened only on executors."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]) -> None:
        self._spark = spark
        self._text = _read_text(spark, paths) if paths else None

    def count(self) -> int:
        return 0 if self._text is None else len(self._text._jdf.inputFiles())

    def names(self) -> DataFrame:
        """Return each file's URI in the ``file`` column, including empty files."""
        if self._text is None:
            return self.lines().select("file")
        return _paths_to_df(self._spark, self._text._jdf.inputFiles(), "file")

    def lines(self) -> DataFrame:
        """Return ``file``, ``is_first_split`` and ``line_text``, in line order within each split."""
        if self._text is None:
            schema = "file string, is_first_split boolean, line_text string"
            return create_metadata_df(self._spark, [], schema)
        return self._text.select(
            F.col("_metadata.file_path").alias("file"),
            (F.col("_metadata.file_block_start") == 0).alias("is_first_split"),
            F.col("value").alias("line_text"),
        )


def uri_to_path(uri: Column) -> Column:
    """Convert a URI to a path for Spark's readers: percent-decode it and drop an empty host."""
    decoded = F.try_url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(F.coalesce(decoded, uri), r"\A([^:/]+):///", "$1:/")


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def make_directory(spark: SparkSession, path: str) -> None:
    fs, dir_path = _resolve_path(spark, path)
    fs.mkdirs(dir_path)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file. An existing file is never overwritten."""
    fs, file_path = _resolve_path(spark, path)
    with closing(fs.create(file_path, False)) as stream:
        stream.write(text.encode())


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, file_path = _resolve_path(spark, path)
    with closing(fs.open(file_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_partition_dirs(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the partition directories directly under ``path``, keyed by partition value."""
    fs, dir_path = _resolve_path(spark, path)
    names = (status.getPath().getName() for status in fs.listStatus(dir_path))
    return {name.partition("=")[2]: f"{path}/{name}" for name in names if "=" in name}


def list_files(spark: SparkSession, *paths: str) -> list[str]:
    """Return the sorted URIs of all non-hidden files at or under the given paths."""
    return sorted(_read_text(spark, paths).inputFiles())


def list_entries(spark: SparkSession, root: str, dir_glob: str) -> DataFrame:
    """List the direct children of the directories matching ``dir_glob`` as ``entry`` paths.

    ``root`` must exist, so that a mistyped path fails instead of looking like no new data.
    """
    fs, root_path = _resolve_path(spark, root)
    fs.getFileStatus(root_path)
    stat_to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    dir_statuses = fs.globStatus(
        _resolve_path(spark, f"{escape_glob(root)}/{dir_glob}")[1]
    )
    return _paths_to_df(
        spark, stat_to_paths(fs.listStatus(stat_to_paths(dir_statuses))), "entry"
    )


def list_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively in the ``archive_listing`` schema, with paths relative to ``root``.

    No file is opened. Spark's listing excludes directories, hidden files and empty files.
    """
    fs, root_path = _resolve_path(spark, root)
    qualified_root = fs.makeQualified(root_path).toString()
    files_df = spark.read.format("binaryFile").load(
        escape_glob(root), recursiveFileLookup=True
    )
    return files_df.select(
        F.substr("path", F.lit(len(qualified_root.rstrip("/")) + 1)).alias("file_path"),
        F.lit(False).alias("is_dir"),
        F.col("length").alias("size_bytes"),
        epoch_ms_to_timestamp(F.unix_millis("modificationTime")).alias("modified_at"),
    )


def _read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    with _limit_listing_parallelism(spark):
        return spark.read.option("recursiveFileLookup", True).text(
            list(map(escape_glob, paths))
        )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism, unless the session already configures it.

    By default Spark starts one task per listed path. For thousands of small files, those tasks
    cost several times more than loading the data.
    """
    with _listing_lock:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None):
            yield
            return
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def _paths_to_df(spark: SparkSession, paths: JavaObject, column: str) -> DataFrame:
    """Parallelize a JVM array of paths into a DataFrame without copying it through Python."""
    jvm_class = partial(getattr, spark._jvm)
    path_seq = jvm_class("scala.collection.mutable.ArraySeq").make(paths)
    path_list = (
        jvm_class("scala.jdk.CollectionConverters").SeqHasAsJava(path_seq).asJava()
    )
    to_string = jvm_class("com.google.common.base.Functions").toStringFunction()
    path_strings = jvm_class("com.google.common.collect.Lists").transform(
        path_list, to_string
    )
    rdd = spark.sparkContext._jsc.parallelize(
        path_strings, len(paths) // _PATHS_PER_TASK + 1
    ).rdd()
    encoder = jvm_class("org.apache.spark.sql.Encoders").STRING()
    dataset = spark._jsparkSession.createDataset(rdd, encoder)
    return DataFrame(dataset.toDF(), spark).toDF(column)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )
