"""Discovery and header validation of CSV exports, expressed as DataFrames.

An export is a single file, or a directory of part files that each start with a header. An inbox
stores exports at ``feed=<feed>/component=<component>/<export>``, and that relative path is the
export's name.

A *listing* has one row per export: ``export``, ``feed``, ``component`` and ``path``. A *manifest*
has one row per file, plus the columns added by :func:`validate_headers`. Headers are read on the
executors, and the manifest is materialized in the shared directory. Manifests can be filtered or
unioned like any other DataFrame.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamhealth.feeds import (
    COMPONENT_PATTERN,
    FEEDS,
    InvalidComponentError,
    InvalidHeaderError,
    Feed,
)
from streamhealth.frames import alias_columns
from streamhealth.functions.csv_text import (
    header_names,
    get_header_error,
    is_header_candidate,
)
from streamhealth.scratch import repartition_for_write, materialize
from streamhealth.sources.files import TextFiles, list_entries, uri_to_path

_EXPORT_PATH_PATTERN = (
    r"(?s)\A(.*/(feed=([^/]+)/component=([^/]*)/[^/._][^/]*))(?:/.*)?\z"
)
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_COLUMNS = ("export", "feed", "component", "path")


def list_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """List an inbox's exports with one listing call per component, without recursing into them."""
    return _listing(list_entries(spark, inbox, "feed=*/component=*"))


def list_exports_for_files(files_df: DataFrame) -> DataFrame:
    """Return a listing of the inbox exports that contain the URIs in the ``file`` column."""
    return _listing(
        files_df.select(uri_to_path(F.col("file")).alias("entry"))
    ).distinct()


def build_inbox_manifest(listing_df: DataFrame) -> DataFrame:
    """Build the manifest for an inbox listing. Directories with no files yet are skipped."""
    paths = [path for (path,) in listing_df.select("path").collect()]
    return _build_manifest(listing_df.sparkSession, paths, _parse_inbox_path())


def build_export_manifest(
    spark: SparkSession, feed: Feed, component: str | None, path: str
) -> DataFrame:
    """Build the manifest for a single export at any path, using the path as the export's name.

    Raises:
        InvalidHeaderError: the path is a directory with no files.
    """
    literals = (
        F.lit(value).cast("string") for value in (path, feed.name, component, path)
    )
    manifest_df = _build_manifest(
        spark, [path], dict(zip(_LISTING_COLUMNS, literals, strict=True))
    )
    if manifest_df.isEmpty():
        raise InvalidHeaderError(f"{path}: there is no file to take a header from")
    return manifest_df


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Validate each file's ``feed``, ``component`` and ``header_line`` before loading.

    Lowercases the component and adds the lowercased header columns as ``names``. For an invalid
    file, ``refusal`` is a struct of a ``status`` and a human-readable ``problem``.
    """
    parsed_df = files_df.withColumn("names", header_names(F.lower("header_line")))
    return parsed_df.withColumns(
        {"refusal": _rejection_error(), "component": F.lower("component")}
    )


def filter_loadable(manifest_df: DataFrame) -> DataFrame:
    return manifest_df.filter(F.col("refusal").isNull())


def get_validated_paths(manifest_df: DataFrame) -> dict[tuple[Feed, str], list[str]]:
    """Return the export paths grouped by feed and component, which is all Spark's reader needs.

    Raises:
        InvalidComponentError: an export has an invalid component name.
        InvalidHeaderError: an export has an invalid header.
    """
    paths: dict[tuple[Feed, str], list[str]] = {}
    for row in (
        manifest_df.select(*_LISTING_COLUMNS, "refusal")
        .coalesce(1)
        .distinct()
        .collect()
    ):
        if row.refusal:
            error_cls = (
                InvalidComponentError
                if row.refusal.status == InvalidComponentError.status
                else InvalidHeaderError
            )
            raise error_cls(f"{row.export}: {row.refusal.problem}")
        paths.setdefault((FEEDS[row.feed], row.component), []).append(row.path)
    return paths


# Cached because building this expression takes about a thousand JVM calls.
@cache
def _rejection_error() -> Column:
    def build_error(error_cls: type, message: Column) -> Column:
        error_struct = F.struct(
            F.lit(error_cls.status).alias("status"), message.alias("problem")
        )
        return F.when(message.isNotNull(), error_struct)

    header_error = F.lit("the feed is unknown")
    for feed in FEEDS.values():
        feed_error = get_header_error(feed, F.col("names"))
        header_error = F.when(F.col("feed") == feed.name, feed_error).otherwise(
            header_error
        )
    message_template = f"a component name must match {COMPONENT_PATTERN}, not '%s'"
    component_error = F.format_string(message_template, "component")
    return F.when(
        F.lower("component").rlike(rf"\A{COMPONENT_PATTERN}\z"),
        build_error(InvalidHeaderError, header_error),
    ).otherwise(build_error(InvalidComponentError, component_error))


def _listing(entries_df: DataFrame) -> DataFrame:
    return entries_df.select(*alias_columns(_parse_inbox_path())).filter(
        F.col("feed").isin(*FEEDS)
    )


@cache
def _parse_inbox_path() -> dict[str, Column]:
    """Parse the listing columns from ``entry``, the path of an export or of a file inside one.

    ``feed`` is '' if the path doesn't match the inbox layout.
    """
    path, export, feed, component_dir = (
        F.regexp_extract("entry", _EXPORT_PATH_PATTERN, n) for n in (1, 2, 3, 4)
    )
    component = F.when(component_dir == _HIVE_DEFAULT_PARTITION, "").otherwise(
        uri_to_path(component_dir)
    )
    return dict(zip(_LISTING_COLUMNS, (export, feed, component, path), strict=True))


def _build_manifest(
    spark: SparkSession, paths: Sequence[str], listing_exprs: Mapping[str, Column]
) -> DataFrame:
    """Build a manifest from each file's first line and its repeat count, without parsing data lines.

    Lines that can't be a header are grouped under null, so each task shuffles only a row or two
    per file.
    """
    files = TextFiles(spark, paths)
    line = F.col("line_text")
    candidates_df = (
        files.lines()
        .withColumn(
            "place", F.when(F.col("is_first_split"), F.monotonically_increasing_id())
        )
        .groupBy("file", F.when(is_header_candidate(line), line).alias("header_line"))
        .agg(F.min("place").alias("place"), (F.count("*") - 1).alias("header_repeats"))
    )
    first_line = F.min_by(F.struct("file", "header_line", "header_repeats"), "place")
    headers_df = (
        # Union in the file names to keep zero-byte files, which have no lines.
        candidates_df.unionByName(files.names(), allowMissingColumns=True)
        .withColumn("entry", uri_to_path(F.col("file")))
        .withColumns(listing_exprs)
        .repartition("export")
        .groupBy(*_LISTING_COLUMNS, "entry")
        .agg(first_line.alias("first"))
        .select(*_LISTING_COLUMNS, "first.*")
    )
    export_error = F.min("refusal").over(Window.partitionBy("export"))
    manifest_df = validate_headers(headers_df).withColumn("refusal", export_error)
    return materialize(repartition_for_write(manifest_df, len(paths)))
