"""Read CSV exports into their feed's schema, resolving columns by header name.

Headers differ between exports, but any number of exports is read in a single scan that splits large
files: lines are read as text and joined with the manifest to get each file's column positions.
Unlike Spark's CSV reader, this also preserves lines with only tabs or other control characters.

Types are always declared explicitly. Schema inference would conflate versions 1.1 and 1.10, and a
single malformed value would turn a whole column into strings.
"""

from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.feeds import Feed, Field, FieldType
from streamhealth.frames import with_join_hint, create_metadata_df
from streamhealth.functions.csv_text import is_blank, find_field_index, split_fields
from streamhealth.functions.text import decimal_number, whole_number
from streamhealth.sources.files import TextFiles
from streamhealth.sources.manifest import get_validated_paths


def read_exports(feed: Feed, manifest_df: DataFrame) -> DataFrame:
    """Read the feed's exports listed in the manifest, returning one row per non-blank line.

    The columns are ``export``, the lower-cased ``component`` and the feed's columns. Values are not
    trimmed. Empty or missing fields become null, as do non-numeric values in numeric fields.

    Raises a validation error if any of those exports has an invalid component name or header.
    """
    position_cols = {_at(field): _field_position(field) for field in feed.fields}
    feed_manifest_df = manifest_df.filter(F.col("feed") == feed.name).withColumns(
        position_cols
    )
    parsed_df = parse_fields(
        read_lines(feed_manifest_df, "export", "component", *position_cols)
    )
    return parsed_df.select("export", "component", *map(_field_value, feed.fields))


def empty_exports_df(spark: SparkSession, feed: Feed) -> DataFrame:
    """Return an empty DataFrame with the schema of :func:`read_exports`."""
    columns_ddl = ", ".join(
        f"{field.column} {field.kind.value}" for field in feed.fields
    )
    return create_metadata_df(
        spark, [], f"export string, component string, {columns_ddl}"
    )


def read_lines(manifest_df: DataFrame, *columns: str) -> DataFrame:
    """Return the raw ``line_text`` of each line after a header, with the manifest's ``columns``."""
    paths = sorted(set(chain(*get_validated_paths(manifest_df).values())))
    files = TextFiles(manifest_df.sparkSession, paths)
    lines_df = files.lines().join(with_join_hint(manifest_df, files.count()), "file")
    # Line numbers are not available within an input split, so drop every line that equals the
    # header, then restore the later occurrences using the manifest's repeat count.
    body_df = lines_df.filter(F.col("line_text") != F.col("header_line")).select(
        *columns, "line_text"
    )
    header_repeats = F.array_repeat(F.lit(0), F.col("header_repeats").cast("int"))
    return body_df.union(
        manifest_df.withColumn("n", F.explode(header_repeats)).select(
            *columns, "header_line"
        )
    )


def parse_fields(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add ``fields``, using a generator so each line is split only once."""
    line = F.col("line_text")
    return lines_df.filter(~is_blank(line)).withColumn(
        "fields", F.explode(F.array(split_fields(line)))
    )


def cast_field(text: Column, kind: FieldType) -> Column:
    """Cast a field's text to the given type, returning null if it is empty or invalid."""
    if kind is FieldType.TEXT:
        return F.when(text != "", text)
    return whole_number(text) if kind is FieldType.WHOLE else decimal_number(text)


def _at(field: Field) -> str:
    return f"{field.column}_at"


@cache
def _field_position(field: Field) -> Column:
    return find_field_index(field, F.col("names"))


@cache
def _field_value(field: Field) -> Column:
    value = cast_field(F.get("fields", _at(field)), field.kind)
    if field.default is not None:
        value = F.when(F.isnull(_at(field)), field.default).otherwise(value)
    return value.alias(field.column)
