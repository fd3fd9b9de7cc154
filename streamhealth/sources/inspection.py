"""Checks on raw export lines that detect schema drift and malformed records before a load.

Both functions take ``lines_df``, with ``line_text`` and a file key column, and ``files_df``, with
the same key and each file's ``header_line``. The inputs can be tables, or a manifest and the
result of :func:`~streamhealth.sources.exports.read_lines` for that manifest.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.feeds import FEEDS, FieldType
from streamhealth.frames import alias_columns
from streamhealth.functions.csv_text import header_names, find_field_index
from streamhealth.functions.text import is_decimal_number, whole_number
from streamhealth.sources.exports import cast_field, parse_fields
from streamhealth.sources.manifest import validate_headers, filter_loadable

_TYPES_BY_WIDTH = ("int", "bigint", "double", "string")


def infer_column_types(
    lines_df: DataFrame, files_df: DataFrame, file_key: str
) -> DataFrame:
    """Infer the narrowest type of each column in each file, and count its values and nulls.

    All lines are scanned, so a single outlier widens the type. All-null columns default to string.
    """
    exploded_names = F.posexplode(header_names(F.col("header_line")))
    columns_df = files_df.select(file_key, exploded_names.alias("at", "column_name"))
    value = F.col("value")
    integer_value = F.col("whole")
    type_index = (
        F.when(integer_value.between(-(2**31), 2**31 - 1), 0)
        .when(integer_value.isNotNull(), 1)
        .when(F.col("is_number"), 2)
        .when(value.isNotNull(), 3)
    )
    column_stats_df = (
        parse_fields(lines_df)
        .select(file_key, F.posexplode("fields").alias("at", "field"))
        .withColumn("value", cast_field(F.col("field"), FieldType.TEXT))
        .withColumn("is_number", is_decimal_number(value))
        .withColumn("whole", F.when(F.col("is_number"), whole_number(value)))
        .groupBy(file_key, "at")
        .agg(
            F.max(type_index).alias("type_index"),
            F.count(value).alias("value_count"),
            F.count("*").alias("lines"),
        )
    )
    inferred_type = F.get(F.lit(list(_TYPES_BY_WIDTH)), F.col("type_index"))
    # Every line has a first field, so the count at that position is the file's line count.
    line_count = F.max("lines").over(Window.partitionBy(file_key))
    return (
        columns_df.join(column_stats_df, [file_key, "at"], "left")
        .fillna(0, ["value_count", "lines"])
        .select(
            file_key,
            (F.col("at") + 1).alias("column_position"),
            "column_name",
            F.coalesce(inferred_type, F.lit("string")).alias("inferred_type"),
            "value_count",
            (line_count - F.col("value_count")).alias("null_count"),
        )
    )


def find_malformed_lines(
    lines_df: DataFrame, files_df: DataFrame, file_key: str
) -> DataFrame:
    """Return the distinct lines that lose data when parsed, with a ``reason`` and ``copies`` count.

    The reason is ``too_few_fields`` or ``too_many_fields`` if the field count differs from the
    header's, or else ``bad_number`` if a count, ID or rate can't be parsed. ``files_df`` also needs
    ``feed`` and ``component``. Lines from files that fail validation are ignored.
    """
    field_count = F.size("fields")
    header_width = F.col("width")
    layout_columns = {"width": F.size("names")}
    is_malformed = field_count != header_width
    for feed in FEEDS.values():
        for field in (
            field for field in feed.fields if field.kind is not FieldType.TEXT
        ):
            index_column = f"{feed.name}_{field.column}_at"
            layout_columns[index_column] = F.when(
                F.col("feed") == feed.name, find_field_index(field, F.col("names"))
            )
            raw_value = F.get("fields", index_column)
            is_malformed |= (raw_value != "") & cast_field(
                raw_value, field.kind
            ).isNull()
    reason = (
        F.when(field_count < header_width, "too_few_fields")
        .when(field_count > header_width, "too_many_fields")
        .otherwise("bad_number")
    )
    return (
        parse_fields(lines_df)
        .join(
            filter_loadable(validate_headers(files_df)).select(
                file_key, *alias_columns(layout_columns)
            ),
            file_key,
        )
        .filter(is_malformed)
        .groupBy(
            file_key,
            "line_text",
            reason.alias("reason"),
            field_count.alias("field_count"),
        )
        .agg(F.count("*").alias("copies"))
    )
