"""A catalog of the streams seen in either feed.

A supporting table stores one summary per stream and title. Summaries are merged incrementally with
sum, min and max, which keeps the distinct title count exact without rescanning historical rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import sums
from streamhealth.functions import clock
from streamhealth.functions.text import is_stream_title, title_id
from streamhealth.plans.ledger import Claim, ingest_new_deliveries
from streamhealth.plans.merge import merge
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse

CATALOG = TableSpec("stream_catalog")

_LEDGER = TableSpec("cataloged_deliveries")
_TITLES = TableSpec("stream_titles")
_ROW_COUNT_COLUMNS = ("availability_rows", "success_rows")


def update_catalog(
    warehouse: Warehouse,
    availability_df: DataFrame,
    success_df: DataFrame,
    deliveries: DataFrame,
) -> None:
    """Merge stream observations from unprocessed deliveries into the catalog.

    Observations are timestamped with their delivery's ``export_hour`` to avoid host clock skew.
    """

    def write_batch(load: Load, claim: Claim) -> None:
        observations_df = _aggregate_observations(availability_df, success_df, claim)
        merge(load, _TITLES, _aggregate_by_title(observations_df), _aggregate_by_title)
        load.replace(CATALOG, _catalog(load.read(_TITLES)))

    ingest_new_deliveries(
        warehouse,
        _LEDGER,
        lambda: deliveries.select("delivery_id", "export_hour"),
        write_batch,
    )


def _aggregate_observations(
    availability_df: DataFrame, success_df: DataFrame, claim: Claim
) -> DataFrame:
    """Count rows per export hour, stream and title. The success feed has no titles."""
    availability_counts_df = (
        claim.rows_of(availability_df, "export_hour")
        .filter(is_stream_title(F.col("title")))
        .groupBy("export_hour", "title")
        .agg(F.count("*").alias("availability_rows"))
        .withColumn("stream_id", title_id(F.col("title")))
    )
    success_counts_df = (
        claim.rows_of(success_df, "export_hour")
        .groupBy("export_hour", "stream_id")
        .agg(F.count("*").alias("success_rows"))
    )
    export_hour = F.col("export_hour")
    return (
        availability_counts_df.unionByName(success_counts_df, allowMissingColumns=True)
        .filter(F.col("stream_id").isNotNull())
        .fillna(0, list(_ROW_COUNT_COLUMNS))
        .withColumns({"first_hour": export_hour, "last_hour": export_hour})
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        *sums(*_ROW_COUNT_COLUMNS),
    ]


def _aggregate_by_title(summaries_df: DataFrame) -> DataFrame:
    return summaries_df.groupBy("stream_id", "title").agg(*_summary_aggregates())


def _catalog(titles_df: DataFrame) -> DataFrame:
    negated_last_hour = clock.epoch_ms_to_timestamp(F.lit(0)) - F.col("last_hour")
    latest_first_key = F.when(
        F.col("title").isNotNull(), F.struct(negated_last_hour.alias("order"), "title")
    )
    return titles_df.groupBy("stream_id").agg(
        F.min(latest_first_key)["title"].alias("current_title"),
        F.count("title").alias("title_count"),
        *_summary_aggregates(),
    )
