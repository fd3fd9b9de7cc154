"""Input and output helpers shared by the queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.functions.clock import timestamp_literal
from streamhealth.sinks.warehouse import TableSpec, Warehouse
from streamhealth.sources.tables import read_table

# The queries replay a period in March 2020. Each also accepts its date as an argument.
FIRST_RUN_AT = datetime(2020, 3, 5)
LAST_EXPORT_DATE = date(2020, 3, 9)
CLEAN_UP_DATE = date(2020, 3, 10)


def availability_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "availability_feed")


def success_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "success_feed")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")


def split_by_arrival(
    deliveries_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into those that arrived before ``cutoff`` and those at or after it."""
    is_before_cutoff = F.col("arrived_at") < timestamp_literal(cutoff)
    return deliveries_df.filter(is_before_cutoff), deliveries_df.filter(
        ~is_before_cutoff
    )


def round_trip_table(rows: DataFrame, table_name: str) -> DataFrame:
    """Write the rows to a table in a new temporary warehouse and read them back."""
    warehouse = Warehouse.scratch(rows.sparkSession)
    table = TableSpec(table_name)
    with warehouse.load() as load:
        load.append(table, rows)
    return warehouse.read(table)
