"""Synthetic feed rows for tests. Each builder returns a valid row with optional field overrides."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streamhealth.frames import create_metadata_df
from streamhealth.sources.tables import SCHEMAS

START = datetime(2020, 3, 1)
STREAM_ID = 1000000000000000001

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def title(offset: int = 0) -> str:
    return f"ch_{STREAM_ID + offset}"


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def time_text(timestamp: datetime) -> str:
    return f"{timestamp.isoformat(' ', 'milliseconds')} UTC"


def report(
    minutes: float = 0, errors: int | None = 0, total: int | None = 1000, **fields
) -> dict:
    return {
        "delivery_id": 1,
        "component": "edge",
        "time_text": time_text(at(minutes)),
        "title": title(),
        "c_facility": "fac_0",
        "c_region": "reg_0",
        "host": "host_0",
        "app_version": None,
        "error_count": errors,
        "total_count": total,
        "availability_pct": 100.0,
        **fields,
    }


def success_report(minutes: float = 0, **fields) -> dict:
    return {
        "delivery_id": 1,
        "component": "recorder",
        "time_text": time_text(at(minutes)),
        "c_region": "reg_0",
        "host": "host_0",
        "stream_id": STREAM_ID,
        "failures": 0,
        "successes": 4,
        "success_rate": 1.0,
        **fields,
    }


def delivery(delivery_id: int, hour: int = 0, **fields) -> dict:
    export_hour = at(60 * hour)
    return {
        "delivery_id": delivery_id,
        "feed": "availability",
        "component": "edge",
        "file_name": f"edge_{export_hour:%Y_%m_%d_%H}_{delivery_id}.csv",
        "export_hour": export_hour,
        "arrived_at": export_hour + timedelta(minutes=80),
        **fields,
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    values = (row.values() for row in make_arrow_table(table_name, rows).to_pylist())
    return create_metadata_df(spark, values, SCHEMAS[table_name])


def feed(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, "availability_feed", rows)
