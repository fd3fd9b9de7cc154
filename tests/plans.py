"""Helpers for inspecting a job's physical plans to check its memory and disk usage."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_first_shuffle(plan: str) -> tuple[int, str]:
    """Return the partition count and upstream plan of the shuffle closest to the input."""
    *_, last_match = re.finditer(
        r"Exchange (?:hash|range)partitioning\(.*, (\d+)\)", plan
    )
    return int(last_match[1]), plan[last_match.end() :]


@contextmanager
def recorded_writes() -> Iterator[list[tuple[str, str]]]:
    """Record the output path and physical plan of each Parquet write."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        writes.append((path, get_physical_plan(writer._df)))
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes
