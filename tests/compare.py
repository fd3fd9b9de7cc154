"""Helpers for comparing Spark results with DuckDB or pure Python reference results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from streamhealth.sources.tables import SCHEMAS

TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table found in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(data_dir, statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order.

    Floats are compared with a tolerance because summation order can differ.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            for row_index, (left, right) in enumerate(pairs):
                assert _is_close(left, right), (
                    f"{name} differs:\n{actual.slice(row_index, 1).to_pylist()}"
                    f"\n{expected.slice(row_index, 1).to_pylist()}"
                )


def assert_rows(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual = sorted(map(tuple, result_df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected), f"{actual} != {expected}"
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def _sort_table(table: pa.Table) -> pa.Table:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]
    return table.take(
        pc.sort_indices(
            table, [(name, "ascending") for name in exact_columns + float_columns]
        )
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=TOLERANCE)
    return left == right
