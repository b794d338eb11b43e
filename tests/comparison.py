"""Helpers for comparing a DataFrame with the result of a reference SQL query."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from railboard.sources.inputs import INPUT_COLUMNS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order and float rounding."""
    got = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = pa.table(connection.sql(sql))
    assert got.column_names == expected.column_names
    assert (
        got.num_rows == expected.num_rows
    ), f"{got.num_rows} rows, not {expected.num_rows}"
    for got_row, expected_row in zip(
        _sorted_rows(got), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> Iterable[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(expected) and got == expected
