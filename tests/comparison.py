"""Order-insensitive comparison of Spark results with expected rows or DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.sources.inputs import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def fetch(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return to_tuples(df.toArrow())


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    if isinstance(expected, DataFrame):
        assert_same_rows(actual.toArrow(), expected.toArrow())
    else:
        assert_same_tuples(collect_rows(actual), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_same_tuples(to_tuples(actual), to_tuples(expected))


def assert_same_tuples(
    actual: Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match as multisets, with a float tolerance for differences in summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return actual == wanted


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so that rounding errors cannot misalign rows."""
    non_floats = [value for value in row if not isinstance(value, float)]
    exact_keys = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_floats
    ]
    float_keys = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_keys, float_keys
