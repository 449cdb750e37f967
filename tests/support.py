"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(
    actual: pyarrow.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order and comparing floats with a tolerance."""
    relation = connection.sql(sql)
    assert actual.column_names == list(
        relation.columns
    ), f"{actual.column_names} != {relation.columns}"
    actual_rows = sorted(
        zip(*(column.to_pylist() for column in actual.columns), strict=True),
        key=_row_sort_key,
    )
    expected = sorted(relation.fetchall(), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected
