"""Assertion helpers for comparing results regardless of row order."""

import math
import os

import duckdb

from lotlens.sources.tables import SCHEMAS, table_path

SPARK_TYPES = {"varchar": "string", "integer": "int", "integer[]": "array<int>"}


def run_sql(sql: str, source: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(source, name)
        if os.path.exists(path):
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE TABLE {name} AS FROM '{file_pattern}'")
    result = connection.sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in result.types
    ]
    return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, sql: str, source: str) -> None:
    """Assert that the DataFrame's schema and rows match the DuckDB query result on the same source tables."""
    expected_dtypes, expected_rows = run_sql(sql, source)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    return [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ], repr(row)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
