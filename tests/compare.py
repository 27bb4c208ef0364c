"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cohortflow.plans.catalog import with_shared_views

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the shared views available and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_views(sql)).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sorted_rows(result: DataFrame | list[tuple]) -> list[tuple]:
    result = rows(result) if isinstance(result, DataFrame) else result
    return sorted(result, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows are equal, within a floating-point tolerance."""
    actual, expected = (
        rows(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted_rows(actual), sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's, including order if the SQL ends in ORDER BY."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(column_type)) for column_type in expected.types]
        assert result.dtypes == list(
            zip(expected.columns, types)
        ), f"unexpected {result.dtypes}"
        ordered = re.search(r"\nORDER BY [^\n]*\s*\)$", sql) is not None
        assert_same_rows(result, expected.fetchall(), ordered)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
