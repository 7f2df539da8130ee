"""Helpers for comparing Spark results with DuckDB results."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from farelake.schemas import TABLE_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "STRUCT(start_date DATE, end_date DATE)[]": "array<struct<start_date:date,end_date:date>>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def plain(value):
    """Recursively convert structs and lists to tuples so Spark and DuckDB rows are comparable."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> tuple:
    return tuple((value is None, value) for value in row)


def sorted_rows(rows) -> list[tuple]:
    """Convert rows or a DataFrame to a sorted list of tuples, with nulls last."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(plain, rows), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order.

    Doubles are compared with a tolerance because summation order can affect their values.
    """
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        )
        assert is_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> list[tuple]:
    """Assert that `result_df` has the DuckDB query's schema and rows, and return those rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            SPARK_TYPES.get(str(duckdb_type), str(duckdb_type))
            for duckdb_type in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"got {result_df.dtypes}, expected {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert_same_rows(result_df, expected_rows)
    return expected_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
