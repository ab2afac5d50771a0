"""Assertions that compare job output with expected rows or a reference SQL query."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def _sort_key(value):
    if isinstance(value, float):
        return (1, float(f"{round(value, 7):.7g}"))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return Spark-style dtypes and the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows match the result of ``sql``."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, expected {expected_dtypes}"
    assert_rows(actual, expected_rows)
