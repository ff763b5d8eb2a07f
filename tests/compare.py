"""Helpers for comparing Spark results with DuckDB SQL over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [repr(value) for value in floats_last]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        # Epoch seconds must keep full sub-second precision; computed values may differ by rounding error.
        tolerance = 0 if abs(a) > 9e8 else 1e-9
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(_values_equal, a, e))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ; got, expected: {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    expected = connect(data_dir).sql(sql)
    assert result.columns == expected.columns
    assert [DUCKDB_TYPES[dtype] for _, dtype in result.dtypes] == [
        str(dtype) for dtype in expected.types
    ]
    assert_same_rows(result.collect(), expected.fetchall())
