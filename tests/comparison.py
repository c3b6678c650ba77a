"""Compare a DataFrame with DuckDB query results over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order and rounding error in doubles."""
    cursor = connect(data_dir).execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    expected = _sort_rows(cursor.fetchall())
    actual = _sort_rows(result_df.collect())
    for expected_row, actual_row in zip(expected, actual):
        assert all(
            map(_values_match, expected_row, actual_row)
        ), f"expected {expected_row}, found {actual_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(wanted, found) -> bool:
    if isinstance(wanted, float) and isinstance(found, float):
        return math.isclose(wanted, found, rel_tol=1e-13)
    return type(wanted) is type(found) and wanted == found
