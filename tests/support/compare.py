"""Helpers for comparing Spark results with expected rows as multisets."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def connect(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def fetch_sql_rows(data_dir, sql):
    return connect(data_dir).execute(sql).fetchall()


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples. Using Arrow avoids converting timestamps to the local time zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing a small tolerance for floating-point values."""

    def mask_floats(row):
        return tuple(float if isinstance(value, float) else value for value in row)

    def extract_floats(rows):
        sorted_rows = sorted(rows, key=lambda row: repr(mask_floats(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-15
    )


def assert_matches_sql(df, connection, sql):
    """Assert that schema and rows match the SQL result. Return the row count so callers can check it is nonzero."""
    expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))
    return actual.num_rows
