"""Helpers for collecting and comparing DataFrame results."""

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from guildhall.sources.schemas import RAW_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def to_multiset(rows: Iterable[Sequence[Any]]) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(df: DataFrame, expected_rows: Iterable[Sequence[Any]]) -> None:
    """Assert that the DataFrame has exactly these rows, including duplicates, in any order."""
    actual = to_multiset(df.collect())
    expected = to_multiset(expected_rows)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert actual == expected, f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict[Any, Any]:
    """Collect a dict from each key to a column value or tuple of values. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def create_raw_database(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each raw table registered as a view."""
    conn = duckdb.connect()
    for table in RAW_TABLES:
        path = Path(source_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return conn


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the query result from DuckDB."""
    expected = create_raw_database(source_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, types, strict=True))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows_equal(df, expected.fetchall())
