"""Helpers for comparing a Spark result with DuckDB output or expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from deskmart.sources.feeds import FEEDS, feed_path

_SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>", "INTEGER": "int"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the feeds and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for feed in FEEDS:
            path = Path(feed_path(data_dir, feed))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(feed)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    columns = [
        (
            values.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(values.type)
            else values
        )
        for values in df.toArrow().columns
    ]
    return _sort_rows(zip(*(values.to_pylist() for values in columns)))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing floats with a tolerance of 1e-9."""
    actual = rows_of(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query result."""
    columns, rows = run_sql(sql, data_dir)
    assert df.dtypes == columns, f"{df.dtypes} instead of {columns}"
    assert_rows(df, rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [
            (i, value) for i, value in enumerate(row) if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
