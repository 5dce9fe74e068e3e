"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ridegap.plans import sql


def run_sql(data_dir: str, query: str):
    """Run a self-contained query on DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[dict]:
    """Run a query that may reference the library's SQL definitions and return its rows as dicts."""
    return run_sql(data_dir, sql.compose_query(query)).to_pylist(
        maps_as_pydicts="strict"
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def _sort_key(value):
    if isinstance(value, dict):
        return 1, [_sort_key(item) for item in value.values()]
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.8g}"))
    return (0,) if value is None else (1, value)


def _matches(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _matches(actual[key], expected[key]) for key in actual
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_matches, actual, expected))
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-8, abs_tol=1e-5 if abs(expected) >= 1 else 1e-8
        )
    return actual == expected


def assert_same_rows(actual: list, expected: list) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _matches(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that a DataFrame's rows match the expected tuples, given in its column order."""
    assert_same_rows(df.collect(), expected)


def _normalize_rows(table: pa.Table) -> list[dict]:
    """Return rows with timestamps cast to integers, since Python datetimes cannot represent years after 9999."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names).to_pylist(maps_as_pydicts="strict")


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a self-contained DuckDB query."""
    expected = run_sql(data_dir, query)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(_normalize_rows(df.toArrow()), _normalize_rows(expected))
