"""Helpers for comparing DataFrames with each other, with expected rows and with DuckDB results."""

from __future__ import annotations

import math
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ringfence.sources.datasets import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    elif columns:
        table = table.select(columns)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{_truncate_row(actual_row)} != {_truncate_row(expected_row)}"
    assert len(actual) == len(expected)


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, dict):
        return _sort_key(tuple(value.values()))
    return (0,) if value is None else (1, value)


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _truncate_row(row: tuple) -> list[str]:
    return [repr(value)[:120] for value in row]
