"""Helpers for order-insensitive row comparison and for computing expected results with DuckDB."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from oddspend.sources.schemas import SCHEMAS
from oddspend.statements import load_statement


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_statement(job: str, data_dir: str) -> pa.Table:
    """Run a job's SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_statement(job)).to_arrow_table()


def assert_rows_equal(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, within float tolerance. Extra columns in `expected` are ignored."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    expected = [{column: row[column] for column in actual[0]} for row in expected]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatched_cols = [
            column
            for column in actual_row
            if not _is_close(actual_row[column], expected_row[column])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n{actual_row!s:.1500}\n{expected_row!s:.1500}"


def _sort_key(row: dict) -> tuple:
    values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    return repr([value for value in values if not _contains_float(value)]), repr(values)


def _contains_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
