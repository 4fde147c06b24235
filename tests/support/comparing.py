"""Helpers for comparing query results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetmill.schemas import TABLE_SCHEMAS

Result = DataFrame | pa.Table | Iterable[tuple]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: Result) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in result
    ]


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that both results contain the same rows, ignoring order.

    Floats are compared with a tolerance because summation order can change their values.
    """
    if isinstance(expected, pa.Table):
        actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
        assert _describe_columns(actual) == _describe_columns(
            expected
        ), f"{_describe_columns(actual)} {_describe_columns(expected)}"
    left = Counter(to_tuples(actual))
    right = Counter(to_tuples(expected))
    extra, missing = (
        sorted(c.elements(), key=_sort_key) for c in (left - right, right - left)
    )
    mismatches = [pair for pair in zip(extra, missing) if not _rows_approx_equal(*pair)]
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, missing: {missing[:3]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (actual, expected): {mismatches[:3]}"


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        repr(a) == repr(b)
        or type(a) is type(b) is float
        and math.isclose(a, b, abs_tol=1e-9)
        for a, b in zip(left, right)
    )
