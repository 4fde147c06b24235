"""Helpers for building and reading small test tables."""

import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from sheetmill.schemas import CELL_COLUMNS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema((c, _ARROW_TYPES[dtype]) for c, dtype in columns)
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def read_files(folder: str, name: str) -> dict[str, bytes]:
    """Read a table of files or archives into a mapping of path to content."""
    return {
        path: content for path, _, content in map(dict.values, read_rows(folder, name))
    }


def make_sheet_rows(
    rows: Iterable[Iterable[str | None]], filepath: str = "x.xlsx", **columns
) -> list[dict]:
    """Build the grid rows for one sheet, numbered from 1."""
    sheet_key = {"filepath": filepath, "sheet": "s", **columns}
    return [
        {**sheet_key, "row_num": n, **dict(zip(CELL_COLUMNS, row))}
        for n, row in enumerate(rows, 1)
    ]
