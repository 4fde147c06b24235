"""Read stored raw grids, regardless of which tool wrote them."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.addresses import column_number_to_letters, number_for
from sheetmill.schemas import CELL_COLUMNS, OVERFLOW_COLUMN, ROW_KEY
from sheetmill.storage.store import TableStore

GRID_TABLE = "grid"


def read_grid(spark: SparkSession, location: str) -> DataFrame:
    """Read the grid from a table store, or from plain Parquet files with schema merging."""
    store = TableStore(spark, location)
    if store.has(GRID_TABLE):
        return conform_grid(store.read(GRID_TABLE))
    return conform_grid(spark.read.parquet(str(location), mergeSchema=True))


def get_letter_columns(grid: DataFrame) -> list[str]:
    """Return the columns named by spreadsheet letters, in left-to-right order."""
    return sorted(
        (c for c in grid.columns if re.fullmatch("[A-Za-z]{1,3}", c)), key=number_for
    )


def conform_grid(grid: DataFrame) -> DataFrame:
    """Conform a grid of any width to the standard schema.

    Cell columns may be named by letter or by position (``...1``, ``...2``), and the row number may
    be named ``row``. Missing cells become null, and cells after column J move to ``overflow``.
    """
    if set(grid.columns) - {OVERFLOW_COLUMN} == {*ROW_KEY, *CELL_COLUMNS}:
        return grid

    positional_columns = (
        name for name in grid.columns if re.fullmatch(r"\.*[1-9][0-9]*", name)
    )
    renames = {
        name: column_number_to_letters(int(name.lstrip(".")))
        for name in positional_columns
    }
    grid = grid.withColumnsRenamed({**renames, "row": "row_num"})

    names_by_number = {number_for(name): name for name in get_letter_columns(grid)}
    cells = [
        (
            grid[names_by_number[number]] if number in names_by_number else F.lit(None)
        ).cast("string")
        for number in range(1, max([len(CELL_COLUMNS), *names_by_number]) + 1)
    ]
    columns = [cell.alias(name) for name, cell in zip(CELL_COLUMNS, cells)]
    if len(cells) > len(CELL_COLUMNS):
        columns.append(F.array(*cells[len(CELL_COLUMNS) :]).alias(OVERFLOW_COLUMN))
    return grid.select("filepath", "sheet", grid["row_num"].cast("bigint"), *columns)
