"""Expressions over the cells of a grid row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName, as_column
from sheetmill.layouts import EMPLOYMENT_TYPES
from sheetmill.schemas import CELL_COLUMNS, OVERFLOW_COLUMN


def row_cells(grid_df: DataFrame) -> Column:
    """Return all cells of a row as one array, starting at column A."""
    cells = F.array(*CELL_COLUMNS)
    if OVERFLOW_COLUMN not in grid_df.columns:
        return cells
    return F.coalesce(F.concat(cells, OVERFLOW_COLUMN), cells)


def row_text(grid_df: DataFrame) -> Column:
    """Concatenate the non-null cells of a row, separated by commas."""
    overflow_cols = [OVERFLOW_COLUMN] if OVERFLOW_COLUMN in grid_df.columns else []
    return F.concat_ws(",", *CELL_COLUMNS, *overflow_cols)


def count_non_null(cells: ColumnOrName) -> Column:
    """Count the non-null cells in an array; 0 if the array is null."""
    return F.coalesce(F.array_size(F.array_compact(cells)), F.lit(0))


def cell_name(cell: ColumnOrName) -> Column:
    """Normalise a cell value to a snake_case column name: ' Emp Type' becomes 'emp_type'."""
    return F.replace(F.lower(F.trim(cell)), F.lit(" "), F.lit("_"))


def is_employment_type(cell: ColumnOrName) -> Column:
    return as_column(cell).isin(*EMPLOYMENT_TYPES)
