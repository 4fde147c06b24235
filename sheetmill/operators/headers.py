"""Detect header rows in the raw grid and associate each row with its header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.cells import row_text
from sheetmill.functions.columns import ColumnOrName, as_column, first_match
from sheetmill.layouts import LAYOUTS
from sheetmill.operators.partitioning import (
    AggSpecs,
    with_running_aggregates,
    with_group_aggregates,
)
from sheetmill.schemas import CELL_COLUMNS, ROW_KEY, SHEET_KEY

# Number of cells the lenient header check reads, and its placeholder for null cells.
LENIENT_WIDTH = 8
LENIENT_NULL = "NA"


def match_header_layout(text: ColumnOrName) -> Column:
    """Return the layout whose first and last column names start and end ``text``, or null.

    Matching uses LIKE patterns, so an underscore is a single-character wildcard: 'row id' also
    matches.
    """
    text = as_column(text)
    return first_match(
        (text.like(f"{layout.headers[0]}%{layout.headers[-1]}"), layout.number)
        for layout in LAYOUTS
    )


def header_layout(grid: DataFrame) -> Column:
    """Return a header row's layout, matched on all its non-null cells, or null for other rows."""
    return match_header_layout(row_text(grid))


def lenient_header_layout(grid: DataFrame) -> Column:
    """Like :func:`header_layout`, but match literally and ignore notes after the eighth cell."""
    cells = [
        F.coalesce(grid[cell], F.lit(LENIENT_NULL))
        for cell in CELL_COLUMNS[:LENIENT_WIDTH]
    ]
    text = F.concat_ws(",", *cells)
    return first_match(
        (
            text.startswith(layout.headers[0])
            & text.endswith(layout.headers[LENIENT_WIDTH - 1]),
            layout.number,
        )
        for layout in LAYOUTS
    )


def detect_headers(grid: DataFrame) -> DataFrame:
    """Return each row's concatenated text and, for header rows, the layout as ``header_type``."""
    row_texts = grid.select(*ROW_KEY, row_text(grid).alias("header_text"))
    return row_texts.withColumn("header_type", match_header_layout("header_text"))


def first_header_aggs() -> AggSpecs:
    """Return per-sheet aggregates over ``header_type`` that find each layout's first header row."""
    return {
        f"first_header_{number}": (
            F.min,
            F.expr(f"if(header_type = {number}, row_num, NULL)"),
        )
        for number in (layout.number for layout in LAYOUTS)
    }


def with_nearest_header(
    df: DataFrame, is_header: Column, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``header``: ``row_num`` and ``columns`` from the nearest header at or above each row."""
    header = F.when(is_header, F.struct("row_num", *columns))
    return with_running_aggregates(
        df, SHEET_KEY, "row_num", {"header": (F.max, header)}
    )


def segment_tables(grid: DataFrame) -> DataFrame:
    """Return each row's running header count per layout and its nearest header.

    These columns are all null for rows above a sheet's first header.
    """
    header_type = F.col("header_type")
    header_counts = {
        f"row_group_{layout.number}": (
            F.sum,
            (header_type == layout.number).cast("bigint"),
        )
        for layout in LAYOUTS
    }
    header = F.when(header_type.isNotNull(), F.struct("row_num", "header_type"))
    df = detect_headers(grid).drop("header_text")
    return with_running_aggregates(
        df, SHEET_KEY, "row_num", {**header_counts, "header": (F.max, header)}
    ).selectExpr(
        *ROW_KEY, *header_counts, "header.row_num AS header_row", "header.header_type"
    )


def summarise_headers(grid: DataFrame) -> DataFrame:
    """Summarise each sheet: header count per layout, rows above the first header, and ``shape``.

    The shape is 'none', 'single', 'repeated' (several headers of one layout) or 'mixed'.
    """
    first_header_agg = (F.min, F.expr("if(header_type IS NULL, NULL, row_num)"))
    df = with_group_aggregates(
        detect_headers(grid), SHEET_KEY, {"first_header_row": first_header_agg}
    )
    n_headers = F.count("header_type")
    shape = (
        F.when(n_headers == 0, "none")
        .when(n_headers == 1, "single")
        .when(F.min("header_type") == F.max("header_type"), "repeated")
        .otherwise("mixed")
    )
    return df.groupBy(*SHEET_KEY).agg(
        F.expr("count(*) AS n_rows"),
        *[
            F.expr(
                f"count_if(header_type = {layout.number}) AS headers_{layout.number}"
            )
            for layout in LAYOUTS
        ],
        F.expr("min(first_header_row) AS first_header_row"),
        F.expr("sum(int(row_num < first_header_row)) AS rows_above"),
        shape.alias("shape"),
    )
