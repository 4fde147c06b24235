"""Render canonical payroll rows in each unit's sheet layout."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.columns import switch
from sheetmill.functions.names import compose_name
from sheetmill.functions.numbers import date_to_serial
from sheetmill.functions.paths import path_unit
from sheetmill.layouts import LAYOUTS, NAME_STYLES, printed_name
from sheetmill.operators.ranking import number_rows_by_group
from sheetmill.schemas import DATE_FIELDS, ROW_KEY, SHEET_KEY, EMPLOYMENT_TERMS

RENDER_ORDER = ("work_date", "last_name", "first_name", "dob", *EMPLOYMENT_TERMS)


def format_field(field: str) -> Column:
    """Format a layout field as text from the canonical columns, converting dates to serials."""
    if field in NAME_STYLES:
        return compose_name("first_name", "last_name", field)
    value = date_to_serial(field) if field in DATE_FIELDS else F.col(field)
    return value.cast("string")


def map_to_layout_columns(field_expr: Callable[[str], Column]) -> dict[str, Column]:
    """Map each grid column to the value of the field that the row's ``unit`` stores in it."""
    by_cell = {}
    for layout in LAYOUTS:
        for field, cell in layout.cells.items():
            by_cell.setdefault(cell, {})[layout.unit] = field_expr(field)
    return {cell: switch("unit", by_unit) for cell, by_unit in by_cell.items()}


def render_sheets(ledger: DataFrame) -> DataFrame:
    """Render workbooks with standard names as a grid: a header per sheet, then renumbered rows."""
    unit_rows = (
        ledger.drop("row_id")
        .withColumn("unit", path_unit("filepath"))
        .filter("unit IS NOT NULL")
    )
    # Duplicate each sheet's first row to generate the header row.
    numbered = number_rows_by_group(
        unit_rows, SHEET_KEY, RENDER_ORDER, "row_id"
    ).withColumn(
        "row_num",
        F.expr("explode(sequence(if(row_id = 1, 1, row_id + 1), row_id + 1))"),
    )
    is_header = numbered["row_num"] == 1
    cells = map_to_layout_columns(
        lambda f: F.when(is_header, printed_name(f)).otherwise(format_field(f))
    )
    return numbered.withColumns(cells).select(*ROW_KEY, *cells)
