"""Parse metadata from workbook and sheet names, and validate sheet contents against it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import paths
from sheetmill.functions.cells import cell_name, is_employment_type, row_cells
from sheetmill.functions.columns import first_match, switch
from sheetmill.functions.names import split_name
from sheetmill.functions.numbers import is_number, serial_to_date
from sheetmill.functions.periods import FORTNIGHTS_PER_YEAR, period_columns
from sheetmill.layouts import (
    EMPLOYMENT_TYPES,
    FIRST_LAST,
    LAST_COMMA_FIRST,
    LAYOUTS,
    HEADER_NAMES,
    printed_name,
)
from sheetmill.operators.headers import (
    first_header_aggs,
    header_layout,
    with_nearest_header,
)
from sheetmill.operators.partitioning import with_column_evaluated_once
from sheetmill.operators.records import (
    classify_rows,
    convert_dates,
    find_records,
    has_type_marker,
)
from sheetmill.operators.templates import MIN_KNOWN_NAMES
from sheetmill.schemas import FIELDS, RECORD_KEY, ROW_KEY, SHEET_KEY
from sheetmill.storage.scratch import checkpoint


def with_filename_period(df: DataFrame) -> DataFrame:
    """Add ``unit``, ``file_year`` and ``sheet_fortnight``, parsed from the path and sheet name."""
    parsed = df.withColumns(
        {"unit": paths.path_unit("filepath"), "file_year": paths.path_year("filepath")}
    )
    return parsed.withColumn(
        "sheet_fortnight", paths.parse_sheet_fortnight("sheet", "unit")
    )


def parse_sheet_names(grid: DataFrame) -> DataFrame:
    """Return each sheet with its row count and the metadata parsed from its path and name."""
    sheets = grid.groupBy(*SHEET_KEY).agg(F.count("*").alias("n_rows"))
    return with_filename_period(sheets).select(
        *SHEET_KEY,
        paths.folder_of("filepath").alias("folder"),
        "unit",
        "file_year",
        paths.path_is_extra("filepath").alias("is_extra"),
        "sheet_fortnight",
        "n_rows",
    )


def find_misfiled_records(grid: DataFrame) -> DataFrame:
    """Return records dated outside their sheet's period; ``periods_late`` is negative if early."""
    dated = with_column_evaluated_once(
        find_records(grid), "work_date", serial_to_date("work_date")
    )
    offset_sql = (
        f"{FORTNIGHTS_PER_YEAR} * (file_year - pay_year) + sheet_fortnight - fortnight"
    )
    with_periods = with_filename_period(dated).withColumns(period_columns())
    return with_periods.selectExpr(
        *RECORD_KEY,
        "work_date",
        "pay_year",
        "fortnight",
        "file_year",
        "sheet_fortnight",
        f"{offset_sql} AS periods_late",
    ).filter("periods_late != 0")


def recover_orphan_records(grid: DataFrame) -> DataFrame:
    """Recover typed records from data rows whose header is missing or reformatted.

    Cells are mapped to fields by the column names in the nearest preceding header, ignoring case
    and spacing. A row is accepted only if it has a valid employment type and a work date in the
    period given by its file and sheet names. Without a header, the layout is inferred from the
    workbook's unit. That is only a guess, so stricter validation applies: both names and the
    position must be non-numeric, the row id and rate numeric, and the three dates in chronological
    order. ``layout`` is null if the column order matches no known layout.
    """
    cells = row_cells(grid)
    names = F.transform(
        cells, lambda cell: F.replace(cell_name(cell), F.lit("-"), F.lit("_"))
    )
    has_emp_type = F.arrays_overlap(cells, F.lit(list(EMPLOYMENT_TYPES)))
    is_header = (
        F.size(F.array_intersect("names", F.lit(list(HEADER_NAMES)))) >= MIN_KNOWN_NAMES
    )
    unmatched = classify_rows(grid).filter("array_max(layouts) IS NULL")
    unmatched = with_column_evaluated_once(unmatched, "names", names).filter(
        is_header | has_emp_type
    )
    candidates = checkpoint(unmatched.select(*ROW_KEY, "names", cells.alias("cells")))

    default_headers = switch(
        "unit", {layout.unit: F.lit(list(layout.headers)) for layout in LAYOUTS}
    )
    layout_number = first_match(
        (
            F.slice("names", 1, len(layout.headers)) == F.lit(list(layout.headers)),
            layout.number,
        )
        for layout in LAYOUTS
    )
    orphans = (
        with_filename_period(with_nearest_header(candidates, is_header, ["names"]))
        .withColumn("names", F.coalesce("header.names", default_headers))
        .withColumns({"layout": layout_number, **_fields_by_header_name()})
    )
    dated = convert_dates(orphans).withColumns(period_columns())
    in_period = F.expr("pay_year = file_year AND fortnight = sheet_fortnight")
    has_valid_fields = F.expr("dob < emp_start AND emp_start <= work_date")
    for field in ("row_id", "hourly_rate", "first_name", "last_name", "job_position"):
        has_valid_fields &= is_number(field) == (field in ("row_id", "hourly_rate"))
    is_valid = (
        is_employment_type("emp_type")
        & in_period
        & (F.isnotnull("header") | has_valid_fields)
    )
    return (
        with_column_evaluated_once(dated, "fits", is_valid)
        .filter("fits")
        .select(*RECORD_KEY, *FIELDS)
    )


def _fields_by_header_name() -> dict[str, Column]:
    """Map a row's ``cells`` to the canonical fields, using the column names in ``names``."""

    def get_cell(field: str) -> Column:
        return F.get(
            "cells", F.array_position("names", printed_name(field)).cast("int") - 1
        )

    fields = {field: get_cell(field) for field in FIELDS}
    full_name = get_cell(FIRST_LAST)
    name_parts = zip(
        split_name(full_name, LAST_COMMA_FIRST), split_name(full_name, FIRST_LAST)
    )
    for field, (comma_part, plain_part) in zip(("first_name", "last_name"), name_parts):
        name_part = F.when(full_name.contains(","), comma_part).otherwise(plain_part)
        fields[field] = F.coalesce(fields[field], name_part)
    return fields


def flag_sheets_with_records(grid: DataFrame) -> DataFrame:
    """Return each sheet with a ``has_records`` flag.

    A sheet has records if, for any layout, the last type marker is at or below the first header.
    Checking it this way avoids a join.
    """
    layout_has_records = [
        agg_fn(header_row) <= F.max(F.when(has_type_marker(layout), grid["row_num"]))
        for layout, (agg_fn, header_row) in zip(LAYOUTS, first_header_aggs().values())
    ]
    with_header_type = grid.withColumn("header_type", header_layout(grid))
    return with_header_type.groupBy(*SHEET_KEY).agg(
        F.greatest(F.lit(False), *layout_has_records).alias("has_records")
    )


def find_missing_sheets(grid: DataFrame) -> DataFrame:
    """Return the fortnights of each yearly workbook whose sheet is missing or has no records.

    ``in_extra`` is true if the workbook's ``_extra`` supplement has records for the fortnight.
    """
    has_expected_name = F.col("sheet") == paths.sheet_name("unit", "sheet_fortnight")
    sheets = with_filename_period(flag_sheets_with_records(grid)).select(
        paths.base_workbook_path("filepath").alias("filepath"),
        "unit",
        "has_records",
        paths.path_is_extra("filepath").alias("is_extra"),
        F.when(has_expected_name, F.expr("shiftleft(1, sheet_fortnight)"))
        .otherwise(0)
        .alias("bit"),
    )
    workbooks = sheets.groupBy("filepath", "unit").agg(
        F.expr("bit_or(bit) FILTER (WHERE NOT is_extra) AS present"),
        F.expr("bit_or(if(has_records AND NOT is_extra, bit, 0)) AS filled"),
        F.expr("bit_or(if(has_records AND is_extra, bit, 0)) AS supplemented"),
    )
    return (
        workbooks.filter("present IS NOT NULL")
        .withColumn(
            "fortnight", F.expr(f"explode(sequence(0, {FORTNIGHTS_PER_YEAR - 1}))")
        )
        .filter("getbit(filled, fortnight) = 0")
        .select(
            "filepath",
            "fortnight",
            paths.sheet_name("unit", "fortnight").alias("sheet"),
            F.expr(
                "if(getbit(present, fortnight) = 1, 'no_records', 'missing') AS status"
            ),
            F.expr("getbit(supplemented, fortnight) = 1 AS in_extra"),
        )
    )
