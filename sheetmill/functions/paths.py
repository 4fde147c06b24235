"""Parse file paths and sheet names, and build them from a unit's naming templates.

A *standard name* consists of a unit's workbook prefix, a four-digit year, an optional ``_extra``,
and ``.xlsx``. Functions that parse standard names return null for any other name.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName, as_column, first_match, switch
from sheetmill.functions.periods import FORTNIGHTS_PER_YEAR
from sheetmill.layouts import LAYOUTS

WORKBOOK_SUFFIX = ".xlsx"
SUPPLEMENT_SUFFIX = "_extra.xlsx"

_PREFIX_PATTERN = "|".join(re.escape(layout.workbook_prefix) for layout in LAYOUTS)
_WORKBOOK_NAME_PATTERN = rf"\A({_PREFIX_PATTERN})([0-9]{{4}})(?:_extra)?\.xlsx\z"


def is_workbook_name(path: ColumnOrName) -> Column:
    return as_column(path).endswith(WORKBOOK_SUFFIX)


def base_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_of(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash; empty if there is no slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def stem_of(path: ColumnOrName) -> Column:
    """Return the base name without its extension. Leading dots are not extension separators."""
    return F.regexp_replace(base_name(path), r"(?s)\A(\.*[^.].*)\.[^.]*\z", "$1")


def path_unit(path: ColumnOrName) -> Column:
    """Look up the unit from the prefix of a standard name."""
    map_args = [
        F.lit(value)
        for layout in LAYOUTS
        for value in (layout.workbook_prefix, layout.unit)
    ]
    prefix = F.regexp_extract(base_name(path), _WORKBOOK_NAME_PATTERN, 1)
    return F.try_element_at(F.create_map(*map_args), prefix)


def path_year(path: ColumnOrName) -> Column:
    """Extract the year from a standard name."""
    return F.regexp_extract(base_name(path), _WORKBOOK_NAME_PATTERN, 2).try_cast("int")


def path_is_extra(path: ColumnOrName) -> Column:
    """Check whether a standard name identifies a supplement to the yearly workbook."""
    return F.when(
        base_name(path).rlike(_WORKBOOK_NAME_PATTERN),
        as_column(path).endswith(SUPPLEMENT_SUFFIX),
    )


def base_workbook_path(path: ColumnOrName) -> Column:
    """Map a supplement's path to that of its base workbook, leaving other paths unchanged."""
    return F.regexp_replace(path, rf"{re.escape(SUPPLEMENT_SUFFIX)}\z", WORKBOOK_SUFFIX)


def parse_sheet_fortnight(sheet: ColumnOrName, unit: ColumnOrName) -> Column:
    """Extract the fortnight from a sheet name; null unless it matches the unit's template."""
    sheet, unit = as_column(sheet), as_column(unit)
    cases = []
    for layout in LAYOUTS:
        matches_template = sheet.rlike(
            rf"\A{re.escape(layout.sheet_prefix)}[0-9]{{1,2}}\z"
        )
        fortnight = F.substring(sheet, len(layout.sheet_prefix) + 1, 2).try_cast("int")
        cases.append(
            (
                matches_template
                & (unit == layout.unit)
                & (fortnight < FORTNIGHTS_PER_YEAR),
                fortnight,
            )
        )
    return first_match(cases)


def workbook_path(
    folder: ColumnOrName, unit: ColumnOrName, year: ColumnOrName
) -> Column:
    """Build the workbook path for a unit and year."""
    prefix = switch(
        unit, {layout.unit: f"/{layout.workbook_prefix}" for layout in LAYOUTS}
    )
    return F.concat(
        folder, prefix, as_column(year).cast("string"), F.lit(WORKBOOK_SUFFIX)
    )


def sheet_name(unit: ColumnOrName, fortnight: ColumnOrName) -> Column:
    """Build the sheet name for a unit and fortnight."""
    prefix = switch(unit, {layout.unit: layout.sheet_prefix for layout in LAYOUTS})
    return F.concat(prefix, as_column(fortnight).cast("string"))
