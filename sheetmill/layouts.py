"""The three payroll sheet templates used by the business units."""

from dataclasses import dataclass

from sheetmill.schemas import CELL_COLUMNS

# A row is a payroll record only if its employment type cell contains one of these values.
EMPLOYMENT_TYPES = ("CASUAL", "CONTRACT", "PART_TIME", "FULL_TIME", "TEMPORARY")

# Fields that hold a full name in one cell: "Last, First" and "First Last".
LAST_COMMA_FIRST = "last_comma_first"
FIRST_LAST = "first_last"
NAME_STYLES = (LAST_COMMA_FIRST, FIRST_LAST)

# Fields whose name in sheet headers and JSON files differs from their internal name.
_HEADER_BY_FIELD = {
    LAST_COMMA_FIRST: "full_name",
    FIRST_LAST: "full_name",
    "work_date": "date",
    "job_position": "position",
}


def printed_name(field: str) -> str:
    """Return the name used for a field in header rows and JSON objects."""
    return _HEADER_BY_FIELD.get(field, field)


@dataclass(frozen=True)
class Layout:
    """A business unit's template: workbook and sheet name prefixes, and fields in column order."""

    number: int
    unit: str
    workbook_prefix: str
    sheet_prefix: str
    fields: tuple[str, ...]

    @property
    def headers(self) -> tuple[str, ...]:
        """The column names in the header row."""
        return tuple(printed_name(field) for field in self.fields)

    @property
    def cells(self) -> dict[str, str]:
        """A mapping from each field to its grid column."""
        return dict(zip(self.fields, CELL_COLUMNS))

    @property
    def name_style(self) -> str | None:
        """The full-name field, or None if the layout has no such field."""
        return next((field for field in self.fields if field in NAME_STYLES), None)


LAYOUTS = (
    Layout(
        number=1,
        unit="MELBOURNE",
        workbook_prefix="payroll_",
        sheet_prefix="period_",
        fields=(
            "row_id",
            LAST_COMMA_FIRST,
            "dob",
            "emp_start",
            "work_date",
            "emp_type",
            "hourly_rate",
            "job_position",
        ),
    ),
    Layout(
        number=2,
        unit="SYDNEY",
        workbook_prefix="PAY ",
        sheet_prefix="fortnight-",
        fields=(
            "row_id",
            FIRST_LAST,
            "dob",
            "work_date",
            "job_position",
            "hourly_rate",
            "emp_start",
            "emp_type",
        ),
    ),
    Layout(
        number=3,
        unit="BRISBANE",
        workbook_prefix="PAYROLL-",
        sheet_prefix="fn ",
        fields=(
            "first_name",
            "last_name",
            "dob",
            "row_id",
            "emp_start",
            "work_date",
            "job_position",
            "emp_type",
            "hourly_rate",
        ),
    ),
)

UNITS = tuple(layout.unit for layout in LAYOUTS)
HEADER_NAMES = tuple(
    dict.fromkeys(name for layout in LAYOUTS for name in layout.headers)
)
