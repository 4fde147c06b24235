"""Shared column lists and table schemas.

A *grid* holds spreadsheet rows as raw text: ``filepath``, ``sheet``, ``row_num``, the cells ``a``
to ``j`` and, optionally, ``overflow`` with the cells from column K on. A *record* is a grid row
that was recognised as payroll data. A *ledger* holds records with their dates parsed.
"""

CELL_COLUMNS = tuple("abcdefghij")
OVERFLOW_COLUMN = "overflow"

SHEET_KEY = ("filepath", "sheet")
DELIVERED_SHEET_KEY = ("delivery_id", *SHEET_KEY)
ROW_KEY = (*SHEET_KEY, "row_num")
RECORD_KEY = (*ROW_KEY, "layout")

PERSON_KEY = ("first_name", "last_name", "dob")
PERSON_DAY_KEY = (*PERSON_KEY, "work_date")
# Deduplication key for typed records under the standard rules.
RAW_PERSON_DAY_KEY = ("first_name", "last_name", "dob_text", "work_date_text")
PERIOD_KEY = ("pay_year", "fortnight")
EMPLOYMENT_TERMS = ("emp_start", "emp_type", "hourly_rate", "job_position")
DATE_FIELDS = ("dob", "emp_start", "work_date")
DATE_TEXT_COLUMNS = tuple(f"{field}_text" for field in DATE_FIELDS)
FIELDS = (
    "row_id",
    "first_name",
    "last_name",
    "dob",
    "emp_start",
    "work_date",
    "emp_type",
    "hourly_rate",
    "job_position",
)
LEDGER_COLUMNS = (*SHEET_KEY, *FIELDS)
CATEGORIES = ("department", "unit", "emp_type", "job_position")

_GRID_SCHEMA = "filepath string, sheet string, row_num bigint, " + ", ".join(
    f"{c} string" for c in CELL_COLUMNS
)

TABLE_SCHEMAS = {
    "sheet_rows": _GRID_SCHEMA,
    "resent_rows": f"delivery_id bigint, sent_at timestamp, received_at timestamp, {_GRID_SCHEMA}",
    "sheet_dumps": "filepath string, sheet string, row_num bigint, cells array<string>",
    "zip_archives": "archive_path string, modified_at timestamp, file_bytes binary",
    "workbook_files": "filepath string, modified_at timestamp, file_bytes binary",
    "pay_ledger": (
        "filepath string, sheet string, row_id string, first_name string, last_name string, "
        "dob date, emp_start date, work_date date, emp_type string, hourly_rate string, "
        "job_position string"
    ),
    "roster": (
        "spell_id bigint, office string, first_name string, last_name string, dob date, "
        "wage double, emp_start date, days_employed int, department string, unit string, "
        "emp_type string, job_position string"
    ),
    "roster_lines": "line_id bigint, source_file string, line_text string",
    "row_labels": (
        "filepath string, sheet string, row_num bigint, row_kind string, held_out boolean"
    ),
    "sheet_layouts": (
        "layout int, column_no int, header_text string, field_name string, unit string"
    ),
    "code_labels": "category string, code_no int, code_label string",
}
