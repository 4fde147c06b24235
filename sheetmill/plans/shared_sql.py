"""Shared SQL fragments for numbers, Excel serial dates, standard file names and records.

The reference SQL is implemented independently and shares no code with the Spark jobs, so a test
that compares the two checks both.
"""

PERSON_KEY = "first_name, last_name, dob"
PERSON_DAY_KEY = f"{PERSON_KEY}, work_date"
FIELDS = (
    f"row_id, {PERSON_KEY}, emp_start, work_date, emp_type, hourly_rate, job_position"
)
LEDGER_COLUMNS = f"filepath, sheet, {FIELDS}"
RECORD_KEY = "filepath, sheet, row_num, layout"
CELL_COLUMNS = "a, b, c, d, e, f, g, h, i, j"
AS_OF = "DATE '2024-12-31'"

# Valid values of ``emp_type``.
EMPLOYMENT_TYPES = "['CASUAL', 'CONTRACT', 'PART_TIME', 'FULL_TIME', 'TEMPORARY']"

# Each layout's unit, file and sheet name prefixes, header pattern and fields in column order.
LAYOUTS = """(VALUES
    (1, 'MELBOURNE', 'payroll_', 'period_', 'row_id%position',
     ['row_id', 'full_name', 'dob', 'emp_start', 'work_date', 'emp_type', 'hourly_rate',
      'job_position']),
    (2, 'SYDNEY', 'PAY ', 'fortnight-', 'row_id%emp_type',
     ['row_id', 'full_name', 'dob', 'work_date', 'job_position', 'hourly_rate', 'emp_start',
      'emp_type']),
    (3, 'BRISBANE', 'PAYROLL-', 'fn ', 'first_name%hourly_rate',
     ['first_name', 'last_name', 'dob', 'row_id', 'emp_start', 'work_date', 'job_position',
      'emp_type', 'hourly_rate'])
) AS layouts(layout, unit, file_prefix, sheet_prefix, pattern, fields)"""

# Join condition that matches a ``filepath`` with a standard file name to its layout.
HAS_STANDARD_NAME = r"regexp_full_match(split_part(filepath, '/', -1), file_prefix || '[0-9]{4}(_extra)?\.xlsx')"
FOLDER = "regexp_extract(filepath, '(?s)^(.*)/', 1)"


def number(column: str) -> str:
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?"
    is_number = f"regexp_full_match(trim({column}, ' '), '{pattern}')"
    return f"if({is_number}, try_cast({column} AS double), NULL)"


def serial_date(column: str, added: float = 0.5) -> str:
    serial = number(column)
    days = f"try_cast(floor({serial} + {added}) AS int)"
    return (
        f"CASE WHEN {serial} BETWEEN 0 AND 2958465 THEN DATE '1899-12-30' + {days} END"
    )


def with_typed_dates(records: str, added: float = 0.5) -> str:
    """Build a subquery that converts the three date columns from Excel serials to dates."""
    date_exprs = ", ".join(
        f"{serial_date(f, added)} AS {f}" for f in ("dob", "emp_start", "work_date")
    )
    return f"(SELECT * REPLACE ({date_exprs}) FROM {records})"


def period_columns(date_column: str = "work_date") -> str:
    return f"year({date_column})::int AS pay_year, (dayofyear({date_column}) // 14)::int AS fortnight"


def null_safe_equals(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two relations on the given columns."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split(", ")
    )


def with_header_type(grid: str) -> str:
    """Build a subquery that adds ``cells``, ``header_text`` and ``header_type`` to a grid."""
    return f"""(
        SELECT grid.*, layout AS header_type
        FROM (SELECT *, [{CELL_COLUMNS}] AS cells, concat_ws(',', {CELL_COLUMNS}) AS header_text FROM {grid}) grid
        LEFT JOIN {LAYOUTS} ON header_text LIKE pattern
    )"""


def cell_by_field(field: str) -> str:
    return f"cells[list_position(fields, '{field}')]"


def extract_records(
    rows: str, sheet_key: str = "filepath, sheet", governs: str = "<= r.row_num"
) -> str:
    """Build a subquery that extracts records from rows tagged with ``header_type``.

    A row is a record of a layout if that layout's ``emp_type`` cell holds a valid employment type
    and the sheet has a header of that layout whose ``row_num`` satisfies the ``governs`` predicate.
    """
    raw_fields = (
        "row_id",
        "full_name",
        "dob",
        "emp_start",
        "work_date",
        "emp_type",
        "hourly_rate",
    )
    return f"""(
        SELECT
            {sheet_key}, row_num, layout, cells, fields,
            {", ".join(f"{cell_by_field(field)} AS {field}" for field in (*raw_fields, "job_position"))},
            if(layout = 3, a, string_split(full_name, ' ')[3 - layout]) AS first_name,
            if(layout = 3, b, string_split(full_name, [',', ' '][layout])[layout]) AS last_name
        FROM {rows} r JOIN {LAYOUTS} ON list_contains({EMPLOYMENT_TYPES}, {cell_by_field("emp_type")})
        WHERE EXISTS (
            FROM {rows} header
            WHERE {null_safe_equals("header", "r", sheet_key)}
                AND header.header_type = layout AND header.row_num {governs}
        )
    )"""


def first_per_key(relation: str, key: str, order_by: str) -> str:
    return f"(SELECT DISTINCT ON ({key}) * FROM {relation} ORDER BY {order_by})"


def connected_components(edges: str, nodes: str) -> str:
    """Build a subquery that maps each ``node`` to ``root``, the smallest node in its component.

    ``edges`` must be symmetric.
    """
    return f"""(
        WITH RECURSIVE reach(node, root) AS (
            SELECT node, node FROM {nodes}
            UNION
            SELECT other, root FROM reach JOIN {edges} USING (node) WHERE root < other
        )
        SELECT node, min(root) AS root FROM reach GROUP BY node
    )"""


GRID_ROWS = with_header_type("sheet_rows")
GRID_RECORDS = extract_records(GRID_ROWS)
DEDUPED_RECORDS = first_per_key(GRID_RECORDS, PERSON_DAY_KEY, RECORD_KEY)

FEED = f"(SELECT DISTINCT filepath, sheet, row_num, {CELL_COLUMNS}, delivery_id FROM resent_rows)"
FEED_RECORDS = extract_records(with_header_type(FEED), "delivery_id, filepath, sheet")
