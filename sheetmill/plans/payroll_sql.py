"""Reference SQL for the queries in :mod:`sheetmill.plans.payroll`."""

from sheetmill.plans.shared_sql import (
    CELL_COLUMNS,
    GRID_RECORDS,
    GRID_ROWS,
    DEDUPED_RECORDS,
    LAYOUTS,
    LEDGER_COLUMNS,
    PERSON_KEY,
    PERSON_DAY_KEY,
    RECORD_KEY,
    first_per_key,
    number,
    period_columns,
    extract_records,
    with_typed_dates,
)

PAYROLL = f"SELECT {LEDGER_COLUMNS} FROM {with_typed_dates(DEDUPED_RECORDS)}"

PAYROLL_ROW_COUNT = f"SELECT count(*) AS n_rows FROM {DEDUPED_RECORDS}"

_LENIENT_ROWS = f"""(
    SELECT sheet_rows.*, [{CELL_COLUMNS}] AS cells, header_type
    FROM sheet_rows
    LEFT JOIN (
        VALUES (1, 'row_id*position'), (2, 'row_id*emp_type'), (3, 'first_name*emp_type')
    ) AS patterns(header_type, pattern)
    ON array_to_string([coalesce(x, 'NA') FOR x IN [a, b, c, d, e, f, g, h]], ',') GLOB pattern
)"""
_LENIENT_RECORDS = f"""(
    SELECT * REPLACE (if(layout = 1 AND full_name = '', '', first_name) AS first_name)
    FROM {with_typed_dates(extract_records(_LENIENT_ROWS, governs="IS NOT NULL"), added=0)}
)"""

LENIENT_PAYROLL = f"""
SELECT {LEDGER_COLUMNS}, row_number() OVER (ORDER BY {PERSON_DAY_KEY}) AS sort_rank
FROM {first_per_key(_LENIENT_RECORDS, PERSON_DAY_KEY, RECORD_KEY)}
"""

QUARANTINED_RECORDS = f"""
WITH checked AS (
    SELECT {RECORD_KEY}, [x FOR x IN [
        ('first_name', raw.first_name, nullif(raw.first_name, '') IS NULL),
        ('last_name', raw.last_name, nullif(raw.last_name, '') IS NULL),
        ('dob', raw.dob, converted.dob IS NULL),
        ('emp_start', raw.emp_start, converted.emp_start IS NULL),
        ('work_date', raw.work_date, converted.work_date IS NULL),
        ('hourly_rate', raw.hourly_rate, {number("raw.hourly_rate")} IS NULL)
    ] IF x[3]] AS faults
    FROM {GRID_RECORDS} raw JOIN {with_typed_dates(GRID_RECORDS)} converted USING ({RECORD_KEY})
)
SELECT {RECORD_KEY}, faults[1][1] AS field_name, faults[1][2] AS raw_value, len(faults)::int AS n_faults
FROM checked WHERE len(faults) > 0
"""

PUBLISHED_PERIODS = f"""
SELECT
    unit, {period_columns()}, count(*) AS n_rows, count(DISTINCT ({PERSON_KEY})) AS n_people,
    min(work_date) AS first_day, max(work_date) AS last_day
FROM {with_typed_dates(DEDUPED_RECORDS)} JOIN {LAYOUTS} USING (layout)
GROUP BY ALL
"""

HEADER_TYPES = (
    f"SELECT filepath, sheet, row_num, header_text, header_type FROM {GRID_ROWS}"
)

TABLE_SEGMENTS = f"""
SELECT
    r.filepath, r.sheet, r.row_num,
    {", ".join(f"sum((above.header_type = {n})::int)::bigint AS row_group_{n}" for n in (1, 2, 3))},
    max(above.row_num) AS header_row,
    arg_max(above.header_type, above.row_num) AS header_type
FROM sheet_rows r
LEFT JOIN (FROM {GRID_ROWS} WHERE header_type IS NOT NULL) above
    ON above.filepath = r.filepath AND above.sheet = r.sheet AND above.row_num <= r.row_num
GROUP BY ALL
"""

HEADERS_PER_SHEET = f"""
SELECT
    filepath, sheet, count(*) AS n_rows,
    {", ".join(f"count(*) FILTER (header_type = {n}) AS headers_{n}" for n in (1, 2, 3))},
    first_header_row,
    sum((row_num < first_header_row)::int)::bigint AS rows_above,
    CASE
        WHEN count(DISTINCT header_type) > 1 THEN 'mixed'
        ELSE ['none', 'single', 'repeated'][least(count(header_type), 2) + 1]
    END AS shape
FROM (
    SELECT *, min(row_num) FILTER (header_type IS NOT NULL) OVER (PARTITION BY filepath, sheet)
        AS first_header_row
    FROM {GRID_ROWS}
)
GROUP BY filepath, sheet, first_header_row
"""

DISTINCT_RECORDS = f"SELECT DISTINCT {LEDGER_COLUMNS} FROM {GRID_RECORDS}"
