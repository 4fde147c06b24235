"""Reference SQL for the queries in :mod:`sheetmill.plans.templates`."""

from sheetmill.plans.shared_sql import (
    GRID_ROWS,
    EMPLOYMENT_TYPES,
    cell_by_field,
    with_typed_dates,
)

_REGISTERED_HEADERS = f"""(
    SELECT filepath, sheet, row_num, min(layout) AS layout
    FROM (
        SELECT filepath, sheet, row_num, layout
        FROM {GRID_ROWS}
        JOIN (SELECT *, count(*) OVER (PARTITION BY layout) AS width FROM sheet_layouts) template
            ON cells[column_no] = template.header_text
        GROUP BY ALL HAVING count(*) = min(width) AND count(*) = min(list_count(cells))
    )
    GROUP BY ALL
)"""

_RAW_REGISTRY_RECORDS = f"""(
    SELECT
        r.filepath, r.sheet, r.row_num, layout, cells[places['row_id']] AS row_id,
        CASE
            WHEN places['last_comma_first'] > 0
                THEN string_split(cells[places['last_comma_first']], ' ')[2]
            WHEN places['first_last'] > 0 THEN string_split(cells[places['first_last']], ' ')[1]
            ELSE cells[places['first_name']]
        END AS first_name,
        CASE
            WHEN places['last_comma_first'] > 0
                THEN string_split(cells[places['last_comma_first']], ',')[1]
            WHEN places['first_last'] > 0 THEN string_split(cells[places['first_last']], ' ')[2]
            ELSE cells[places['last_name']]
        END AS last_name,
        cells[places['dob']] AS dob,
        cells[places['emp_start']] AS emp_start,
        cells[places['work_date']] AS work_date,
        cells[places['emp_type']] AS emp_type,
        cells[places['hourly_rate']] AS hourly_rate,
        cells[places['job_position']] AS job_position
    FROM {GRID_ROWS} r
    ASOF JOIN {_REGISTERED_HEADERS} header
        ON r.filepath = header.filepath AND r.sheet = header.sheet AND r.row_num >= header.row_num
    JOIN (
        SELECT layout, map_from_entries(list((field_name, column_no))) AS places
        FROM (SELECT layout, field_name, min(column_no) column_no FROM sheet_layouts GROUP BY ALL)
        GROUP BY layout
    ) USING (layout)
    WHERE r.row_num > header.row_num
)"""

RECORDS_BY_REGISTRY = f"FROM {with_typed_dates(_RAW_REGISTRY_RECORDS)} WHERE list_contains({EMPLOYMENT_TYPES}, emp_type)"

UNKNOWN_HEADERS = f"""
WITH lookalikes AS (
    SELECT filepath, sheet, row_num, header_text, header_type
    FROM (SELECT *, unnest(cells) AS text FROM {GRID_ROWS})
    WHERE translate(lower(trim(text, ' ')), ' -', '__') IN (SELECT header_text FROM sheet_layouts)
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT
    header_text, count(*) AS n_rows, count(DISTINCT (filepath, sheet)) AS n_sheets,
    min(filepath) AS first_filepath, header_type AS matched_layout
FROM lookalikes ANTI JOIN {_REGISTERED_HEADERS} USING (filepath, sheet, row_num)
GROUP BY ALL
"""

_NAMED_HEADERS = """(
    SELECT filepath, sheet, row_num, [replace(lower(trim(x, ' ')), ' ', '_') FOR x IN cells] fields
    FROM sheet_dumps WHERE list_has_all(fields, ['date', 'emp_type'])
)"""

_NAMED_RECORDS = f"""(
    SELECT
        r.filepath, r.sheet, r.row_num, {cell_by_field("row_id")} AS row_id,
        trim({cell_by_field("full_name")}, ' ') AS full_name,
        CASE
            WHEN NOT list_contains(fields, 'full_name') THEN {cell_by_field("first_name")}
            WHEN ',' IN full_name THEN trim(string_split(full_name, ',')[-1], ' ')
            ELSE string_split(full_name, ' ')[1]
        END AS first_name,
        CASE
            WHEN NOT list_contains(fields, 'full_name') THEN {cell_by_field("last_name")}
            WHEN ',' IN full_name THEN trim(regexp_replace(full_name, ',[^,]*$', ''), ' ')
            WHEN ' ' IN full_name THEN trim(regexp_replace(full_name, '^[^ ]*', ''), ' ')
        END AS last_name,
        {cell_by_field("dob")} AS dob,
        {cell_by_field("emp_start")} AS emp_start,
        {cell_by_field("date")} AS work_date,
        {cell_by_field("emp_type")} AS emp_type,
        {cell_by_field("hourly_rate")} AS hourly_rate,
        {cell_by_field("position")} AS job_position
    FROM sheet_dumps r
    ASOF JOIN {_NAMED_HEADERS} header
        ON r.filepath = header.filepath AND r.sheet = header.sheet AND r.row_num >= header.row_num
    WHERE r.row_num > header.row_num
)"""

RECORDS_BY_HEADER_NAMES = f"""
SELECT * EXCLUDE (full_name) FROM {with_typed_dates(_NAMED_RECORDS)} WHERE list_contains({EMPLOYMENT_TYPES}, emp_type)
"""

COLUMN_USAGE = """
WITH RECURSIVE usage AS (
    SELECT
        column_no::int AS column_no, count(DISTINCT (filepath, sheet)) AS n_sheets,
        count(text) AS n_filled, count(DISTINCT text) AS n_distinct
    FROM (SELECT *, unnest(cells) AS text, generate_subscripts(cells, 1) column_no FROM sheet_dumps)
    GROUP BY ALL
), spelling(column_no, rest, column_letter) AS (
    SELECT column_no, column_no, '' FROM usage
    UNION ALL
    SELECT column_no, (rest - 1) // 26, chr(65 + (rest - 1) % 26) || column_letter
    FROM spelling WHERE rest > 0
)
SELECT * EXCLUDE (rest) FROM spelling JOIN usage USING (column_no) WHERE rest = 0
"""
