"""Reference SQL for the queries in :mod:`sheetmill.plans.audits`."""

from sheetmill.plans.payroll_sql import LENIENT_PAYROLL, PAYROLL, TABLE_SEGMENTS
from sheetmill.plans.shared_sql import (
    FIELDS,
    FOLDER,
    GRID_RECORDS,
    GRID_ROWS,
    HAS_STANDARD_NAME,
    DEDUPED_RECORDS,
    LAYOUTS,
    LEDGER_COLUMNS,
    PERSON_DAY_KEY,
    RECORD_KEY,
    EMPLOYMENT_TYPES,
    cell_by_field,
    number,
    period_columns,
    null_safe_equals,
    serial_date,
    with_typed_dates,
)

_TERMS = ("emp_start", "emp_type", "hourly_rate", "job_position")

PARSED_NAMES = rf"""
SELECT
    filepath, sheet, {FOLDER} AS folder, unit,
    try_cast(split_part(filepath, '/', -1)[len(file_prefix) + 1:][:4] AS int) AS file_year,
    if(unit IS NULL, NULL, ends_with(filepath, '_extra.xlsx')) AS is_extra,
    CASE WHEN regexp_full_match(sheet, sheet_prefix || '([01]?[0-9]|2[0-6])')
        THEN sheet[len(sheet_prefix) + 1:]::int
    END AS sheet_fortnight,
    n_rows
FROM (SELECT filepath, sheet, count(*) AS n_rows FROM sheet_rows GROUP BY ALL)
LEFT JOIN {LAYOUTS} ON {HAS_STANDARD_NAME}
"""

MISFILED_RECORDS = f"""
SELECT
    {RECORD_KEY}, work_date, {period_columns()}, file_year, sheet_fortnight,
    27 * (file_year - pay_year) + sheet_fortnight - fortnight AS periods_late
FROM {with_typed_dates(GRID_RECORDS)} JOIN ({PARSED_NAMES}) USING (filepath, sheet)
WHERE sheet_fortnight IS NOT NULL AND (pay_year != file_year OR fortnight != sheet_fortnight)
"""

_FIELD_NAME = (
    "CASE x WHEN 'date' THEN 'work_date' WHEN 'position' THEN 'job_position' ELSE x END"
)
_HEADER_NAMES = """[
    'row_id', 'full_name', 'first_name', 'last_name', 'dob', 'emp_start', 'date', 'emp_type',
    'hourly_rate', 'position'
]"""
_DIRECT_FIELDS = ("row_id", "full_name", "dob", "work_date", *_TERMS)

RECOVERED_ORPHAN_RECORDS = f"""
WITH leftovers AS (
    SELECT
        filepath, sheet, row_num, cells,
        [translate(lower(trim(x, ' ')), ' -', '__') FOR x IN cells] AS names
    FROM {GRID_ROWS} ANTI JOIN {GRID_RECORDS} USING (filepath, sheet, row_num)
), headers AS (
    SELECT filepath, sheet, row_num, [{_FIELD_NAME} FOR x IN names] AS header
    FROM leftovers WHERE len(list_intersect(names, {_HEADER_NAMES})) >= 3
), governed AS (
    SELECT * EXCLUDE (fields, layout), coalesce(header, fields) AS fields
    FROM leftovers ASOF LEFT JOIN headers USING (filepath, sheet, row_num)
    JOIN ({PARSED_NAMES}) USING (filepath, sheet) JOIN {LAYOUTS} USING (unit)
), texts AS (
    SELECT
        filepath, sheet, row_num, header, file_year, sheet_fortnight,
        (SELECT layout FROM {LAYOUTS} WHERE fields = governed.fields[:len(fields)]) AS layout,
        {", ".join(f"{cell_by_field(field)} AS {field}" for field in _DIRECT_FIELDS)},
        if(contains(full_name, ','), 2, 1) AS first_place,
        coalesce({cell_by_field("first_name")}, string_split(full_name, ' ')[first_place]) AS first_name,
        coalesce(
            {cell_by_field("last_name")}, string_split(full_name, [' ', ','][first_place])[3 - first_place]
        ) AS last_name
    FROM governed
)
SELECT {RECORD_KEY}, {FIELDS} FROM {with_typed_dates("texts")}
WHERE list_contains({EMPLOYMENT_TYPES}, emp_type)
    AND year(work_date) = file_year AND dayofyear(work_date) // 14 = sheet_fortnight
    AND (
        header IS NOT NULL
        OR dob < emp_start AND emp_start <= work_date
            AND {number("row_id")} + {number("hourly_rate")} IS NOT NULL
            AND first_name || last_name || job_position IS NOT NULL
            AND coalesce({number("first_name")}, {number("last_name")}) IS NULL
            AND {number("job_position")} IS NULL
    )
"""

MISSING_SHEETS = f"""
WITH expected AS (
    SELECT filepath, unnest(range(27))::int AS fortnight, sheet_prefix
    FROM (SELECT DISTINCT filepath FROM sheet_rows) JOIN {LAYOUTS} ON {HAS_STANDARD_NAME}
    WHERE NOT ends_with(filepath, '_extra.xlsx')
), named AS (
    SELECT filepath, fortnight, sheet_prefix || fortnight AS sheet FROM expected
), yielding AS (
    SELECT DISTINCT [filepath, sheet] FROM {GRID_RECORDS}
)
SELECT
    *,
    if([filepath, sheet] IN (SELECT [filepath, sheet] FROM sheet_rows), 'no_records', 'missing')
        AS status,
    [filepath[:-6] || '_extra.xlsx', sheet] IN (FROM yielding) AS in_extra
FROM named WHERE [filepath, sheet] NOT IN (FROM yielding)
"""

SERIAL_TEXTS = f"""
SELECT
    *, {serial_date("raw_text")} AS rounded_date, {serial_date("raw_text", 0)} AS truncated_date,
    CASE
        WHEN rounded_date IS NULL THEN 'invalid'
        WHEN {number("raw_text")} = floor({number("raw_text")}) THEN 'whole'
        ELSE 'fraction'
    END AS status
FROM (
    SELECT field_name, raw_text, count(*) AS n_cells
    FROM (UNPIVOT {GRID_RECORDS} ON dob, emp_start, work_date INTO NAME field_name VALUE raw_text)
    GROUP BY ALL
)
"""

NAME_SPLITS = f"""
WITH names AS (
    SELECT layout, full_name, count(*) AS n_records, first_name, last_name
    FROM {GRID_RECORDS} WHERE full_name IS NOT NULL GROUP BY ALL
), cut AS (
    SELECT *, string_split(trim(full_name, ' '), [',', ' '][layout]) AS pieces FROM names
), sides AS (
    SELECT * EXCLUDE (pieces), CASE
        WHEN len(pieces) = 1 THEN pieces
        WHEN layout = 1 THEN [array_to_string(pieces[:-2], ','), pieces[-1]]
        ELSE [pieces[1], array_to_string(pieces[2:], ' ')]
    END AS sides
    FROM cut
)
SELECT
    * EXCLUDE (sides),
    trim(sides[3 - layout], ' ') AS whole_first,
    trim(sides[layout], ' ') AS whole_last,
    first_name IS DISTINCT FROM whole_first OR last_name IS DISTINCT FROM whole_last AS differs
FROM sides
"""

FIELD_PROFILES = f"""
SELECT
    layout, field_name, count(*) AS n_records,
    count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (text != trim(text, ' ')) AS n_padded,
    count({number("text")}) AS n_numbers,
    count(DISTINCT text) AS n_distinct,
    min(length(text))::int AS min_length,
    max(length(text))::int AS max_length
FROM (SELECT layout, unnest(fields) AS field_name, unnest(cells) AS text FROM {GRID_RECORDS})
WHERE field_name IS NOT NULL
GROUP BY ALL
"""

_ROW_CLASSES = ("kept", "duplicate", "header", "blank", "orphan", "junk")

ROW_CLASS_COUNTS = f"""
WITH classes AS (
    SELECT filepath, sheet, CASE
        WHEN (filepath, sheet, row_num) IN (SELECT (filepath, sheet, row_num) FROM {DEDUPED_RECORDS})
            THEN 'kept'
        WHEN (filepath, sheet, row_num) IN (SELECT (filepath, sheet, row_num) FROM {GRID_RECORDS})
            THEN 'duplicate'
        WHEN header_type IS NOT NULL THEN 'header'
        WHEN list_count(cells) = 0 THEN 'blank'
        WHEN list_has_any(cells, {EMPLOYMENT_TYPES}) THEN 'orphan'
        ELSE 'junk'
    END AS class
    FROM {GRID_ROWS}
)
SELECT
    filepath, sheet, count(*) AS n_rows,
    {", ".join(f"count(*) FILTER (class = '{name}') AS n_{name}" for name in _ROW_CLASSES)}
FROM classes GROUP BY ALL
"""

RULE_SET_DIFFERENCES = f"""
SELECT {LEDGER_COLUMNS}, count(*) - count(sort_rank) AS n_standard, count(sort_rank) AS n_lenient
FROM (({PAYROLL}) UNION ALL BY NAME ({LENIENT_PAYROLL}))
GROUP BY ALL HAVING n_standard != n_lenient
"""

DUPLICATE_TABLES = f"""
WITH tables AS (
    SELECT
        filepath, sheet, header_row, count(*) AS n_records,
        list_sort(list([{PERSON_DAY_KEY}, {", ".join(_TERMS)}])) AS content
    FROM {GRID_RECORDS} JOIN ({TABLE_SEGMENTS}) USING (filepath, sheet, row_num)
    WHERE layout = header_type AND row_num > header_row
    GROUP BY filepath, sheet, header_row
)
SELECT
    * EXCLUDE (content),
    first(filepath) OVER copies AS original_filepath,
    first(sheet) OVER copies AS original_sheet,
    first(header_row) OVER copies AS original_header_row
FROM tables
WINDOW copies AS (PARTITION BY content ORDER BY filepath, sheet, header_row)
QUALIFY row_number() OVER copies > 1
"""

_DIFFERING_TERMS = ", ".join(
    f"if(count(DISTINCT [{field}]) > 1, '{field}', NULL)" for field in _TERMS
)

CONFLICTING_DUPLICATES = f"""
SELECT
    first_name, last_name, dob AS dob_text, work_date AS work_date_text,
    count(*) AS n_records,
    count(DISTINCT [{", ".join(_TERMS)}]) AS n_versions,
    concat_ws(',', {_DIFFERING_TERMS}) AS differing_fields,
    first(filepath ORDER BY {RECORD_KEY}) AS kept_filepath,
    first(sheet ORDER BY {RECORD_KEY}) AS kept_sheet,
    first(row_num ORDER BY {RECORD_KEY}) AS kept_row_num
FROM {GRID_RECORDS}
GROUP BY {PERSON_DAY_KEY} HAVING n_versions > 1
"""

SIMILAR_SHEETS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY filepath, sheet) AS size
    FROM (SELECT DISTINCT filepath, sheet, {PERSON_DAY_KEY} FROM {GRID_RECORDS})
)
SELECT
    a.filepath AS filepath_a, a.sheet AS sheet_a, b.filepath AS filepath_b, b.sheet AS sheet_b,
    count(*) AS n_shared,
    count(*) / (min(a.size + b.size) - count(*)) AS similarity
FROM members a
JOIN members b ON {null_safe_equals("a", "b", PERSON_DAY_KEY)} AND [a.filepath, a.sheet] < [b.filepath, b.sheet]
GROUP BY ALL HAVING similarity >= 0.8
"""
