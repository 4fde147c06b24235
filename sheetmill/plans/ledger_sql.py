"""Reference SQL for the queries in :mod:`sheetmill.plans.ledger`."""

from sheetmill.plans.roster_sql import expand_spells_sql
from sheetmill.plans.shared_sql import (
    FOLDER,
    HAS_STANDARD_NAME,
    LAYOUTS,
    LEDGER_COLUMNS,
    PERSON_KEY,
    PERSON_DAY_KEY,
    EMPLOYMENT_TYPES,
    connected_components,
    first_per_key,
    number,
    period_columns,
    null_safe_equals,
)

_TERMS = "emp_start, emp_type, hourly_rate, job_position"
_DEDUPE_ORDER = f"filepath, sheet, {number('row_id')}, row_id, {_TERMS}"
_DATED_ROWS = "(FROM pay_ledger WHERE work_date IS NOT NULL)"
_DEDUPED_DAYS = first_per_key(_DATED_ROWS, PERSON_DAY_KEY, _DEDUPE_ORDER)

DEDUPED_LEDGER = f"""
SELECT {LEDGER_COLUMNS}, count(*) OVER (PARTITION BY {PERSON_DAY_KEY}) AS n_copies
FROM pay_ledger
QUALIFY row_number() OVER (PARTITION BY {PERSON_DAY_KEY} ORDER BY {_DEDUPE_ORDER}) = 1
"""

PERSON_DIRECTORY = f"""
SELECT person.*, {_TERMS}
FROM (
    SELECT
        {PERSON_KEY}, min(work_date) AS first_day, max(work_date) AS last_day,
        count(DISTINCT work_date) AS n_days, count(DISTINCT filepath) AS n_workbooks
    FROM {_DATED_ROWS} GROUP BY ALL
) person
JOIN {_DEDUPED_DAYS} latest ON {null_safe_equals("person", "latest", PERSON_KEY)} AND work_date = last_day
"""

REBUILT_SPELLS = f"""
WITH days AS (
    SELECT *, work_date - row_number() OVER (PARTITION BY {PERSON_KEY} ORDER BY work_date)::int AS run
    FROM (SELECT DISTINCT {PERSON_DAY_KEY} FROM {_DATED_ROWS})
), runs AS (
    SELECT {PERSON_KEY}, min(work_date) AS first_day, max(work_date) AS last_day, count(*) AS n_days
    FROM days GROUP BY {PERSON_KEY}, run
)
SELECT
    {PERSON_KEY}, (row_number() OVER in_order)::int AS spell_no, first_day, last_day,
    n_days::int AS n_days, (first_day - lag(last_day) OVER in_order - 1)::int AS gap_days
FROM runs WINDOW in_order AS (PARTITION BY {PERSON_KEY} ORDER BY first_day)
"""

RATE_HISTORY = f"""
WITH priced AS (
    SELECT {PERSON_DAY_KEY}, {number("hourly_rate")} AS rate, emp_type, job_position
    FROM {_DEDUPED_DAYS} WHERE rate IS NOT NULL
), compared AS (
    SELECT *, (rate, emp_type, job_position) IS DISTINCT FROM
        lag((rate, emp_type, job_position)) OVER (PARTITION BY {PERSON_KEY} ORDER BY work_date)
        AS is_new
    FROM priced
), numbered AS (
    SELECT *, count_if(is_new) OVER (PARTITION BY {PERSON_KEY} ORDER BY work_date) AS version
    FROM compared
)
SELECT
    {PERSON_KEY}, min(work_date) AS valid_from,
    lead(min(work_date)) OVER (PARTITION BY {PERSON_KEY} ORDER BY version) - 1 AS valid_to,
    rate AS hourly_rate, emp_type, job_position, count(*) AS n_days
FROM numbered GROUP BY {PERSON_KEY}, version, rate, emp_type, job_position
"""

PAY_TOTALS = f"""
SELECT
    unit, {period_columns()}, emp_type, count(*) AS person_days, count(DISTINCT ({PERSON_KEY})) AS n_people,
    count(*) - count({number("hourly_rate")}) AS unpriced_days,
    8 * sum({number("hourly_rate")}) AS gross_pay
FROM {_DEDUPED_DAYS} LEFT JOIN {LAYOUTS} ON {HAS_STANDARD_NAME}
GROUP BY ALL
"""

ALL_PERIOD_COUNTS = f"""
WITH counts AS (
    SELECT {FOLDER} AS folder, unit, {period_columns()}, count(*) AS n, count(DISTINCT ({PERSON_KEY})) AS people
    FROM {_DATED_ROWS} JOIN {LAYOUTS} ON {HAS_STANDARD_NAME} GROUP BY ALL
)
SELECT folder, unit, pay_year, fortnight, coalesce(n, 0) AS n_rows, coalesce(people, 0) AS n_people
FROM (
    FROM (SELECT DISTINCT folder FROM counts), (SELECT DISTINCT unit FROM counts),
        (SELECT DISTINCT pay_year FROM counts), (SELECT DISTINCT fortnight FROM counts)
)
LEFT JOIN counts USING (folder, unit, pay_year, fortnight)
"""

RATE_OUTLIERS = f"""
SELECT {LEDGER_COLUMNS}, median(rate) OVER (PARTITION BY job_position, emp_type) AS median_rate
FROM (SELECT *, {number("hourly_rate")} AS rate FROM pay_ledger)
QUALIFY rate > 5 * median_rate OR rate < median_rate / 5
"""

RATE_MISMATCHES = f"""
WITH compared AS (
    SELECT DISTINCT ON ({PERSON_DAY_KEY})
        spell_id, {PERSON_DAY_KEY}, spell.hourly_rate AS roster_rate,
        {number("paid.hourly_rate")} AS paid_rate
    FROM {_DEDUPED_DAYS} paid JOIN {expand_spells_sql("roster")} spell USING ({PERSON_DAY_KEY}, emp_start)
    WHERE NOT isnan(spell.hourly_rate)
    ORDER BY abs(paid_rate - roster_rate), spell_id
)
SELECT
    spell_id, {PERSON_KEY}, roster_rate, paid_rate, count(*) AS n_days,
    min(work_date) AS first_day, max(work_date) AS last_day,
    sum(8 * (paid_rate - roster_rate)) AS overpaid
FROM compared WHERE abs(paid_rate - roster_rate) > 0.01
GROUP BY ALL
"""

WORKBOOK_GROUPS = f"""
WITH links AS MATERIALIZED (
    SELECT DISTINCT a.filepath AS node, b.filepath AS other
    FROM pay_ledger a JOIN pay_ledger b USING ({PERSON_DAY_KEY}) WHERE a.filepath != b.filepath
)
SELECT
    node AS filepath, root AS group_path, count(*) OVER (PARTITION BY root) AS group_size,
    (SELECT count(*) FROM links WHERE links.node = grouped.node) AS n_linked
FROM {connected_components("links", "(SELECT DISTINCT filepath AS node FROM pay_ledger)")} grouped
"""

RENDERED_SHEETS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY filepath, sheet ORDER BY work_date, last_name, first_name, dob, {_TERMS}
    ) AS place
    FROM pay_ledger JOIN {LAYOUTS} ON {HAS_STANDARD_NAME}
), texts AS (
    SELECT filepath, sheet, place + 1 AS row_num, fields, MAP {{
        'row_id': place::text,
        'first_name': first_name,
        'last_name': last_name,
        'full_name': [last_name || ', ' || first_name, first_name || ' ' || last_name][layout],
        'dob': (dob - DATE '1899-12-30')::text,
        'emp_start': (emp_start - DATE '1899-12-30')::text,
        'work_date': (work_date - DATE '1899-12-30')::text,
        'emp_type': emp_type,
        'hourly_rate': hourly_rate,
        'job_position': job_position
    }} AS text_of
    FROM numbered
), lines AS (
    SELECT filepath, sheet, row_num, [text_of[x] FOR x IN fields] AS cells FROM texts
    UNION ALL
    SELECT DISTINCT filepath, sheet, 1, [regexp_replace(x, '^(work|job)_', '') FOR x IN fields]
    FROM numbered
)
SELECT
    filepath, sheet, row_num,
    {", ".join(f"cells[{index}] AS {letter}" for index, letter in enumerate("abcdefghi", 1))}
FROM lines
"""

RANKED_LEDGER = f"SELECT {LEDGER_COLUMNS}, rank() OVER (ORDER BY {PERSON_DAY_KEY}) AS sort_rank FROM pay_ledger"

REISSUED_SHEETS = f"""
SELECT
    folder || '/' || file_prefix || pay_year || '.xlsx' AS filepath,
    sheet_prefix || fortnight AS sheet,
    count(*) AS rows_written,
    count(*) FILTER (list_contains({EMPLOYMENT_TYPES}, emp_type)) AS records_read,
    min(work_date) AS first_day, max(work_date) AS last_day
FROM (
    SELECT {FOLDER} AS folder, file_prefix, sheet_prefix, {period_columns()}, work_date, emp_type
    FROM {_DEDUPED_DAYS} JOIN {LAYOUTS} ON {HAS_STANDARD_NAME}
)
GROUP BY ALL
"""
