"""Reference SQL for the queries in :mod:`sheetmill.plans.roster`."""

from sheetmill.plans.shared_sql import (
    AS_OF,
    GRID_RECORDS,
    LAYOUTS,
    PERSON_KEY,
    PERSON_DAY_KEY,
    connected_components,
    period_columns,
    null_safe_equals,
    with_typed_dates,
)

_CATEGORIES = ("department", "unit", "emp_type", "job_position")


def expand_spells_sql(spells: str) -> str:
    """Build a subquery that explodes spells into daily rows with pay period and hourly rate."""
    return f"""(
        SELECT *, {period_columns()}, wage / 52 / 5 / 8 AS hourly_rate
        FROM (
            SELECT *, emp_start + length::int AS emp_end,
                emp_start + unnest(range(length + 1))::int AS work_date
            FROM (SELECT *, least(days_employed, {AS_OF} - emp_start) AS length FROM {spells})
            WHERE emp_start IS NOT NULL AND length >= 0
        )
    )"""


_DAYS = expand_spells_sql("roster")
_CALENDAR = f"""(
    SELECT min(emp_start) + unnest(range({AS_OF} - min(emp_start) + 1))::int AS work_date
    FROM roster
)"""

SPELL_DAYS = f"""
SELECT
    spell_id, work_date, first_name, last_name,
    format('{{}} {{}}', first_name, last_name) AS full_name_one,
    format('{{}}, {{}}', last_name, first_name) AS full_name_two,
    dob, hourly_rate, emp_start, emp_end, {", ".join(_CATEGORIES)}, fortnight, pay_year
FROM {_DAYS}
"""

PAY_CALENDAR = f"""
SELECT
    work_date, pay_year, dayofyear(work_date)::int AS day_of_year, fortnight,
    make_date(pay_year, 1, 1) + greatest(14 * fortnight - 1, 0) AS fortnight_start,
    least(make_date(pay_year, 1, 13) + 14 * fortnight, make_date(pay_year, 12, 31)) AS fortnight_end
FROM (SELECT *, {period_columns()} FROM {_CALENDAR})
"""

OVERLAPPING_SPELLS = f"""
SELECT
    a.spell_id AS spell_a, b.spell_id AS spell_b,
    min(work_date) AS overlap_start, max(work_date) AS overlap_end, count(*)::int AS overlap_days,
    {null_safe_equals("a", "b", "office")} AS same_office, {null_safe_equals("a", "b", "unit")} AS same_unit
FROM {_DAYS} a JOIN {_DAYS} b USING ({PERSON_DAY_KEY})
WHERE a.spell_id < b.spell_id
GROUP BY ALL
"""

DAILY_HEADCOUNT = f"""
SELECT
    grid.*, count(spell_id) AS n_spells,
    count(DISTINCT ({PERSON_KEY})) FILTER (spell_id IS NOT NULL) AS n_people,
    coalesce(sum(hourly_rate), 0) AS hourly_cost
FROM (FROM {_CALENDAR}, (SELECT DISTINCT unit FROM roster)) grid
LEFT JOIN {_DAYS} active ON {null_safe_equals("grid", "active", "work_date, unit")}
GROUP BY grid.work_date, grid.unit
"""

WAGE_COST_ROLLUP = f"""
SELECT
    (3 - bit_count(grouping(unit, department, pay_year)))::int AS detail_level,
    unit, department, pay_year, count(DISTINCT spell_id) AS n_spells, count(*) AS spell_days,
    coalesce(sum(wage / 52 / 5) FILTER (isodow(work_date) <= 5), 0) AS wage_cost
FROM {_DAYS}
GROUP BY ROLLUP (unit, department, pay_year) HAVING spell_days > 0
"""

TURNOVER = f"""
WITH periods AS (
    SELECT
        unit, pay_year, fortnight,
        count(*) FILTER (work_date = emp_start) AS starters,
        count(*) FILTER (work_date = emp_start AND emp_start > first_start) AS rehires,
        count(*) FILTER (work_date = emp_end AND emp_end < {AS_OF}) AS leavers
    FROM (SELECT *, min(emp_start) OVER (PARTITION BY {PERSON_KEY}) AS first_start FROM {_DAYS})
    GROUP BY ALL HAVING starters + leavers > 0
)
SELECT *, (sum(starters - leavers) OVER (PARTITION BY unit ORDER BY pay_year, fortnight))::bigint
    AS headcount
FROM periods
"""

RECONCILIATION = f"""
WITH days AS (
    SELECT {PERSON_DAY_KEY}, count(spell_id) > 0 AS is_expected, count(layout) > 0 AS is_paid
    FROM (
        SELECT {PERSON_DAY_KEY}, spell_id FROM {_DAYS}
        UNION ALL BY NAME
        SELECT {PERSON_DAY_KEY}, layout FROM {with_typed_dates(GRID_RECORDS)}
    )
    WHERE work_date BETWEEN DATE '2023-01-01' AND {AS_OF}
    GROUP BY ALL
)
SELECT
    {PERSON_KEY},
    count(*) FILTER (is_expected) AS expected_days,
    count(*) FILTER (is_paid) AS paid_days,
    count(*) FILTER (NOT is_paid) AS missing_days,
    count(*) FILTER (NOT is_expected) AS unexpected_days,
    min(work_date) FILTER (is_expected != is_paid) AS first_difference
FROM days GROUP BY ALL HAVING missing_days + unexpected_days > 0
"""

PERSON_CLUSTERS = f"""
WITH spelled AS (
    SELECT spell_id, dob, lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')) AS name
    FROM roster
), shortened AS (
    SELECT *, [name[:n] || name[n + 2:] FOR n IN range(length(name))] AS shorter FROM spelled
), links AS MATERIALIZED (
    SELECT a.spell_id AS node, b.spell_id AS other
    FROM shortened a JOIN shortened b USING (dob)
    WHERE list_contains(a.shorter, b.name) OR list_contains(b.shorter, a.name)
        OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shorter, b.shorter)])
    UNION
    SELECT a.spell_id, b.spell_id FROM spelled a JOIN spelled b USING (name)
    WHERE abs(a.dob - b.dob) = 1
)
SELECT node AS spell_id, root AS person_id, count(*) OVER (PARTITION BY root) AS cluster_size
FROM {connected_components("links", "(SELECT spell_id AS node FROM roster)")}
"""

_CODES = ", ".join(
    f"(SELECT min(code_no) FROM code_labels WHERE category = '{c}' AND code_label = {c}) {c}_code"
    for c in _CATEGORIES
)
_UNKNOWN_FIELDS = ", ".join(
    f"if({c} IS NOT NULL AND {c}_code IS NULL, '{c}', NULL)" for c in _CATEGORIES
)

CATEGORY_CODES = f"""
SELECT spell_id, COLUMNS('_code$'), concat_ws(',', {_UNKNOWN_FIELDS}) AS unknown_fields
FROM (SELECT *, {_CODES} FROM roster)
"""

EXPORTED_ROSTER = (
    "SELECT * REPLACE (if(isfinite(wage), wage, NULL) AS wage) FROM roster"
)

EXPORTED_SHEETS = f"""
WITH days AS (
    FROM {_DAYS} JOIN {LAYOUTS} USING (unit)
), sheets AS (
    FROM (SELECT DISTINCT office, unit, file_prefix, sheet_prefix FROM days)
    JOIN (SELECT DISTINCT office, pay_year FROM days) USING (office)
    JOIN (
        SELECT DISTINCT office, fortnight,
            dense_rank() OVER (PARTITION BY office ORDER BY fortnight) AS sheet_no
        FROM days
    ) USING (office)
)
SELECT
    office || '/' || sheets.file_prefix || pay_year || '.xlsx' AS filepath,
    sheets.sheet_prefix || fortnight AS sheet,
    sheet_no::int AS sheet_no, count(spell_id) AS data_rows,
    min(work_date) AS first_day, max(work_date) AS last_day, sum(hourly_rate) AS rate_sum
FROM sheets LEFT JOIN days USING (office, unit, pay_year, fortnight)
GROUP BY ALL
"""
