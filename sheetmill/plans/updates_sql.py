"""Reference SQL for the queries in :mod:`sheetmill.plans.updates`."""

from sheetmill.plans.shared_sql import (
    FEED,
    FEED_RECORDS,
    DEDUPED_RECORDS,
    LEDGER_COLUMNS,
    PERSON_DAY_KEY,
    RECORD_KEY,
    first_per_key,
    with_header_type,
    extract_records,
    null_safe_equals,
    with_typed_dates,
)

EXTENDED_LEDGER = f"""
SELECT {LEDGER_COLUMNS}, false AS inserted FROM pay_ledger
UNION ALL
SELECT {LEDGER_COLUMNS}, true FROM {first_per_key(with_typed_dates(FEED_RECORDS), PERSON_DAY_KEY, f"delivery_id, {RECORD_KEY}")} late
WHERE NOT EXISTS (FROM pay_ledger WHERE {null_safe_equals("pay_ledger", "late", PERSON_DAY_KEY)})
"""

_COMPLETE_KEY_RECORDS = f"""(
    FROM {with_typed_dates(FEED_RECORDS)}
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL
        AND work_date IS NOT NULL
)"""

UPSERTED_LEDGER = f"""(
    WITH winners AS {first_per_key(_COMPLETE_KEY_RECORDS, PERSON_DAY_KEY, f"delivery_id DESC, {RECORD_KEY}")}
    SELECT {LEDGER_COLUMNS}, delivery_id, if(
        EXISTS (FROM pay_ledger WHERE {null_safe_equals("pay_ledger", "winners", PERSON_DAY_KEY)}),
        'updated', 'inserted'
    ) AS action
    FROM winners
    UNION ALL
    SELECT {LEDGER_COLUMNS}, NULL, 'kept' FROM pay_ledger ANTI JOIN winners USING ({PERSON_DAY_KEY})
)"""

CORRECTED_LEDGER = f"SELECT {LEDGER_COLUMNS}, action FROM {UPSERTED_LEDGER}"

LATEST_SHEETS = f"""
SELECT * FROM {FEED} QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY filepath, sheet)
"""

REFRESHED_GRID = f"""
({LATEST_SHEETS})
UNION ALL BY NAME
SELECT * FROM sheet_rows ANTI JOIN resent_rows USING (filepath, sheet)
"""

_REFRESHED_RECORDS = first_per_key(
    extract_records(with_header_type("refreshed")), PERSON_DAY_KEY, RECORD_KEY
)
_SELECT_WITH_RAW_DATES = "SELECT *, dob AS dob_text, work_date AS work_date_text FROM"
_RAW_PERSON_DAY_KEY = "first_name, last_name, dob_text, work_date_text"

PAYROLL_CHANGES = f"""
WITH refreshed AS MATERIALIZED ({REFRESHED_GRID}), earlier AS (
    SELECT dob_text, work_date_text, {LEDGER_COLUMNS} FROM {with_typed_dates(f"({_SELECT_WITH_RAW_DATES} {DEDUPED_RECORDS})")}
), later AS (
    SELECT dob_text, work_date_text, {LEDGER_COLUMNS} FROM {with_typed_dates(f"({_SELECT_WITH_RAW_DATES} {_REFRESHED_RECORDS})")}
)
SELECT
    if(EXISTS (FROM later WHERE {null_safe_equals("later", "gone", _RAW_PERSON_DAY_KEY)}), 'update_before', 'delete')
        AS change_kind,
    *
FROM (FROM earlier EXCEPT FROM later) gone
UNION ALL
SELECT
    if(EXISTS (FROM earlier WHERE {null_safe_equals("earlier", "come", _RAW_PERSON_DAY_KEY)}),
        'update_after', 'insert'),
    *
FROM (FROM later EXCEPT FROM earlier) come
"""

_VERSION_KEY = "filepath, sheet, delivery_id"

SHEET_CHANGES = f"""
WITH steps AS (
    SELECT *, lag(delivery_id) OVER (PARTITION BY filepath, sheet ORDER BY delivery_id) AS previous
    FROM (SELECT DISTINCT {_VERSION_KEY} FROM resent_rows)
    QUALIFY previous IS NOT NULL
), held AS (
    SELECT
        filepath, sheet, delivery_id AS version, [{PERSON_DAY_KEY}] AS key,
        [hourly_rate, emp_start, emp_type, job_position] AS terms
    FROM {first_per_key(FEED_RECORDS, f"{_VERSION_KEY}, {PERSON_DAY_KEY}", "row_num, layout")}
), sides AS (
    SELECT steps.*, version, key, terms FROM steps JOIN held USING (filepath, sheet)
)
SELECT
    {_VERSION_KEY}, key[1] AS first_name, key[2] AS last_name, key[3] AS dob_text,
    key[4] AS work_date_text, previous AS previous_delivery_id,
    CASE
        WHEN older.terms IS NULL THEN 'added' WHEN newer.terms IS NULL THEN 'removed' ELSE 'changed'
    END AS change_kind,
    older.terms[1] AS old_rate, newer.terms[1] AS new_rate
FROM (FROM sides WHERE version = previous) older
FULL JOIN (FROM sides WHERE version = delivery_id) newer USING ({_VERSION_KEY}, previous, key)
WHERE older.terms IS DISTINCT FROM newer.terms
"""
