"""Reference SQL for the final results of the queries in :mod:`sheetmill.plans.streams`."""

from sheetmill.plans.shared_sql import (
    FEED_RECORDS,
    FIELDS,
    LEDGER_COLUMNS,
    PERSON_KEY,
    PERSON_DAY_KEY,
    RECORD_KEY,
    period_columns,
    with_typed_dates,
)
from sheetmill.plans.updates_sql import UPSERTED_LEDGER

DELIVERED_RECORDS = (
    f"SELECT delivery_id, {RECORD_KEY}, {FIELDS} FROM {with_typed_dates(FEED_RECORDS)}"
)

LEDGER_BY_DELIVERY = f"SELECT {LEDGER_COLUMNS}, delivery_id FROM {UPSERTED_LEDGER}"

DAILY_INTAKE = """
SELECT
    make_timestamp(epoch_us(sent_at))::date AS sent_day,
    count(DISTINCT delivery_id) AS n_deliveries,
    count(*) AS n_rows,
    count(*) FILTER (delay > 24 * 60 * 60) AS late_rows,
    floor(max(delay))::bigint AS max_delay_seconds
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 delay FROM resent_rows)
GROUP BY ALL
"""

FORTNIGHT_TOTALS = f"""
SELECT
    {period_columns()}, count(*) AS n_rows, count(DISTINCT ({PERSON_DAY_KEY})) AS person_days,
    count(DISTINCT ({PERSON_KEY})) AS n_people, n_rows - person_days AS duplicate_rows
FROM pay_ledger WHERE work_date IS NOT NULL
GROUP BY pay_year, fortnight
"""
