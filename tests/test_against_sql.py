"""Compare each query that can be expressed in SQL against its reference SQL, run in DuckDB."""

import pytest

from sheetmill.plans import (
    audits,
    audits_sql,
    ingest,
    ingest_sql,
    ledger,
    ledger_sql,
    payroll,
    payroll_sql,
    roster,
    roster_sql,
    streams,
    streams_sql,
    templates,
    templates_sql,
    updates,
    updates_sql,
)
from tests.support.comparing import assert_same_rows, run_duckdb_query
from tests.support.prefetch import prefetch_queries

REFERENCE_SQL = {
    payroll.payroll_normalise: payroll_sql.PAYROLL,
    payroll.payroll_row_count: payroll_sql.PAYROLL_ROW_COUNT,
    payroll.payroll_normalise_lenient: payroll_sql.LENIENT_PAYROLL,
    payroll.payroll_validate: payroll_sql.QUARANTINED_RECORDS,
    payroll.payroll_publish_partitioned: payroll_sql.PUBLISHED_PERIODS,
    payroll.header_detect: payroll_sql.HEADER_TYPES,
    payroll.table_segments: payroll_sql.TABLE_SEGMENTS,
    payroll.sheet_header_totals: payroll_sql.HEADERS_PER_SHEET,
    payroll.layout_records_union: payroll_sql.DISTINCT_RECORDS,
    ingest.workbook_file_listing: ingest_sql.FILE_INVENTORY,
    audits.file_name_parse: audits_sql.PARSED_NAMES,
    audits.misfiled_records: audits_sql.MISFILED_RECORDS,
    audits.stranded_records: audits_sql.RECOVERED_ORPHAN_RECORDS,
    audits.missing_sheets: audits_sql.MISSING_SHEETS,
    audits.serial_date_conversion: audits_sql.SERIAL_TEXTS,
    audits.full_name_split: audits_sql.NAME_SPLITS,
    audits.grid_column_profile: audits_sql.FIELD_PROFILES,
    audits.sheet_row_accounting: audits_sql.ROW_CLASS_COUNTS,
    audits.rule_set_diff: audits_sql.RULE_SET_DIFFERENCES,
    audits.duplicate_tables: audits_sql.DUPLICATE_TABLES,
    audits.duplicate_conflicts: audits_sql.CONFLICTING_DUPLICATES,
    audits.near_duplicate_sheets: audits_sql.SIMILAR_SHEETS,
    templates.registry_normalise: templates_sql.RECORDS_BY_REGISTRY,
    templates.unknown_header_report: templates_sql.UNKNOWN_HEADERS,
    templates.normalise_by_header_names: templates_sql.RECORDS_BY_HEADER_NAMES,
    templates.ragged_column_letters: templates_sql.COLUMN_USAGE,
    ledger.ledger_keep_first: ledger_sql.DEDUPED_LEDGER,
    ledger.person_directory: ledger_sql.PERSON_DIRECTORY,
    ledger.days_to_spells: ledger_sql.REBUILT_SPELLS,
    ledger.rate_history: ledger_sql.RATE_HISTORY,
    ledger.fortnight_pay_totals: ledger_sql.PAY_TOTALS,
    ledger.dense_period_counts: ledger_sql.ALL_PERIOD_COUNTS,
    ledger.rate_outliers: ledger_sql.RATE_OUTLIERS,
    ledger.roster_rate_mismatches: ledger_sql.RATE_MISMATCHES,
    ledger.workbook_overlap_groups: ledger_sql.WORKBOOK_GROUPS,
    ledger.ledger_to_layout_rows: ledger_sql.RENDERED_SHEETS,
    ledger.ledger_sorted_export: ledger_sql.RANKED_LEDGER,
    ledger.workbook_round_trip: ledger_sql.REISSUED_SHEETS,
    updates.ledger_append_new: updates_sql.EXTENDED_LEDGER,
    updates.ledger_upsert: updates_sql.CORRECTED_LEDGER,
    updates.grid_replace_sheets: updates_sql.REFRESHED_GRID,
    updates.payroll_refresh_changes: updates_sql.PAYROLL_CHANGES,
    updates.resend_changes: updates_sql.SHEET_CHANGES,
    roster.spells_to_days: roster_sql.SPELL_DAYS,
    roster.pay_calendar: roster_sql.PAY_CALENDAR,
    roster.overlapping_spells: roster_sql.OVERLAPPING_SPELLS,
    roster.daily_headcount: roster_sql.DAILY_HEADCOUNT,
    roster.wage_cost_rollup: roster_sql.WAGE_COST_ROLLUP,
    roster.starters_leavers: roster_sql.TURNOVER,
    roster.roster_reconciliation: roster_sql.RECONCILIATION,
    roster.person_identity_clusters: roster_sql.PERSON_CLUSTERS,
    roster.roster_code_lookup: roster_sql.CATEGORY_CODES,
    roster.roster_json_export: roster_sql.EXPORTED_ROSTER,
    roster.roster_to_workbooks: roster_sql.EXPORTED_SHEETS,
    streams.stream_sheet_records: streams_sql.DELIVERED_RECORDS,
    streams.stream_ledger_upsert: streams_sql.LEDGER_BY_DELIVERY,
    streams.stream_latest_sheets: updates_sql.LATEST_SHEETS,
    streams.stream_daily_intake: streams_sql.DAILY_INTAKE,
    streams.stream_fortnight_totals: streams_sql.FORTNIGHT_TOTALS,
}

# Queries that take a different code path for large sheets, groups or graphs.
SPLITTING_QUERIES = [
    payroll.payroll_normalise,
    payroll.payroll_normalise_lenient,
    payroll.table_segments,
    payroll.sheet_header_totals,
    audits.duplicate_tables,
    audits.near_duplicate_sheets,
    templates.registry_normalise,
    templates.normalise_by_header_names,
    ledger.rate_outliers,
    ledger.workbook_overlap_groups,
    ledger.ledger_to_layout_rows,
    ledger.ledger_sorted_export,
    ledger.workbook_round_trip,
    updates.ledger_append_new,
    updates.ledger_upsert,
    updates.grid_replace_sheets,
    updates.resend_changes,
    updates.payroll_refresh_changes,
    roster.overlapping_spells,
    roster.person_identity_clusters,
]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    yield from prefetch_queries(spark, data_dir, REFERENCE_SQL)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(result_of, data_dir, query):
    assert_same_rows(result_of(query), run_duckdb_query(data_dir, REFERENCE_SQL[query]))


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("query", SPLITTING_QUERIES)
def test_splitting_large_groups_preserves_results(spark, awkward_dir, query):
    expected = run_duckdb_query(awkward_dir, REFERENCE_SQL[query])
    assert len(expected) > 0
    assert_same_rows(query(spark, awkward_dir), expected)
