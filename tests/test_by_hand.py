"""Query tests with small hand-written inputs and manually calculated expected results."""

from datetime import date

import pytest

from sheetmill.layouts import LAYOUTS
from sheetmill.plans import audits, ledger, roster, updates
from tests.support.comparing import assert_same_rows
from tests.support.tables import make_sheet_rows, write_tables

BORN, HIRED = date(1982, 2, 18), date(2020, 6, 18)
ANN = {"first_name": "Ann", "last_name": "Lee", "dob": BORN}
HEADER = LAYOUTS[1].headers


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def january_date(day: int) -> date:
    return date(2022, 1, day)


def make_ledger_row(day: int, rate: str, filepath: str = "a", **columns) -> dict:
    terms = {"hourly_rate": rate, "emp_type": "CASUAL", "job_position": "CLERK"}
    return (
        ANN
        | terms
        | {"filepath": filepath, "sheet": "s", "work_date": january_date(day)}
        | columns
    )


def make_spell(
    spell_id: int, start_day: int, days_employed: int | None, rate: int = 25, **columns
) -> dict:
    terms = {
        "emp_start": january_date(start_day),
        "days_employed": days_employed,
        "wage": 2080.0 * rate,
    }
    return {"spell_id": spell_id, "unit": "SYDNEY", **ANN, **terms, **columns}


def make_payroll_row(first_name: str, rate: str = "31", row_id: str = "1") -> list[str]:
    return [
        row_id,
        f"{first_name} Lee",
        "30000",
        "45123",
        "CLERK",
        rate,
        "44000",
        "CASUAL",
    ]


def test_rate_mismatches_match_ledger_rows_to_spells_by_start_date(run):
    spells = [
        make_spell(1, 1, 30, rate=25),
        make_spell(2, 5, 30, rate=40),
        make_spell(3, 5, 30, rate=50),
    ]
    days = [
        (6, "25", 1),
        (7, "40", 5),
        (8, "50", 5),
        (9, "27", 1),
        (10, "27", 1),
        (11, "99", 2),
    ]
    rows = [
        make_ledger_row(day, rate, emp_start=january_date(start))
        for day, rate, start in days
    ]
    result = run(ledger.roster_rate_mismatches, pay_ledger=rows, roster=spells)
    assert_same_rows(
        result.drop(*ANN), [(1, 25.0, 27.0, 2, january_date(9), january_date(10), 32.0)]
    )


def test_orphan_rows_are_recovered_by_header_names_or_inferred_layout(run):
    header = "Row Id,FULL NAME,emp-start,Date,Hourly Rate,Position,DOB,Emp Type".split(
        ","
    )
    swapped = ["1", "Ann Lee", "44000", "45123", "31", "CLERK", "30000", "CASUAL"]
    sheets = {
        "named": [header, swapped],
        "bare": [swapped, make_payroll_row("Ann")],
        "x": [HEADER, make_payroll_row("Bo")],
    }
    grid = [
        row
        for folder, rows in sheets.items()
        for row in make_sheet_rows(
            rows, f"{folder}/PAY 2023.xlsx", sheet="fortnight-14"
        )
    ]
    fields = (
        "1",
        "Ann",
        "Lee",
        BORN,
        HIRED,
        date(2023, 7, 16),
        "CASUAL",
        "31",
        "CLERK",
    )
    assert_same_rows(
        run(audits.stranded_records, sheet_rows=grid).drop("sheet"),
        [
            ("named/PAY 2023.xlsx", 2, None, *fields),
            ("bare/PAY 2023.xlsx", 2, 2, *fields),
        ],
    )


def test_rate_history_creates_one_version_per_change(run):
    rows = [
        make_ledger_row(1, "20"),
        make_ledger_row(4, "20.0"),
        make_ledger_row(4, "99", "b"),
        make_ledger_row(5, "n/a"),
        make_ledger_row(8, "22"),
    ]
    result = run(ledger.rate_history, pay_ledger=[*rows, make_ledger_row(9, "20")])
    assert_same_rows(
        result.select("valid_from", "valid_to", "hourly_rate", "n_days"),
        [
            (january_date(1), january_date(7), 20.0, 2),
            (january_date(8), january_date(8), 22.0, 1),
            (january_date(9), None, 20.0, 1),
        ],
    )


def test_person_directory_uses_employment_terms_from_latest_work_date(run):
    rows = [
        make_ledger_row(3, "20"),
        make_ledger_row(3, "20"),
        make_ledger_row(9, "30", "c"),
        make_ledger_row(9, "25", "b", job_position=None),
    ]
    result = run(
        ledger.person_directory,
        pay_ledger=[*rows, make_ledger_row(1, "1", "d", work_date=None)],
    )
    expected = (
        "Ann",
        "Lee",
        BORN,
        january_date(3),
        january_date(9),
        2,
        3,
        None,
        "CASUAL",
        "25",
        None,
    )
    assert_same_rows(result, [expected])


def test_starters_rehires_and_leavers_reconcile_with_headcount(run):
    spells = [
        make_spell(1, 2, 3),
        make_spell(2, 3, 12, first_name="Bo"),
        make_spell(3, 30, None),
        make_spell(4, 1, -1),
    ]
    assert_same_rows(
        run(roster.starters_leavers, roster=spells).drop("unit", "pay_year"),
        [(0, 2, 0, 1, 1), (1, 0, 0, 1, 0), (2, 1, 1, 0, 1)],
    )


def test_resend_changes_diffs_consecutive_sheet_versions(run):
    versions = {
        1: [make_payroll_row("Ann"), make_payroll_row("Bo")],
        4: [
            make_payroll_row("Cy"),
            make_payroll_row("Bo", "40"),
            make_payroll_row("Ann", row_id="3"),
        ],
        9: [make_payroll_row("Cy"), make_payroll_row("Bo", "40")],
    }
    feed = [
        row
        for n, rows in versions.items()
        for row in make_sheet_rows([HEADER, *rows], delivery_id=n)
    ]
    result = run(updates.resend_changes, resent_rows=feed + feed[:2])
    assert_same_rows(
        result.drop("filepath", "sheet", "last_name", "dob_text", "work_date_text"),
        [
            (4, "Cy", 1, "added", None, "31"),
            (4, "Bo", 1, "changed", "31", "40"),
            (9, "Ann", 4, "removed", "31", None),
        ],
    )


def test_duplicate_tables_ignores_row_order_but_not_row_count(run):
    table = [HEADER, make_payroll_row("Ann"), make_payroll_row("Bo")]
    grid = make_sheet_rows([*table, ["junk"], *table], "a") + make_sheet_rows(
        [*table, make_payroll_row("Bo")], "b"
    )
    grid += make_sheet_rows(
        [HEADER, make_payroll_row("Bo", row_id="7"), make_payroll_row("Ann")], "c"
    )
    expected = [("a", "s", 5, 2, "a", "s", 1), ("c", "s", 1, 2, "a", "s", 1)]
    assert_same_rows(run(audits.duplicate_tables, sheet_rows=grid), expected)
