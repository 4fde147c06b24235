"""Tests for writing workbooks and archives, verified independently of the library's own reader."""

import json
import zipfile
from datetime import date
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.errors import SparkRuntimeException

from sheetmill.jobs import exports
from sheetmill.jobs.payroll import archives_to_payroll
from sheetmill.operators.categories import build_standard_codes
from sheetmill.operators.spans import split_by_fortnight
from sheetmill.operators.spells import build_employment_spans
from sheetmill.plans import AS_OF
from sheetmill.sinks.workbooks import write_workbooks
from sheetmill.sources.tables import table_path
from sheetmill.sources.workbooks import ParsedWorkbooks, count_wide_cells
from sheetmill.storage.store import TableStore
from tests.support.awkward_files import JSON_LINES
from tests.support.comparing import assert_same_rows
from tests.support.tables import make_df, write_tables
from tests.support.workbooks import iter_grid_rows


def make_spell(spell_id, **overrides):
    return {
        "spell_id": spell_id,
        "office": "north",
        "first_name": "Ann",
        "last_name": "Lee",
        "dob": date(1982, 2, 18),
        "wage": 52000.0,
        "emp_start": date(2023, 1, 13),
        "days_employed": 0,
        "unit": "BRISBANE",
        "emp_type": "CASUAL",
        "job_position": "CLERK",
    } | overrides


def export_roster(spark, output, spells):
    return exports.roster_to_workbooks(make_df(spark, "roster", spells), output, AS_OF)


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def read_exported_rows(manifest_df) -> list[tuple]:
    files = {
        row.filepath: to_local_path(row.location).read_bytes()
        for row in sorted(manifest_df.collect())
    }
    return list(iter_grid_rows(files))


def test_export_uses_unit_layouts_and_writes_headers_for_empty_periods(spark, output):
    spells = [
        make_spell(1, days_employed=1),
        make_spell(2, unit="SYDNEY", wage=None),
        make_spell(3, unit="MELBOURNE"),
        make_spell(4, unit="Perth"),
        make_spell(5, unit=None),
    ]
    rows = read_exported_rows(export_roster(spark, output, spells))
    row_texts = {row[:3]: "|".join(cell or "" for cell in row[3:12]) for row in rows}

    assert len(row_texts) == 10
    assert row_texts["north/PAY 2023.xlsx", "fortnight-1", 1] == (
        "row_id|full_name|dob|date|position|hourly_rate|emp_start|emp_type|"
    )
    assert {key[:2]: text for key, text in row_texts.items() if key[2] == 2} == {
        (
            "north/PAYROLL-2023.xlsx",
            "fn 0",
        ): "Ann|Lee|30000|1|44939|44939|CLERK|CASUAL|25.0",
        (
            "north/PAYROLL-2023.xlsx",
            "fn 1",
        ): "Ann|Lee|30000|1|44939|44940|CLERK|CASUAL|25.0",
        (
            "north/PAY 2023.xlsx",
            "fortnight-0",
        ): "1|Ann Lee|30000|44939|CLERK||44939|CASUAL|",
        (
            "north/payroll_2023.xlsx",
            "period_0",
        ): "1|Lee, Ann|30000|44939|44939|CASUAL|25.0|CLERK|",
    }
    unknown_units_df = TableStore(spark, output).read(exports.UNKNOWN_UNITS)
    assert_same_rows(unknown_units_df.select("spell_id"), [(4,), (5,)])


@pytest.mark.usefixtures("any_scale")
def test_xlsx_package_is_complete_and_rows_are_sorted_by_department(spark, output):
    departments = enumerate([None, "SALES", "FINANCE"])
    spells = [
        make_spell(n, department=d, last_name=d, days_employed=14)
        for n, d in departments
    ]
    manifest_df = export_roster(spark, output, spells)

    with zipfile.ZipFile(to_local_path(manifest_df.first().location)) as package:
        assert package.testzip() is None
        parts = {
            name: ElementTree.XML(package.read(name)) for name in package.namelist()
        }
    declared_parts = {
        part.get("PartName")[1:] for part in parts.pop("[Content_Types].xml")[2:]
    }
    assert declared_parts == {name for name in parts if not name.endswith(".rels")}
    rows = [row for row in read_exported_rows(manifest_df) if row[1] == "fn 1"][1:]
    assert [row[4] for row in rows] == ["FINANCE"] * 14 + ["SALES"] * 14 + [None] * 14
    assert [row[6] for row in rows] == [str(number) for number in range(1, 43)]


def test_special_characters_survive_round_trip(spark, output):
    names = ["<a & 'b'>", " a\r\nb\t", "\x00\x02\x1f" + chr(0xFFFE)]
    names += ["_x0041_", "_x0041\x01", "100% +😀\x0b", "07"]
    manifest_df = export_roster(
        spark, output, [make_spell(n, first_name=name) for n, name in enumerate(names)]
    )
    rows = read_exported_rows(manifest_df)
    assert [row[3] for row in rows[1:]] == names
    assert_same_rows(count_wide_cells(ParsedWorkbooks(manifest_df).grid()), rows)


def test_office_names_cannot_cause_path_traversal(spark, output):
    offices = ["../../up", "/root", "", "a//b", "a/b", "a%2Fb", "_hidden", "x:y*"]
    manifest_df = export_roster(
        spark,
        output,
        [make_spell(n, office=office) for n, office in enumerate(offices)],
    )
    root = to_local_path(TableStore(spark, output).folder(exports.WORKBOOKS))
    paths = {to_local_path(row.location).resolve() for row in manifest_df.collect()}
    assert len(paths) == len(offices) and all(
        path.is_relative_to(root) for path in paths
    )


def test_rows_over_sheet_limit_overflow_to_continuation_workbooks(
    spark, output, monkeypatch
):
    monkeypatch.setattr("sheetmill.sinks.workbooks.ROWS_PER_SHEET", 2)
    spells = [
        make_spell(1, days_employed=3),
        make_spell(2, emp_start=date(2023, 1, 20), days_employed=1),
    ]
    manifest_df = export_roster(spark, output, spells)
    name = "PAYROLL-2023.xlsx"
    assert_same_rows(
        exports.summarise_written_sheets(manifest_df).select(
            "filepath", "sheet", "sheet_no", "data_rows", "records"
        ),
        [(f"north/{name}", "fn 0", 1, 1, 1), (f"north/{name}", "fn 1", 2, 5, 5)],
    )
    assert_same_rows(
        TableStore(spark, output)
        .read(exports.CONTINUED_SHEETS)
        .select("filepath", "sheet", "n_rows"),
        [
            (f"north/continued-2/{name}", "fn 1", 2),
            (f"north/continued-3/{name}", "fn 1", 1),
        ],
    )


def test_reading_corrupt_export_fails(spark, output):
    manifest_df = export_roster(spark, output, [make_spell(1)])
    path = to_local_path(manifest_df.first().location)
    # Truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-30])
    with pytest.raises(
        SparkRuntimeException, match="north/PAYROLL-2023.xlsx: unreadable_workbook"
    ):
        exports.summarise_written_sheets(manifest_df).collect()


def test_write_task_is_idempotent(spark, tmp_path):
    roster_df = make_df(
        spark, "roster", [make_spell(n, days_employed=20) for n in range(4)]
    )
    renamed_df = roster_df.withColumnsRenamed(
        {"office": "folder", "wage": "hourly_rate"}
    )
    spans_df = split_by_fortnight(build_employment_spans(renamed_df, AS_OF))
    manifest_df = write_workbooks(spans_df, f"file:{tmp_path}", ["spell_id"])
    first_bytes, second_bytes = (
        (tmp_path / manifest_df.first().file).read_bytes() for _ in range(2)
    )
    assert (
        first_bytes == second_bytes and len(list((tmp_path / "north").iterdir())) == 1
    )


def test_rerun_replaces_previous_workbooks(spark, output):
    export_roster(spark, output, [make_spell(1)])
    export_roster(spark, output, [make_spell(1, office="south")])
    root = Path(output, exports.WORKBOOKS)
    assert list(root.rglob("*.xlsx")) == [root / "south" / "PAYROLL-2023.xlsx"]


def test_round_trip_reports_lost_changed_and_unexpected_days(spark, tmp_path, output):
    common_fields = {"last_name": "Lee", "emp_start": "2023-01-13", "days_employed": 0}
    employees = [("Ann", 52_000), ("Ann", 60_000), ("Bo", None), ("Mary Jo", 52_000)]
    texts = [
        json.dumps({"first_name": name, "wage": wage, **common_fields})
        for name, wage in employees
    ]
    lines = [
        {"line_id": n, "source_file": "s", "line_text": text}
        for n, text in enumerate(texts)
    ]
    lines_path = table_path(write_tables(tmp_path, roster_lines=lines), "roster_lines")
    codes_df = build_standard_codes(spark).filter(
        "category != 'unit' OR code_label = 'SYDNEY'"
    )

    outcomes_df = exports.check_round_trip(spark, lines_path, codes_df, output, AS_OF)
    # Ann's two lines deduplicate to one person-day. Their random departments decide which is kept.
    expected = [
        ("Ann", "same"),
        ("Ann", "changed"),
        ("Bo", "same"),
        ("Mary Jo", "lost"),
    ]
    assert_same_rows(outcomes_df.select("first_name", "outcome"), expected)
    store = TableStore(spark, output)
    assert_same_rows(
        store.read(exports.MISMATCHED_DAYS).select("outcome"), [("changed",), ("lost",)]
    )
    unexpected_df = store.read(exports.UNEXPECTED_ROWS).select(
        "first_name", "last_name"
    )
    assert_same_rows(unexpected_df, [("Mary", "Jo")])


def test_reingesting_exported_archives_reproduces_roster_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sheetmill.sinks.workbooks.ROWS_PER_SHEET", 5)
    lines_path = tmp_path / "site.ndjson"
    lines_path.write_text(
        JSON_LINES[0].replace("2024-12-01", "2023-12-22") + "\nnot JSON\n"
    )
    exports.export_jsonl_to_workbooks(
        spark, lines_path, build_standard_codes(spark), tmp_path / "export", AS_OF
    )

    archives_dir = TableStore(spark, tmp_path / "export").folder(exports.ARCHIVES)
    archive_names = {path.name for path in to_local_path(archives_dir).iterdir()}
    assert archive_names == {"site.ndjson.zip"}
    payroll_df = archives_to_payroll(spark, archives_dir, tmp_path / "payroll")
    days = [date.fromordinal(date(2023, 12, 22).toordinal() + n) for n in range(21)]
    assert_same_rows(
        payroll_df.select("first_name", "last_name", "dob", "work_date", "hourly_rate"),
        [("Ann", "Lee", date(1990, 2, 3), day, "25.0") for day in days],
    )
