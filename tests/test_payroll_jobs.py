"""Tests for normalising hand-written sheets and for the payroll load, export and update jobs."""

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sheetmill.jobs import exports, payroll, updates
from sheetmill.layouts import LAYOUTS
from sheetmill.operators.records import LENIENT_RULES, normalise
from sheetmill.schemas import PERSON_DAY_KEY
from sheetmill.sources.grids import GRID_TABLE
from sheetmill.sources.tables import read_table, table_path
from sheetmill.storage.store import TableStore
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.stops import stopped_before_commit
from tests.support.tables import make_df, make_sheet_rows, write_tables

BORN, HIRED = date(1982, 2, 18), date(2020, 6, 18)
GRID_ROWS = [
    *make_sheet_rows(
        [
            ["1", "Early, Eve", "30000", "44000", "45123", "CASUAL", "20", "CLERK"],
            LAYOUTS[0].headers,
            [
                "2",
                "De Vries, Anna",
                "30000",
                "44000",
                "45122.5",
                "CASUAL",
                "30",
                "CLERK",
            ],
            ["3", "c0ffee"],
        ],
        "payroll_2023.xlsx",
    ),
    *make_sheet_rows(
        [
            LAYOUTS[1].headers,
            ["1", "Ann Lee", "30000", "45123", "CLERK", "31", "44000", "CASUAL"],
        ],
        "PAY 2023.xlsx",
    ),
    *make_sheet_rows(
        [
            LAYOUTS[2].headers,
            ["Ann", "Lee", "30000", "1", "44000", "45123", "CLERK", "CASUAL", "99"],
            ["Bo", "Ng", "30000", "2", "44000", "16 July", "CLERK", "CONTRACT", "many"],
        ],
        "PAYROLL-2023.xlsx",
    ),
]


@pytest.fixture
def grid_location(tmp_path):
    return table_path(write_tables(tmp_path, sheet_rows=GRID_ROWS), "sheet_rows")


def test_normalises_three_layouts_into_one_table(spark, grid_location, output, caplog):
    with caplog.at_level(logging.INFO, "sheetmill"):
        payroll_df = payroll.build_payroll(spark, grid_location, output)
    work_date = date(2023, 7, 16)
    assert_same_rows(
        payroll_df.drop("sheet", "job_position"),
        [
            (
                "payroll_2023.xlsx",
                "2",
                "Vries,",
                "De Vries",
                BORN,
                HIRED,
                work_date,
                "CASUAL",
                "30",
            ),
            (
                "PAY 2023.xlsx",
                "1",
                "Ann",
                "Lee",
                BORN,
                HIRED,
                work_date,
                "CASUAL",
                "31",
            ),
            (
                "PAYROLL-2023.xlsx",
                "2",
                "Bo",
                "Ng",
                BORN,
                HIRED,
                None,
                "CONTRACT",
                "many",
            ),
        ],
    )
    assert "3 payroll rows; 1 date cells are no serial" in caplog.text


def test_lenient_rules_include_rows_above_header_and_truncate_dates(spark):
    payroll_df = normalise(make_df(spark, "sheet_rows", GRID_ROWS[:4]), LENIENT_RULES)
    expected = [("Early", date(2023, 7, 16)), ("De Vries", date(2023, 7, 15))]
    assert_same_rows(payroll_df.select("last_name", "work_date"), expected)


def test_normalise_ignores_duplicates_and_junk_rows(spark, sample_dir):
    grid_df = read_table(spark, sample_dir, "sheet_rows")
    duplicates_df = grid_df.selectExpr(
        "filepath || ' (2)' AS filepath", "* EXCEPT (filepath)"
    )
    junk_df = grid_df.selectExpr(
        "filepath", "sheet", "-row_num AS row_num", "md5(a) AS a", "md5(b) AS b"
    )
    noisy_df = junk_df.unionByName(
        duplicates_df.union(grid_df), allowMissingColumns=True
    ).repartition(5)
    assert_same_rows(normalise(noisy_df), normalise(grid_df))


def test_validation_quarantines_invalid_records_and_strict_mode_commits_nothing(
    spark, grid_location, output
):
    with pytest.raises(payroll.InvalidDateError):
        payroll.validate_records(spark, grid_location, output, strict=True)
    assert TableStore(spark, output).version == 0

    quarantine_df = payroll.validate_records(spark, grid_location, output)
    errors_df = quarantine_df.select(
        "first_name", "field_name", "raw_value", "n_faults"
    )
    assert to_tuples(errors_df) == [("Bo", "work_date", "16 July", 2)]
    assert (
        to_tuples(TableStore(spark, output).read(payroll.ACCEPTED).select("dob"))
        == [(BORN,)] * 3
    )


def test_read_period_scans_only_its_partition(spark, grid_location, output):
    payroll.publish_payroll(spark, grid_location, output)
    payroll.publish_payroll(spark, grid_location, output)
    assert spark.read.parquet(f"{output}/payroll").count() == 3
    period_df = payroll.read_period(spark, output, "SYDNEY", 2023, 14)
    assert to_tuples(period_df.select("first_name", "unit", "pay_year")) == [
        ("Ann", "SYDNEY", 2023)
    ]
    assert all("/unit=SYDNEY/pay_year=2023/" in file for file in period_df.inputFiles())
    assert payroll.read_period(spark, output, "SYDNEY", 2023, 13).isEmpty()
    assert payroll.read_period(spark, output, "SYDNEY", 1999, 14).isEmpty()


@pytest.mark.usefixtures("at_scale")
def test_exported_file_names_follow_rank_order(spark, awkward_dir, output):
    ledger_df = read_table(spark, awkward_dir, "pay_ledger")
    exports.export_sorted_ledger(ledger_df.limit(3), output)
    exports.export_sorted_ledger(ledger_df, output)
    files = sorted(Path(output, exports.SORTED_LEDGER).rglob("*.parquet"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["sort_rank"].to_pylist()
    ]
    assert len(files) > 1 and len(ranks) == ledger_df.count() and ranks == sorted(ranks)


def test_range_names_are_zero_padded_beyond_five_digits(spark):
    names_df = spark.range(99_999, 100_001).select(
        exports.sortable_range_name(F.col("id"))
    )
    assert to_tuples(names_df) == [("0000099999",), ("0000100000",)]


def test_strict_mode_writes_no_payroll_on_invalid_date(spark, grid_location, output):
    with pytest.raises(payroll.InvalidDateError):
        payroll.build_payroll(spark, grid_location, output, strict=True)
    assert not Path(output).exists()


def test_refresh_deletes_removed_record_unless_a_duplicate_replaces_it(spark, output):
    def make_payroll_sheet(
        filepath: str, rates: dict[str, str], **extra_columns
    ) -> list[dict]:
        cell_rows = [
            ["1", f"{name} Lee", "3", "45123", "", rate, "1", "CASUAL"]
            for name, rate in rates.items()
        ]
        return make_sheet_rows(
            [LAYOUTS[1].headers, *cell_rows], filepath, **extra_columns
        )

    grid_rows = make_payroll_sheet(
        "a", {"Ann": "1", "Bo": "2", "Cy": "3"}
    ) + make_payroll_sheet("b", {"Bo": "4"})
    feed_df = make_df(
        spark,
        "resent_rows",
        make_payroll_sheet("a", {"Ann": "1", "Di": "5"}, delivery_id=1) * 2,
    )
    updates.import_grid(
        make_df(spark, "sheet_rows", grid_rows), output, with_payroll=True
    )
    changes_df = updates.refresh_payroll(feed_df, output)[
        "change_kind", "first_name", "hourly_rate"
    ]
    expected_updates = [("update_before", "Bo", "2"), ("update_after", "Bo", "4")]
    assert_same_rows(
        changes_df, [*expected_updates, ("delete", "Cy", "3"), ("insert", "Di", "5")]
    )

    assert updates.refresh_payroll(feed_df, output).isEmpty()
    stored_df = (
        TableStore(spark, output).read(payroll.PAYROLL).select("filepath", "first_name")
    )
    assert_same_rows(stored_df, [("a", "Ann"), ("b", "Bo"), ("a", "Di")])


@pytest.mark.parametrize(
    ("start", "source", "update", "table"),
    [
        (
            updates.import_ledger,
            "pay_ledger",
            updates.append_late_sheets,
            updates.LEDGER_TABLE,
        ),
        (
            updates.import_ledger,
            "pay_ledger",
            updates.merge_corrections,
            updates.LEDGER_TABLE,
        ),
        (updates.import_grid, "sheet_rows", updates.refresh_grid, GRID_TABLE),
    ],
)
def test_update_is_atomic_and_idempotent(
    spark, awkward_dir, output, start, source, update, table
):
    feed_df = read_table(spark, awkward_dir, "resent_rows")
    start(read_table(spark, awkward_dir, source), output)
    initial_rows = to_tuples(TableStore(spark, output).read(table))
    with stopped_before_commit():
        update(feed_df, output)
    assert_same_rows(TableStore(spark, output).read(table), initial_rows)

    updated_rows = to_tuples(update(feed_df, output))
    assert set(updated_rows) != set(initial_rows)
    assert_same_rows(update(feed_df, output), updated_rows)


def test_incomplete_corrections_are_quarantined_once(spark, output):
    feed_df = make_df(
        spark, "resent_rows", [{**row, "delivery_id": 1} for row in GRID_ROWS]
    )
    updates.import_ledger(make_df(spark, "pay_ledger", []), output)
    updates.merge_corrections(feed_df, output)
    assert (
        updates.merge_corrections(feed_df, output)
        .dropna(subset=list(PERSON_DAY_KEY))
        .count()
        == 2
    )
    quarantine_df = TableStore(spark, output).read(payroll.QUARANTINE)
    assert to_tuples(quarantine_df.select("first_name", "work_date_text")) == [
        ("Bo", "16 July")
    ]
