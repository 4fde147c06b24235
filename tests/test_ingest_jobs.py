"""Tests for ingest jobs on real folders and archives: reruns, interruptions and missing input."""

from pathlib import Path

import pytest

from sheetmill.functions.addresses import column_number_to_letters
from sheetmill.jobs import ingest, payroll
from sheetmill.layouts import LAYOUTS
from sheetmill.plans import ingest as ingest_queries
from sheetmill.plans import payroll as payroll_queries
from sheetmill.plans.payroll_sql import LENIENT_PAYROLL, PAYROLL
from sheetmill.schemas import CELL_COLUMNS, ROW_KEY
from sheetmill.sources.files import find_files, build_inventory
from sheetmill.sources.grids import GRID_TABLE, read_grid
from sheetmill.sources.tables import read_table, table_path
from sheetmill.sources.workbooks import count_wide_cells
from sheetmill.storage.store import TableStore
from sheetmill.streaming import arrivals
from tests.support.awkward_files import ARCHIVES, WORKBOOKS
from tests.support.comparing import assert_same_rows, to_tuples, run_duckdb_query
from tests.support.stops import stopped_before_commit
from tests.support.tables import read_files, read_rows, write_tables
from tests.support.workbooks import (
    iter_grid_rows,
    make_sheet_xml,
    make_inline_rows_xml,
    extract_workbooks,
    make_workbook,
    make_zip,
)


def write_files(folder: Path, files: dict[str, bytes]) -> dict[str, bytes]:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return {f"file:{folder / name}": content for name, content in files.items()}


@pytest.mark.usefixtures("any_scale")
def test_ingests_archives_from_disk(spark, tmp_path, output):
    archives = write_files(tmp_path / "uploads", ARCHIVES)
    grid_df = ingest.ingest_archives(spark, tmp_path / "uploads", output)
    assert_same_rows(
        count_wide_cells(grid_df), iter_grid_rows(extract_workbooks(archives))
    )
    assert TableStore(spark, output).read(ingest.PROBLEMS).count() == 8


@pytest.mark.usefixtures("any_scale")
def test_ingest_folder_overwrites_existing_grid(spark, tmp_path, output):
    files = write_files(tmp_path / "inbox", WORKBOOKS)
    ingest.ingest_folder(spark, tmp_path / "inbox" / "b", output)
    ingest.ingest_folder(spark, tmp_path / "inbox", output)
    assert_same_rows(count_wide_cells(read_grid(spark, output)), iter_grid_rows(files))


@pytest.mark.parametrize(
    ("job", "suffix"),
    [
        (ingest.ingest_folder, "xlsx"),
        (ingest.ingest_new_files, "xlsx"),
        (arrivals.watch_workbooks, "xlsx"),
        (ingest.ingest_archives, "zip"),
        (arrivals.watch_archives, "zip"),
    ],
)
def test_ingests_hidden_files_and_reports_empty_files(
    spark, tmp_path, output, job, suffix
):
    content = make_workbook({"s": make_sheet_xml(make_inline_rows_xml([["x"]]))})
    content = make_zip([("x.xlsx", content)]) if suffix == "zip" else content
    names = [f"{stem}.{suffix}" for stem in ("a", "_b", ".c", "_old/d", ".e/f g%20[1]")]
    write_files(
        tmp_path / "_inbox", {**dict.fromkeys(names, content), f"empty.{suffix}": b""}
    )
    job(spark, tmp_path / "_inbox", output)
    store = TableStore(spark, output)
    assert store.read(GRID_TABLE).select("filepath").distinct().count() == len(names)
    problems_df = store.read(ingest.PROBLEMS).select("item_path")
    assert to_tuples(problems_df) == [(f"file:{tmp_path}/_inbox/empty.{suffix}",)]


@pytest.mark.usefixtures("any_scale")
def test_extraction_prevents_path_traversal_and_reports_every_workbook(spark, tmp_path):
    inline_sheet = make_sheet_xml(make_inline_rows_xml([["x"], ["y"]]))
    shared_string_row = '<row><c t="s"><v>0</v></c></row>'
    valid_workbook = make_workbook({"s": inline_sheet})
    # The shared string table is deliberately malformed; only the second sheet references it.
    corrupt_workbook = make_workbook(
        {"s": inline_sheet, "t": make_sheet_xml(shared_string_row), "u": inline_sheet},
        ["<t>" + "x" * 300],
    )
    members = [("../up.xlsx", b"old"), ("./up.xlsx", valid_workbook)]
    members += [("/_d//d.xlsx", corrupt_workbook), ("e.xlsx", b"")]
    archives = [{"archive_path": "in.zip", "file_bytes": make_zip(members)}]
    archives_path = table_path(
        write_tables(tmp_path, zip_archives=archives), "zip_archives"
    )
    assert ingest.extract_archives(spark, archives_path, tmp_path / "folder") == 3

    assert_same_rows(
        ingest.rebuild_grid(spark, tmp_path / "folder", tmp_path / "final"),
        [
            ("in.zip/up.xlsx", len(valid_workbook), "read", 1, 2),
            ("in.zip/_d/d.xlsx", len(corrupt_workbook), "cut_short", 1, 2),
            ("in.zip/e.xlsx", 0, "unreadable", 0, 0),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "final")).count() == 4


def test_invalid_date_rejects_entire_archive(spark, tmp_path, output):
    def make_archive(*date_pairs: tuple[str, str | None]) -> bytes:
        data_rows = [
            ["1", "Ann Lee", "30000", work_date, "HR", "9", emp_start, "CASUAL"]
            for work_date, emp_start in date_pairs
        ]
        sheet_xml = make_sheet_xml(
            make_inline_rows_xml([LAYOUTS[1].headers, *data_rows])
        )
        return make_zip([("x.xlsx", make_workbook({"s": sheet_xml}))])

    archives = {
        "a": make_archive(("45123", "1"), ("today", "n/a")),
        "b": make_archive(("45123", None), ("45123", "1")),
        "c": make_zip([("notes.txt", "")]),
        "d": b"no zip",
    }
    rows = [
        {"archive_path": path, "file_bytes": content}
        for path, content in archives.items()
    ]
    archives_path = table_path(
        write_tables(tmp_path, zip_archives=rows), "zip_archives"
    )
    with pytest.raises(payroll.InvalidDateError):
        payroll.load_sound_archives(spark, archives_path, output, strict=True)
    assert TableStore(spark, output).version == 0
    assert_same_rows(
        payroll.load_sound_archives(spark, archives_path, output),
        [
            ("a", "refused", 2, 2, "a/x.xlsx", "s", 3, "n/a", 0),
            ("b", "accepted", 2, 0, None, None, None, None, 1),
            ("c", "accepted", 0, 0, None, None, None, None, 0),
            ("d", "unreadable", 0, 0, None, None, None, None, 0),
        ],
    )


def test_inventory_detects_duplicate_files(spark, tmp_path):
    paths = list(write_files(tmp_path, {"_a.xlsx": b"x", "b/c.bak": b"x", "d": b""}))
    inventory_df = build_inventory(find_files(spark, tmp_path)).select(
        "base_name", "size_bytes", "first_copy"
    )
    expected = [("_a.xlsx", 1, paths[0]), ("c.bak", 1, paths[0]), ("d", 0, paths[2])]
    assert_same_rows(inventory_df, expected)


def test_missing_input_raises(spark, tmp_path, output):
    (tmp_path / "file").write_text("no folder")
    with pytest.raises(FileNotFoundError):
        payroll.archives_to_payroll(spark, tmp_path / "missing.zip", output)
    with pytest.raises(NotADirectoryError):
        ingest.ingest_folder(spark, tmp_path / "file", output)


def test_restart_is_idempotent_and_skips_processed_files(spark, tmp_path, output):
    inbox = tmp_path / "inbox"
    initial_files = {
        name: content
        for name, content in WORKBOOKS.items()
        if not name.startswith("b/")
    }
    write_files(inbox, initial_files)
    ingest.ingest_new_files(spark, inbox, output)
    files = write_files(inbox, WORKBOOKS)
    write_files(inbox, dict.fromkeys(initial_files, WORKBOOKS["b/wide.xlsx"]))
    with stopped_before_commit():
        ingest.ingest_new_files(spark, inbox, output)

    grid_df = ingest.ingest_new_files(spark, inbox, output)
    assert_same_rows(count_wide_cells(grid_df), iter_grid_rows(files))
    ingest.ingest_new_files(spark, inbox, output)
    store = TableStore(spark, output)
    assert store.version == 2
    assert to_tuples(
        store.read(ingest.FILES).selectExpr("count(*)", "count(problem)")
    ) == [(9, 5)]


def test_resumed_ingest_matches_uninterrupted_ingest(spark, awkward_dir):
    counts_by_sheet = {}
    for path, sheet, _, *cells, n_overflow in iter_grid_rows(
        read_files(awkward_dir, "workbook_files")
    ):
        counts_by_sheet.setdefault((path, sheet), []).append(
            n_overflow + sum(cell is not None for cell in cells)
        )
    expected = [
        (*sheet_key, len(cell_counts), sum(cell_counts))
        for sheet_key, cell_counts in counts_by_sheet.items()
    ]
    assert_same_rows(ingest_queries.ingest_resume(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(payroll_queries.archive_to_payroll, PAYROLL, id="standard"),
        pytest.param(
            payroll_queries.archive_to_payroll_cached, LENIENT_PAYROLL, id="lenient"
        ),
    ],
)
def test_archive_payroll_matches_reference_sql_on_grid(
    spark, sample_dir, tmp_path, query, sql
):
    rows = iter_grid_rows(extract_workbooks(read_files(sample_dir, "zip_archives")))
    grid_dir = write_tables(
        tmp_path, sheet_rows=[dict(zip([*ROW_KEY, *CELL_COLUMNS], row)) for row in rows]
    )
    assert_same_rows(query(spark, sample_dir), run_duckdb_query(grid_dir, sql))


def test_header_can_extend_past_column_j(spark, awkward_dir):
    payroll_df = payroll_queries.archive_to_payroll(spark, awkward_dir)
    expected = [("in/a.zip/payroll.xlsx", 7), ("in/b.zip/b/wide.xlsx", 1)]
    assert_same_rows(payroll_df.groupBy("filepath").count(), expected)


def test_only_committed_grid_is_reused(spark, tmp_path, output):
    archive = tmp_path / "a.zip"
    archive.write_bytes(ARCHIVES["in/a.zip"])
    with stopped_before_commit():
        payroll.archives_to_sorted_payroll(spark, archive, output)
    assert list(Path(output).rglob("*.parquet")) and not TableStore(spark, output).has(
        GRID_TABLE
    )

    first_run = to_tuples(payroll.archives_to_sorted_payroll(spark, archive, output))
    second_run = to_tuples(
        payroll.archives_to_sorted_payroll(spark, tmp_path / "missing.zip", output)
    )
    assert first_run == second_run and [row[-1] for row in second_run] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


@pytest.mark.usefixtures("any_scale")
def test_combining_sheets_preserves_cell_positions(spark, data_dir):
    dumps = read_rows(data_dir, "sheet_dumps")
    max_width = max(len(row["cells"]) for row in dumps)
    expected = []
    for *row_key, cells in map(dict.values, dumps):
        labelled_cells = [
            f"{column_number_to_letters(n)}={text}"
            for n, text in enumerate(cells, 1)
            if text is not None
        ]
        expected.append((*row_key, "|".join(labelled_cells), max_width))
    assert_same_rows(ingest_queries.sheet_files_combine(spark, data_dir), expected)


def test_read_sheet_loads_only_its_own_file_and_columns(spark, awkward_dir, output):
    ingest.combine_sheets(read_table(spark, awkward_dir, "sheet_dumps"), output)
    blank_df, wide_df = (
        ingest.read_sheet(spark, output, "noise.xlsx", name) for name in ("7", "007")
    )
    assert (blank_df.columns, blank_df.count()) == (list(ROW_KEY), 2)
    assert (wide_df.columns[-1], wide_df.count(), len(wide_df.inputFiles())) == (
        "BC",
        25,
        1,
    )


def test_external_grid_schemas_are_merged_by_column_name(spark, tmp_path):
    narrow_df = spark.sql("SELECT 'x' filepath, 's' sheet, 1 row, 'one' `...1`")
    wide_df = spark.sql(
        "SELECT 'twelve' `...12`, 'two' `...2`, 'y' filepath, 's' sheet, 1 row"
    )
    for df in (narrow_df, wide_df):
        df.write.parquet(str(tmp_path), mode="append")
    assert_same_rows(
        read_grid(spark, tmp_path).select(
            "filepath", "row_num", "a", "b", "j", "overflow"
        ),
        [
            ("x", 1, "one", None, None, (None, None)),
            ("y", 1, None, "two", None, (None, "twelve")),
        ],
    )
