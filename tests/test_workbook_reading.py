"""Tests for reading archives and workbooks, using a full-tree XML parser as the reference."""

import io
import zipfile
from itertools import product
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from sheetmill.functions.addresses import column_number_to_letters
from sheetmill.plans import ingest
from sheetmill.sources import unzip
from sheetmill.sources.files import filter_workbooks
from sheetmill.sources.tables import read_table
from sheetmill.sources.workbooks import (
    ParsedWorkbooks,
    count_wide_cells,
    read_self_contained_workbooks,
)
from tests.support.awkward_files import WORKBOOKS
from tests.support.comparing import assert_same_rows
from tests.support.tables import read_files, write_tables
from tests.support.workbooks import (
    iter_grid_rows,
    read_workbook,
    make_sheet_xml,
    extract_workbooks,
    make_workbook,
)


def iter_numbered_sheets(data_dir):
    for path, content in read_files(data_dir, "workbook_files").items():
        if path.endswith(".xlsx"):
            for sheet_no, sheet in enumerate(read_workbook(content)[0], 1):
                yield path, sheet_no, sheet


def expected_catalog(data_dir):
    for path, sheet_no, sheet in iter_numbered_sheets(data_dir):
        rows, columns = sheet.rows, sheet.columns
        corners = [
            f"{column_number_to_letters(columns[i])}{rows[i]}" for i in (0, -1) if rows
        ]
        yield path, sheet_no, sheet.name, ":".join(corners) or None, len(rows), len(
            columns
        )


def expected_cells(data_dir):
    for path, _, sheet in iter_numbered_sheets(data_dir):
        for (row, column), text in sheet.texts.items():
            address = f"{column_number_to_letters(column)}{row}"
            yield path, sheet.name, address, row - sheet.rows[0] + 1, column, text


def open_archives(data_dir):
    for path, content in read_files(data_dir, "zip_archives").items():
        try:
            yield path, zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            yield path, None


def test_reads_grid_from_workbook_files(spark, data_dir):
    expected = iter_grid_rows(read_files(data_dir, "workbook_files"))
    assert_same_rows(ingest.folder_to_grid(spark, data_dir), expected)


def test_reads_grid_from_archives(spark, data_dir):
    expected = iter_grid_rows(extract_workbooks(read_files(data_dir, "zip_archives")))
    assert_same_rows(ingest.archive_to_grid(spark, data_dir), expected)


def test_sheet_catalog(spark, data_dir):
    assert_same_rows(ingest.sheet_catalog(spark, data_dir), expected_catalog(data_dir))


def test_workbook_cells(spark, data_dir):
    assert_same_rows(ingest.workbook_cells(spark, data_dir), expected_cells(data_dir))


@pytest.mark.usefixtures("at_scale")
def test_chunking_sheets_and_shared_strings_preserves_results(spark, awkward_dir):
    workbooks = ParsedWorkbooks(
        filter_workbooks(read_table(spark, awkward_dir, "workbook_files"))
    )
    expected_grid = iter_grid_rows(read_files(awkward_dir, "workbook_files"))
    assert_same_rows(count_wide_cells(workbooks.grid()), expected_grid)
    assert_same_rows(workbooks.sheets(), expected_catalog(awkward_dir))
    assert_same_rows(workbooks.cells(), expected_cells(awkward_dir))


def test_overflow_cells_beyond_column_j_keep_their_positions(spark, awkward_dir):
    grid_df = ParsedWorkbooks(
        filter_workbooks(read_table(spark, awkward_dir, "workbook_files"))
    ).grid()
    (overflow,) = (
        grid_df.filter("sheet = '007' AND row_num = 5").select("overflow").first()
    )
    assert overflow == ["11", *[None] * 16, "28"]


SHARED_STRING_ROW_XML = (
    '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="L2"><v>12</v></c></row>'
)


@pytest.mark.usefixtures("any_scale")
def test_self_contained_workbooks_are_read_without_shuffling_content(spark, capsys):
    sheets = {
        name: make_sheet_xml(SHARED_STRING_ROW_XML, dimension)
        for name, dimension in zip("xy", ["A1:L3", "B2"])
    }
    files = {"a.xlsx": make_workbook(sheets, ["<t>word</t>"])}
    grid_df = read_self_contained_workbooks(
        spark.createDataFrame(files.items(), ["filepath", "file_bytes"])
    )
    grid_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(count_wide_cells(grid_df), iter_grid_rows(files))


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "fault, edges, n_strings, length",
    [
        ("unreadable_sheet", "B2", 1, -5),
        ("a sheet declares no range", None, 1, None),
        ("the string table is too large", "B2", 100, None),
    ],
)
def test_rejects_workbook_that_is_not_self_contained(
    spark, fault, edges, n_strings, length
):
    content = make_workbook(
        {"x": make_sheet_xml(SHARED_STRING_ROW_XML, edges)[:length]},
        ["<t>word</t>"] * n_strings,
    )
    files_df = spark.createDataFrame([("a.xlsx", content)], ["filepath", "file_bytes"])
    with pytest.raises(SparkRuntimeException, match=f"a.xlsx: {fault}"):
        read_self_contained_workbooks(files_df).count()


CELL_XML_TEMPLATES = [
    '<c r="{}"><v>1.50</v></c>',
    '<c r="{}" s="1" t="s"><v>1</v></c>',
    '<c r="{}" t="str"><f>IF(A1&lt;2,"&gt;")</f><v>s</v></c>',
    '<c r="{}" t="inlineStr"><is><t>a > "b" &#10;</t></is></c>',
    '<c r="{}" t="s" />',
    '<c r="{}"><f/></c>',
    '<c t="s" r="{}" cm="1"><v>0</v></c>',
    '<c r="{}" t="str"><v xml:space="preserve"> v </v></c>',
    '<c r="{}"><f ref="a>b">1</f><v>7</v><extLst><ext uri="u"/></extLst></c>',
    '<c r="{}" t="inlineStr"> <is> <r><t> </t></r> <r><t>b</t></r> </is> </c>',
    '<c r="{}" t="inlineStr"><is><t>a<!-- <v>x</v> -->b<![CDATA[ c]]></t></is></c>',
    '<c r="{}"><v>2</v></c>\n',
    '<c r="{}" t="inlineStr"><is/></c>',
    "<c><v>3</v></c>",
    "<c/>",
]
ROW_XML_TEMPLATES = [
    '<row r="{}">{}</row>',
    '<row r="{}" ht="9" >{}</row>',
    '<row ht="9" r="{}">{}</row> ',
]


def test_random_cell_xml_variants_match_reference_parser(spark, tmp_path):
    rng = Random(5)

    def make_random_sheet() -> str:
        cell_templates = rng.sample(CELL_XML_TEMPLATES, 2)
        row_template = rng.choice(ROW_XML_TEMPLATES)
        rows_xml = ""
        for row in sorted(rng.sample(range(1, 9), 4)):
            columns = sorted(rng.sample(range(1, 30), rng.randint(0, 5)))
            cells = (
                rng.choice(cell_templates).format(f"{column_number_to_letters(n)}{row}")
                for n in columns
            )
            rows_xml += row_template.format(row, "".join(cells))
        return make_sheet_xml(rows_xml, rng.choice([None, "A1:AD9", "C2:Z6"]))

    content = make_workbook(
        {str(n): make_random_sheet() for n in range(300)}, ["<t>x</t>", "<t>y</t>"]
    )
    write_tables(
        tmp_path, workbook_files=[{"filepath": "x.xlsx", "file_bytes": content}]
    )
    assert_same_rows(ingest.workbook_cells(spark, tmp_path), expected_cells(tmp_path))
    assert_same_rows(
        ingest.folder_to_grid(spark, tmp_path), iter_grid_rows({"x.xlsx": content})
    )


@pytest.mark.parametrize("in_place", [False, True])
def test_single_byte_corruption_never_fails_task(tmp_path, in_place):
    valid_bytes = WORKBOOKS["b/wide.xlsx"]
    path = tmp_path / "damaged.xlsx"
    n_problems = 0
    # The workbook is corrupted on purpose for this test, one byte at a time.
    for offset, value in product(range(len(valid_bytes)), (1, 12, 14, 255)):
        content = valid_bytes[:offset] + bytes([value]) + valid_bytes[offset + 1 :]
        path.write_bytes(content)
        source = {"location": f"file:{path}"} if in_place else {"file_bytes": content}
        file = {"filepath": path.name, "share": 0, "shares": 1, **source}
        n_problems += any(
            "problem" in row for row in unzip.cut_workbooks([file], 200, 500)
        )
    assert n_problems > len(valid_bytes)


def test_storage_error_is_not_treated_as_corrupt_file(spark, tmp_path):
    missing_files = [("x.xlsx", f"file:{tmp_path}/x.xlsx", 1)]
    with pytest.raises(Exception, match="StorageError"):
        ParsedWorkbooks(
            spark.createDataFrame(missing_files, ["filepath", "location", "size_bytes"])
        )


def test_archive_member_listing(spark, data_dir):
    expected = []
    for path, archive in open_archives(data_dir):
        for member_no, member in enumerate(archive.infolist() if archive else [], 1):
            name, size = member.filename, member.file_size
            superseded = name in archive.namelist()[member_no:]
            expected.append(
                (path, member_no, name, size, name.endswith(".xlsx"), superseded)
            )
    assert_same_rows(ingest.archive_member_listing(spark, data_dir), expected)


@pytest.mark.usefixtures("any_scale")
def test_error_report(spark, data_dir):
    expected = []
    for path, archive in open_archives(data_dir):
        if not archive:
            expected.append(("zip_archives", path, "unreadable_archive", None, 0))
        elif not any(name.endswith(".xlsx") for name in archive.namelist()):
            expected.append(("zip_archives", path, "no_workbooks", None, 0))
    files_by_source = {
        "zip_archives": extract_workbooks(read_files(data_dir, "zip_archives")),
        "workbook_files": read_files(data_dir, "workbook_files"),
    }
    for source, files in files_by_source.items():
        for path, content in files.items():
            if path.endswith(".xlsx") and (problem := read_workbook(content)[1]):
                expected.append((source, path, *problem))

    report_df = ingest.ingest_error_report(spark, data_dir)
    assert_same_rows(report_df.filter("message != ''").drop("message"), expected)
