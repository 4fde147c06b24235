"""Builders for small test workbooks, and a simple, unoptimised reference reader."""

import io
import re
import warnings
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from xml.etree import ElementTree

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_zip(members: Iterable[tuple[str, str | bytes]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        with warnings.catch_warnings(action="ignore"):
            for name, content in members:
                archive.writestr(name, content)
    return buffer.getvalue()


def make_sheet_xml(rows_xml: str, dimension: str | None = None) -> str:
    dimension_xml = f'<dimension ref="{dimension}"/>' if dimension else ""
    return f'<worksheet xmlns="{SPREADSHEET_NS}">{dimension_xml}<sheetData>{rows_xml}</sheetData></worksheet>'


def make_inline_rows_xml(rows: Iterable[Iterable[str | None]]) -> str:
    """Build ``<row>`` elements with inline string cells, starting at column A."""
    return "".join(
        f'<row r="{row_num}">'
        + "".join(
            f'<c r="{chr(65 + column_index)}{row_num}" t="inlineStr"><is><t>{text}</t></is></c>'
            for column_index, text in enumerate(cells)
            if text is not None
        )
        + "</row>"
        for row_num, cells in enumerate(rows, 1)
    )


def make_workbook(
    sheets: dict[str, str | bytes | None], shared_strings: Iterable[str] = ()
) -> bytes:
    """Build a workbook from a mapping of sheet name to worksheet XML.

    Worksheet parts are numbered in reverse order. A None value lists the sheet but omits its part.
    """
    part_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for name, n in part_numbers.items()
    )
    relationships_xml = "".join(
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in part_numbers.values()
    )
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts = {
        "workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "sharedStrings.xml": (
            f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>'
            if strings_xml
            else None
        ),
        **{
            f"worksheets/sheet{part_numbers[name]}.xml": part
            for name, part in sheets.items()
        },
    }
    return make_zip(
        (f"xl/{name}", part) for name, part in parts.items() if part is not None
    )


@dataclass
class Sheet:
    name: str
    rows: range
    columns: range
    texts: dict[tuple[int, int], str]


def _position(address: str) -> tuple[int, int]:
    letters, digits = re.fullmatch(r"\$?([A-Z]+)\$?([0-9]+)", address).groups()
    column = 0
    for letter in letters:
        column = column * 26 + ord(letter) - 64
    return int(digits), column


def _extract_string_text(element: ElementTree.Element | None) -> str:
    runs = (
        []
        if element is None
        else [*element.findall("{*}t"), *element.findall("{*}r/{*}t")]
    )
    return "".join(run.text or "" for run in runs)


def _read_sheet(
    name: str, root: ElementTree.Element, shared_strings: list[str]
) -> Sheet:
    cells, row_no = {}, 0
    for row in root.findall("{*}sheetData/{*}row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row.findall("{*}c"):
            column_no = _position(cell.get("r"))[1] if cell.get("r") else column_no + 1
            text = cell.findtext("{*}v") or ""
            if cell.get("t") == "s" and text:
                text = shared_strings[int(text)]
            elif cell.get("t") == "inlineStr":
                text = _extract_string_text(cell.find("{*}is"))
            text = re.sub(
                "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text
            )
            cells[row_no, column_no] = text

    dimension = root.find("{*}dimension")
    positions = list(
        cells if dimension is None else map(_position, dimension.get("ref").split(":"))
    )
    rows, columns = [range(min(axis), max(axis) + 1) for axis in zip(*positions)] or [
        range(0)
    ] * 2
    texts = {
        (r, c): text
        for (r, c), text in cells.items()
        if text and r in rows and c in columns
    }
    return Sheet(name, rows, columns, texts)


def read_workbook(content: bytes) -> tuple[list[Sheet], tuple | None]:
    """Parse a workbook, stopping at the first unreadable sheet.

    Return the sheets read and either None or (error type, failed sheet name, number of sheets read).
    """
    try:
        package = zipfile.ZipFile(io.BytesIO(content))
        sheet_entries = list(
            ElementTree.XML(package.read("xl/workbook.xml")).find("{*}sheets")
        )
    except (zipfile.BadZipFile, KeyError, TypeError, ElementTree.ParseError):
        return [], ("unreadable_workbook", None, 0)
    relationships = ElementTree.XML(package.read("xl/_rels/workbook.xml.rels"))
    part_paths = {
        rel.get("Id"): "xl/" + rel.get("Target").removeprefix("/xl/")
        for rel in relationships
    }
    shared_strings = []
    if "xl/sharedStrings.xml" in package.namelist():
        shared_strings = [
            _extract_string_text(item)
            for item in ElementTree.XML(package.read("xl/sharedStrings.xml"))
        ]

    sheets = []
    for entry in sheet_entries:
        try:
            root = ElementTree.XML(
                package.read(part_paths[entry.get(f"{{{RELATIONSHIPS_NS}}}id")])
            )
        except (KeyError, ElementTree.ParseError):
            return sheets, ("unreadable_sheet", entry.get("name"), len(sheets))
        sheets.append(_read_sheet(entry.get("name"), root, shared_strings))
    return sheets, None


def iter_grid_rows(files: dict[str, bytes]) -> Iterator[tuple]:
    """Yield each row's path, sheet, row number, cells A to J and count of non-empty cells past J."""
    for path, content in files.items():
        for sheet in read_workbook(content)[0] if path.endswith(".xlsx") else []:
            for row_num, row in enumerate(sheet.rows, 1):
                cells = [sheet.texts.get((row, column)) for column in range(1, 11)]
                overflow_count = sum(
                    (row, column) in sheet.texts
                    for column in sheet.columns
                    if column > 10
                )
                yield path, sheet.name, row_num, *cells, overflow_count


def extract_workbooks(archives: dict[str, bytes]) -> dict[str, bytes]:
    """Extract the workbooks from all readable archives, keyed by archive path and member name."""
    files = {}
    for path, content in archives.items():
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        names = [name for name in archive.namelist() if name.endswith(".xlsx")]
        files.update({f"{path}/{name}": archive.read(name) for name in names})
    return files
