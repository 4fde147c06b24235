"""Executor-side helpers for the writers, since Spark cannot write zip files.

Spark renders the XML for every row. Tasks compress runs of consecutive rows in parallel into
*fragments* that can be concatenated without decompression, so the task that assembles a workbook
only copies bytes.
"""

import shutil
import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from xml.sax.saxutils import quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetmill.sinks.deflated_zip import DeflatedZipWriter, deflate
from sheetmill.storage.task_files import (
    create_file,
    open_file,
    escape_path,
    register_pickle_by_value,
)

Rows = Iterable[dict]

# The namespaces and content types of Office Open XML (ECMA-376).
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"'
_PACKAGE_NS = f"{_OOXML_BASE_URI}/package/2006"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_START = f'{_XML_DECLARATION}<worksheet {_MAIN_XMLNS} xml:space="preserve">'

# Minimal valid stylesheet, with the built-in date format as cell style 1.
_STYLES_XML = (
    f"<styleSheet {_MAIN_XMLNS}><fonts><font/></fonts><fills><fill><patternFill/></fill></fills>"
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
)

_SHEET_END_FRAGMENT = deflate(b"</sheetData></worksheet>", is_last=True)


def compress_rows(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Compress each run of consecutive rows into one fragment.

    Each sheet's rows must be in order and numbered from 1.
    """
    for batch in filter(len, batches):
        is_boundary = np.diff(batch["row_id"].to_numpy()) != 1
        offsets = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        runs = pa.ListArray.from_arrays(offsets, batch["xml"])
        run_xml = pc.binary_join(runs, pa.scalar("", batch["xml"].type))
        last_rows = batch.drop_columns("xml").take(
            [end - 1 for _, end in pairwise(offsets)]
        )
        fragments = [
            {**row, **deflate(xml.as_buffer())}
            for row, xml in zip(last_rows.to_pylist(), run_xml)
        ]
        yield pa.RecordBatch.from_pylist(fragments, schema)


def _wrap_sheet_fragments(fragments: list[dict]) -> list[dict]:
    """Wrap a sheet's row fragments in the worksheet's opening and closing XML."""
    last = fragments[-1]
    dimension = f'<dimension ref="A1:{last["last_column"]}{last["row_id"] + 1}"/>'
    opening_xml = f"{_SHEET_START}{dimension}<sheetData>{last['header_xml']}"
    return [
        deflate(opening_xml.encode()),
        *filter(itemgetter("size"), fragments),
        _SHEET_END_FRAGMENT,
    ]


def _render_relationships(targets: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for number, (target, rel_type) in enumerate(targets.items(), 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _build_metadata_parts(sheet_names: dict[str, str]) -> dict[str, str]:
    """Build a workbook's non-worksheet parts from a mapping of part path to sheet name."""
    parts = {**dict.fromkeys(sheet_names, "worksheet"), "styles.xml": "styles"}
    overrides = "".join(
        f'<Override PartName="/xl/{part}" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{part_type}+xml"/>'
        for part, part_type in {"workbook.xml": "sheet.main", **parts}.items()
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        for number, name in enumerate(sheet_names.values(), 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": _render_relationships({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _render_relationships(parts),
        "xl/styles.xml": _STYLES_XML,
    }


def assemble_workbooks(fragments: Rows, root: str) -> Rows:
    """Write workbooks from fragments sorted by file, fortnight and row, yielding manifest rows."""
    key_columns = ("filepath", "folder", "first_filepath", "part")
    for workbook_key, file_fragments in groupby(fragments, itemgetter(*key_columns)):
        file = escape_path(workbook_key[0])
        sheet_names = {}
        sheets = []
        with create_file(f"{root}/{file}") as stream:
            writer = DeflatedZipWriter(stream)
            for name, sheet_fragments in groupby(file_fragments, itemgetter("sheet")):
                part, sheet_fragments = f"worksheets/sheet{len(sheets) + 1}.xml", list(
                    sheet_fragments
                )
                writer.add(f"xl/{part}", _wrap_sheet_fragments(sheet_fragments))
                sheet_names[part] = name
                sheets.append({"sheet": name, "n_rows": sheet_fragments[-1]["row_id"]})
            for part, xml in _build_metadata_parts(sheet_names).items():
                writer.add(
                    part, [deflate((_XML_DECLARATION + xml).encode(), is_last=True)]
                )
            writer.finish()
            metadata = {"file": file, "sheets": sheets, "size_bytes": stream.tell()}
        yield dict(zip(key_columns, workbook_key)) | metadata


def pack_files(files: Rows, root: str) -> Rows:
    """Copy files, sorted by ``archive_path``, into their archives.

    The files are already compressed, so they are stored as is.
    """
    for archive_path, members in groupby(files, itemgetter("archive_path")):
        file = escape_path(archive_path)
        with create_file(f"{root}/{file}") as stream, zipfile.ZipFile(
            stream, "w"
        ) as archive:
            for row in members:
                member = zipfile.ZipInfo(escape_path(row["filepath"]))
                member.file_size = row["size_bytes"]
                with open_file(row["location"]) as source, archive.open(
                    member, "w"
                ) as target:
                    shutil.copyfileobj(source, target)
        n_members = len(archive.filelist)
        yield {"archive_path": archive_path, "file": file, "n_members": n_members}


register_pickle_by_value(__name__)
