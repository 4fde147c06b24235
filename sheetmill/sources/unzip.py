"""Executor-side zip handling for the readers, since Spark cannot open zip files natively.

Python tasks extract archive members and split workbook XML into chunks of bounded size. Cell
parsing is left to Spark. Each public function maps a partition's rows, as dictionaries, to output
rows. A corrupt file yields a row with a ``problem`` instead of raising an exception.
"""

import io
import logging
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from xml.etree import ElementTree
from xml.parsers import expat

from sheetmill.storage.task_files import (
    open_file,
    register_pickle_by_value,
    sanitize_path,
)

log = logging.getLogger(__name__)

Rows = Iterable[dict]

# Errors that zipfile and the XML parsers raise on corrupt, encrypted or unsupported content.
# StorageError is excluded: a storage failure must fail the task so that Spark retries it.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    expat.ExpatError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_SHARED_STRING_CELL = re.compile(r"""<[^<>]*\st\s*=\s*["']s["']""")
# A corrupt central directory may declare a size that overflows a bigint column.
_MAX_SIZE_BYTES = 1 << 48


def _build_problem_record(path: str, problem: str, reason: object) -> dict:
    message = str(reason) or type(reason).__name__
    log.warning("%s: %s (%s)", path, problem, message)
    return {"filepath": path, "problem": problem, "message": message}


def _open_zip(path: str, content: bytes | None = None) -> zipfile.ZipFile:
    """Open a zip from ``content`` if given, otherwise directly from ``path``."""
    source = open_file(path) if content is None else io.BytesIO(content)
    starts_with_member = source.read(4) == b"PK\x03\x04"
    package = zipfile.ZipFile(source)
    # In a truncated zip, zipfile can pick up the central directory of a nested zip instead.
    if starts_with_member and all(
        member.header_offset for member in package.infolist()
    ):
        raise zipfile.BadZipFile("the zip's directory is missing")
    return package


def _inspect_archive(
    row: dict, tidy_names: bool = False
) -> tuple[zipfile.ZipFile | None, list[str], dict | None]:
    """Return the open archive, its workbook names and its problem record, if any."""
    path = row["archive_path"]
    try:
        archive = _open_zip(path, row.get("file_bytes"))
    except _CORRUPT_FILE_ERRORS as error:
        return None, [], _build_problem_record(path, "unreadable_archive", error)
    names = [name for name in archive.namelist() if name.endswith(".xlsx")]
    names = list(
        {sanitize_path(name) if tidy_names else name: name for name in names}.values()
    )
    return (
        archive,
        names,
        (
            None
            if names
            else _build_problem_record(path, "no_workbooks", "no .xlsx member")
        ),
    )


def _extract_member(archive: zipfile.ZipFile, member: dict) -> dict:
    try:
        return member | {"file_bytes": archive.read(member["member_name"])}
    except _CORRUPT_FILE_ERRORS as error:
        return member | _build_problem_record(
            member["filepath"], "unreadable_workbook", error
        )


def list_entries(archives: Rows) -> Rows:
    """Yield one row per entry in each archive's central directory."""
    for row in archives:
        archive, _, _ = _inspect_archive(row)
        for member_no, member in enumerate(archive.infolist() if archive else [], 1):
            yield {
                "archive_path": row["archive_path"],
                "member_no": member_no,
                "member_name": member.orig_filename,
                "size_bytes": member.file_size,
                "superseded": archive.getinfo(member.filename) is not member,
            }


def extract_workbooks(
    archives: Rows, names_only: bool = False, tidy_names: bool = False
) -> Rows:
    """Yield each archive's workbooks, or only their names and sizes if ``names_only`` is set."""
    for row in archives:
        path = row["archive_path"]
        archive, names, problem = _inspect_archive(row, tidy_names)
        if problem:
            yield {"archive_path": path, **problem}
        for name in names:
            member = {
                "archive_path": path,
                "member_name": name,
                "filepath": f"{path}/{name}",
            }
            if names_only:
                yield member | {
                    "size_bytes": min(archive.getinfo(name).file_size, _MAX_SIZE_BYTES)
                }
            else:
                yield _extract_member(archive, member)


def fetch_workbooks(members: Rows) -> Rows:
    """Read archive members, sorted by archive, directly from storage. Problem rows pass through."""
    for (path, problem), rows in groupby(
        members, itemgetter("archive_path", "problem")
    ):
        if problem:
            yield from rows
        else:
            archive = _open_zip(path)
            yield from (_extract_member(archive, member) for member in rows)


class _XmlPart:
    """A workbook XML part that lists items (rows or strings), validated and split between items.

    The constructor streams the whole part through a parser, which raises if the XML is malformed.
    The parser calls back into Python only while searching for the next split point.
    """

    def __init__(
        self, package: zipfile.ZipFile, name: str, item_tag: str, chunk_bytes: int
    ):
        self.dimension = None
        self._size = package.getinfo(name).file_size
        self._open = partial(package.open, name)
        if self._size <= chunk_bytes:
            self._open = partial(io.BytesIO, package.read(name))
        self._item = item_tag
        self._chunk_bytes = chunk_bytes
        self._closing_tags = ""
        self._item_no = 0
        self._cuts: list[tuple[int, int]] = []

        self._parser = expat.ParserCreate(namespace_separator=" ")
        self._parser.namespace_prefixes = True
        self._parser.XmlDeclHandler = self._declared
        self._parser.StartDoctypeDeclHandler = self._refuse_doctype
        self._parser.StartElementHandler = self._element
        try:
            self._find_cuts()
        finally:
            # Break the reference cycle between the parser and this object. It would keep the XML
            # and the open file in memory until the next full garbage collection.
            del self._parser

    def _find_cuts(self) -> None:
        with self._open() as stream:
            first_bytes = stream.read(2)
            self._encoding = {b"\xff\xfe": "utf-16-le", b"\xfe\xff": "utf-16-be"}.get(
                first_bytes
            )
            self._parser.Parse(first_bytes)
            while block := stream.read(self._chunk_bytes):
                self._parser.Parse(block)
                if self._parser.StartElementHandler is None:
                    self._item_no = None
                    self._parser.StartElementHandler = self._element
            self._parser.Parse(b"", True)

    def _declared(self, version: str, encoding: str | None, standalone: int) -> None:
        self._encoding = self._encoding or encoding

    def _refuse_doctype(self, *declaration) -> None:
        raise ValueError("workbook parts may not declare a document type")

    def _element(self, name: str, attributes: dict[str, str]) -> None:
        local_name, *prefix = name.split(" ")[1:] or [name]
        if local_name == self._item:
            self._item_starts(attributes.get("r", ""))
        elif local_name == "dimension":
            self.dimension = attributes.get("ref")
        elif local_name == "sheetData" or not self._closing_tags:
            self._closing_tags = (
                f"</{':'.join([*prefix, local_name])}>{self._closing_tags}"
            )

    def _item_starts(self, declared_no: str) -> None:
        """Record a split point before this item if one is due. Unnumbered items must be counted."""
        offset = self._parser.CurrentByteIndex
        if declared_no.isdecimal() and len(declared_no) < 10:
            self._cuts.append((offset, int(declared_no)))
            self._parser.StartElementHandler = None
        elif self._item_no is not None:
            self._item_no += 1
            if not self._cuts or offset - self._cuts[-1][0] >= self._chunk_bytes:
                self._cuts.append((offset, self._item_no))

    def chunks(self) -> Iterator[dict]:
        """Yield well-formed XML documents, each with items ``start`` to ``stop`` (exclusive)."""
        header_bytes = self._cuts[0][0] if self._cuts else 0
        bounds = [(header_bytes, 1), *self._cuts[1:], (self._size, None)]
        with self._open() as stream:
            header = stream.read(header_bytes)
            for (start_offset, start), (end_offset, stop) in pairwise(bounds):
                xml = (header + stream.read(end_offset - start_offset)).decode(
                    self._encoding or "utf-8"
                )
                xml += "" if stop is None else self._closing_tags
                yield {
                    "start": start,
                    "stop": stop,
                    "xml": xml.lstrip("\N{BYTE ORDER MARK}"),
                }


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both id and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    try:
        rels = ElementTree.fromstring(
            package.read(posixpath.join(folder, f"_rels/{name}.rels"))
        )
    except KeyError:
        return {}
    return {
        key: posixpath.normpath(posixpath.join(folder, rel.get("Target", ""))).lstrip(
            "/"
        )
        for rel in rels
        for key in (rel.get("Id"), posixpath.basename(rel.get("Type", "")))
    }


def _locate_workbook_parts(
    package: zipfile.ZipFile,
) -> tuple[list[tuple[str, str | None]], str | None]:
    """Return each sheet's name and part in workbook order, and the shared strings part, if any."""
    workbook_part = _read_relationships(package, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    sheet_list = ElementTree.fromstring(package.read(workbook_part)).find("{*}sheets")
    if sheet_list is None:
        raise ValueError("the workbook has no sheet list")
    parts = _read_relationships(package, workbook_part)
    sheets = []
    for sheet in sheet_list:
        rel_id = next(
            (value for key, value in sheet.items() if key.endswith("}id")), ""
        )
        sheets.append((sheet.get("name", ""), parts.get(rel_id)))
    strings_part = parts.get("sharedStrings", "xl/sharedStrings.xml")
    return sheets, strings_part if strings_part in package.namelist() else None


def _split_workbook(file: dict, chunk_bytes: int, pack_bytes: int) -> Rows:
    filepath = file["filepath"]
    shard = file["share"]
    num_shards = file["shares"]
    try:
        package = _open_zip(file.get("location"), file.get("file_bytes"))
        sheets, strings_part = _locate_workbook_parts(package)
    except _CORRUPT_FILE_ERRORS as error:
        yield _build_problem_record(filepath, "unreadable_workbook", error)
        return

    has_large_strings = (
        bool(strings_part) and package.getinfo(strings_part).file_size > chunk_bytes
    )
    string_chunks, strings_error = [], None
    if strings_part and (shard == 0 or not has_large_strings):
        try:
            string_chunks = _XmlPart(package, strings_part, "si", chunk_bytes).chunks()
        except _CORRUPT_FILE_ERRORS as error:
            strings_error = ValueError(
                f"the sheet needs the damaged string table: {error}"
            )

    workbook = {
        "filepath": filepath,
        "share": shard,
        "shares": num_shards,
        "strings_apart": has_large_strings,
    }
    for chunk in string_chunks:
        if has_large_strings:
            yield {
                **workbook,
                "part_no": chunk["start"] - 1,
                "strings_xml": chunk["xml"],
            }
        else:
            workbook["strings_xml"] = chunk["xml"]

    pack, pack_size, pack_no = [], 0, 0
    for sheet_no, (name, part) in enumerate(sheets, 1):
        is_in_shard = sheet_no % num_shards == shard
        if not is_in_shard and not strings_error:
            continue
        try:
            sheet_xml = _XmlPart(package, part, "row", chunk_bytes)
            if strings_error and any(
                _SHARED_STRING_CELL.search(c["xml"]) for c in sheet_xml.chunks()
            ):
                raise strings_error
        except _CORRUPT_FILE_ERRORS as error:
            details = {"bad_sheet": name, "sheets_kept": sheet_no - 1}
            yield _build_problem_record(filepath, "unreadable_sheet", error) | details
            break
        for chunk in sheet_xml.chunks() if is_in_shard else ():
            pack.append(
                {
                    "sheet_no": sheet_no,
                    "sheet": name,
                    "dimension": sheet_xml.dimension,
                    **chunk,
                }
            )
            pack_size += len(chunk["xml"])
            if pack_size >= pack_bytes:
                yield {**workbook, "part_no": pack_no, "chunks": pack}
                pack, pack_size, pack_no = [], 0, pack_no + 1
    if pack:
        yield {**workbook, "part_no": pack_no, "chunks": pack}


def cut_workbooks(files: Rows, chunk_bytes: int, pack_bytes: int) -> Rows:
    """Split each workbook's sheets, up to the first unreadable one, into packs of XML chunks.

    Each input row represents one shard (``share``) of a workbook's sheets. A shared string table
    that fits in one chunk is embedded in every pack. A larger one is emitted separately by the
    first shard, in rows whose ``part_no`` is the index of their first string. If the table is
    corrupt, the sheets that use it are unreadable. Existing problem rows pass through.
    """
    for row in files:
        if row.get("problem"):
            yield row
        else:
            yield from _split_workbook(row, chunk_bytes, pack_bytes)


def cut_members(members: Rows, chunk_bytes: int, pack_bytes: int) -> Rows:
    """Fetch archive members, sorted by archive, and split them with :func:`cut_workbooks`."""
    return cut_workbooks(fetch_workbooks(members), chunk_bytes, pack_bytes)


register_pickle_by_value(__name__)
