"""Convert sheet XML to *lines*, a delimited text format that is cheap to split into rows and cells.

Each line holds a row number followed by the column letters and text of each cell. The delimiters
are control characters, which are not valid in XML.

Spark's XML parser handles any valid sheet, but costs microseconds per element. The markup that
spreadsheet programs commonly write therefore takes a regex fast path, and a chunk falls back to the
parser only if unmatched markup remains.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.addresses import (
    address_column,
    address_row,
    sheet_column_letters,
)
from sheetmill.functions.columns import ColumnOrName, as_column, switch

ROW_DELIMITER = "\x01"
TOKEN_DELIMITER = "\x02"
COLUMN_REF_TERMINATOR = "\x03"

# Until shared strings are resolved, a cell that references one has an "s" after its column letters.
_TEXT_PREFIX = COLUMN_REF_TERMINATOR + TOKEN_DELIMITER
_SHARED_STRING_PATTERN = f"s{_TEXT_PREFIX}([^{ROW_DELIMITER}{TOKEN_DELIMITER}]*)"

_STYLE_PATTERN = '(?: s="[0-9]+")?+'
_COMMON_CELL_PATTERN = (
    rf'<c r="([A-Z]+)[0-9]+"{_STYLE_PATTERN}(?: t="(?:(s)"|\w+"){_STYLE_PATTERN})?+'
    "(?:>(?:<f[^<>]*>(?:[^<]*</f>)?+)?+"
    '(?:(?:<v>|<is><t(?: xml:space="preserve")?+>)([^<\r]*)(?:</v>|</t></is>))?+'
    "</c>| ?/>)(?=<)"
)
# In a table without shared strings, most rows start with values in all of these columns. Matching
# them together is much cheaper than matching each cell separately.
_LEADING_COLUMNS = "ABCDEFGH"
_FILLED_VALUE_PATTERN = (
    '(?:><v>| s="[0-9]++"><v>| t="inlineStr"><is><t>)([^<\r]*+)</(?:v|t></is)></c>'
)
_FILLED_CELLS_PATTERN = "".join(
    f'<c r="{letter}[0-9]++"{_FILLED_VALUE_PATTERN}' for letter in _LEADING_COLUMNS
)
_FILLED_ROW_PATTERN = f'<row r="([0-9]{{1,7}})">{_FILLED_CELLS_PATTERN}(?=<)'
_FILLED_ROW_REPLACEMENT = f"{ROW_DELIMITER}$1" + "".join(
    f"{TOKEN_DELIMITER}{letter}{_TEXT_PREFIX}${group}"
    for group, letter in enumerate(_LEADING_COLUMNS, 2)
)
# Patterns for common markup and their replacements, applied in this order.
_MARKUP_REPLACEMENTS = {
    _COMMON_CELL_PATTERN: f"{TOKEN_DELIMITER}$1$2{_TEXT_PREFIX}$3",
    r"\A(?:[^<]++|<(?!!|sheetData))*+<sheetData>(?=[<\x01])": "",
    r"</row>(?:</sheetData>(?s:.*+)|(?=[<\x01]))": "",
    r'<row r="([0-9]{1,7})"(?: [^ =<>]+="[^"]*")*+ ?/?>(?=[<\x01\x02]|\z)': f"{ROW_DELIMITER}$1",
}
_XML_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}

_XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
_TEXT_SCHEMA = "struct<t: string, r: array<struct<t: string>>>"
_CELL_SCHEMA = f"struct<_r: string, _t: string, v: string, is: {_TEXT_SCHEMA}>"
_SHEET_SCHEMA = (
    f"sheetData struct<row: array<struct<_r: string, c: array<{_CELL_SCHEMA}>>>>"
)


def parse_sheet_xml(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's well-formed ``xml`` with ``lines``. Row numbering begins at ``start``."""
    xml, matched = F.col("xml"), F.col("matched")
    text = (
        F.when(~xml.contains("<sheetData>"), F.regexp_replace(xml, r"(</?)\w++:", "$1"))
        .when(
            xml.contains("inlineStr"),
            F.regexp_replace(xml, _FILLED_ROW_PATTERN, _FILLED_ROW_REPLACEMENT),
        )
        .otherwise(xml)
    )
    for pattern, replacement in _MARKUP_REPLACEMENTS.items():
        text = F.regexp_replace(text, pattern, replacement)

    rows = F.coalesce(
        F.from_xml(xml, _SHEET_SCHEMA, _XML_OPTIONS)["sheetData"]["row"], F.array()
    )
    lines = (
        F.when(F.isnotnull("rows"), _serialize_rows(F.col("rows"), F.col("start")))
        .when(
            matched.contains("&"),
            _replace_matches(matched, "(&[^;]++;)", _decode_entity),
        )
        .otherwise(matched)
    )
    return (
        chunks.withColumn("matched", text)
        .withColumn("rows", F.when(matched.contains("<"), rows))
        .select(*chunks.drop("xml").columns, lines.alias("lines"))
    )


def extract_column_letters(token: Column) -> Column:
    """Extract the column letters from the token that precedes a cell's text."""
    return F.btrim(token, F.lit(f"s{COLUMN_REF_TERMINATOR}"))


def mask_empty_cells(lines: ColumnOrName) -> Column:
    """Remove the column reference terminator from empty cells so that lookups do not match them."""
    return F.regexp_replace(
        lines, f"{_TEXT_PREFIX}(?![^{ROW_DELIMITER}{TOKEN_DELIMITER}])", TOKEN_DELIMITER
    )


def parse_shared_strings(xml: ColumnOrName) -> Column:
    """Parse a shared string table into an array of strings."""
    return F.transform(
        F.from_xml(xml, f"si array<{_TEXT_SCHEMA}>", _XML_OPTIONS)["si"],
        _extract_string_text,
    )


def extract_shared_string_indexes(lines: ColumnOrName) -> Column:
    """Return the distinct shared string indexes that the lines reference."""
    return F.array_distinct(
        F.regexp_extract_all(lines, F.lit(_SHARED_STRING_PATTERN)).try_cast(
            "array<int>"
        )
    )


def resolve_shared_strings(
    lines: ColumnOrName, lookup: Callable[[Column], Column]
) -> Column:
    """Replace each shared string index in the lines with the string that ``lookup`` returns."""
    return _replace_matches(
        as_column(lines),
        _SHARED_STRING_PATTERN,
        lambda index: F.concat_ws(
            "", F.lit(_TEXT_PREFIX), lookup(index.try_cast("int"))
        ),
    )


def unescape(text: Column) -> Column:
    """Decode OOXML ``_xHHHH_`` escapes. Surrogates are not valid characters and stay escaped."""
    escape_pattern = "_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_"
    return _replace_matches(
        text, escape_pattern, lambda code: F.decode(F.unhex(code), "UTF-16BE")
    )


def _replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each regex match with the result of ``replacement`` on its first capture group."""

    def append_replacement(segment: Column, match: Column) -> Column:
        return F.when(match.isNull(), segment).otherwise(
            F.concat(segment, replacement(match))
        )

    matches = F.regexp_extract_all(text, F.lit(pattern))
    return F.array_join(
        F.zip_with(F.split(text, pattern), matches, append_replacement), ""
    )


def _decode_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, "#x?(.*);", 1)
    is_hex = entity.startswith("&#x")
    code_point = F.when(is_hex, F.conv(digits, 16, 16)).otherwise(
        F.conv(digits, 10, 16)
    )
    byte_order_mark = F.lit("0000FEFF")
    character = F.decode(
        F.unhex(F.concat(byte_order_mark, F.lpad(code_point, 8, "0"))), "UTF-32"
    )
    return switch(entity, _XML_ENTITIES).otherwise(character)


def _extract_string_text(element: Column) -> Column:
    """Concatenate a string element's text runs, excluding phonetic hints."""
    return F.concat_ws("", element["t"], element["r"]["t"])


def _fill_missing_indexes(indexes: Column, first_index: Column) -> Column:
    """Fill each omitted row or column index with the previous index plus one."""
    return F.aggregate(
        indexes,
        F.array(first_index - 1).cast("array<bigint>"),
        lambda acc, index: F.array_append(
            acc, F.coalesce(index, F.element_at(acc, -1) + 1)
        ),
        lambda acc: F.slice(acc, 2, F.size(acc)),
    )


def _serialize_rows(rows: Column, first_row: Column) -> Column:
    """Serialize parsed row elements to the delimited line format."""

    def serialize_cell(cell: Column, column_no: Column) -> Column:
        text = F.when(
            cell["_t"] == "inlineStr", _extract_string_text(cell["is"])
        ).otherwise(cell["v"])
        shared_marker = F.when(cell["_t"] == "s", "s")
        letters = sheet_column_letters(column_no)
        return F.concat_ws(
            "",
            F.lit(TOKEN_DELIMITER),
            letters,
            shared_marker,
            F.lit(_TEXT_PREFIX),
            text,
        )

    def serialize_row(row: Column, row_no: Column) -> Column:
        column_nos = _fill_missing_indexes(
            F.transform(row["c"]["_r"], address_column), F.lit(1)
        )
        return F.concat_ws(
            "",
            F.lit(ROW_DELIMITER),
            row_no,
            F.zip_with(row["c"], column_nos, serialize_cell),
        )

    def get_declared_row_no(row: Column) -> Column:
        return F.coalesce(
            row["_r"].try_cast("bigint"), address_row(F.get(row["c"], 0)["_r"])
        )

    row_nos = _fill_missing_indexes(F.transform(rows, get_declared_row_no), first_row)
    return F.array_join(F.zip_with(rows, row_nos, serialize_row), "")
