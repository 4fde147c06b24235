"""Render cells as Office Open XML worksheet markup.

A cell's *content* is all of its XML after the cell address. It is null for an empty cell.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.addresses import column_number_to_letters
from sheetmill.functions.numbers import NUMBER_PATTERN

# Index of the date format in the stylesheet of generated workbooks.
DATE_STYLE = 1

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# OOXML escapes characters that are illegal in XML as _xHHHH_, and likewise the leading underscore
# of literal text in that form. These patterns match both cases in URL-encoded text.
_ESCAPES = {
    "_(?=x[0-9A-Fa-f]{4}[_%])": "_x005F_",
    "%(0[0-8BCEF]|1[0-9A-F])": "_x00$1_",
    "%EF%BF%B([EF])": "_xFFF$1_",
}


def needs_escaping(text: Column) -> Column:
    """Check whether :func:`escape` may change the text."""
    # Separate substring checks are much faster than one regex class of ranges and single characters.
    substring_checks = map(
        text.contains, ["&", "<", ">", "_x", chr(0xFFFE), chr(0xFFFF)]
    )
    return reduce(or_, substring_checks, ~text.rlike(r"\A(?>\P{Cntrl}*)\z"))


def escape(text: Column) -> Column:
    """Escape text for use in a cell's XML."""
    escaped = F.url_encode(text)
    for pattern, replacement in _ESCAPES.items():
        escaped = F.regexp_replace(escaped, pattern, replacement)
    escaped = F.url_decode(escaped)
    for char, entity in _ENTITIES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(entity))
    return escaped


def text_content(text: Column) -> Column:
    """Render the content of a string cell. The text must already be escaped."""
    return F.concat(F.lit('" t="inlineStr"><is><t>'), text, F.lit("</t></is></c>"))


def number_content(text: Column, style: int | None = None) -> Column:
    """Render the content of a numeric cell."""
    prefix = '"><v>' if style is None else f'" s="{style}"><v>'
    return F.concat(F.lit(prefix), text, F.lit("</v></c>"))


def value_content(text: Column) -> Column:
    """Render numeric cell content if the text is a decimal number, else string cell content."""
    is_numeric = text.rlike(rf"\A{NUMBER_PATTERN}\z")
    return F.when(is_numeric, number_content(text)).otherwise(text_content(text))


def row_xml(row_number: Column, cell_contents: Iterable[Column]) -> Column:
    """Render a row element from its row number (a string) and cell contents, starting at column A."""
    cells = [
        F.concat(
            F.lit(f'<c r="{column_number_to_letters(column_number)}'),
            row_number,
            content,
        )
        for column_number, content in enumerate(cell_contents, 1)
    ]
    return F.concat_ws(
        "", F.lit('<row r="'), row_number, F.lit('">'), *cells, F.lit("</row>")
    )
