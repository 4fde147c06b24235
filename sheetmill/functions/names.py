"""Split and format personal names. The split functions return ``(first_name, last_name)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName
from sheetmill.layouts import LAST_COMMA_FIRST


def split_name(full_name: ColumnOrName, style: str) -> tuple[Column, Column]:
    """Split a name by the standard rule: one untrimmed token per part, null if it is missing.

    Multi-word names are split incorrectly: "De Vries, Anna" gets the first name "Vries,".
    """
    second_word = F.get(F.split(full_name, " ", 3), 1)
    if style == LAST_COMMA_FIRST:
        return second_word, F.substring_index(full_name, ",", 1)
    return F.substring_index(full_name, " ", 1), second_word


def split_name_whole(full_name: ColumnOrName, style: str) -> tuple[Column, Column]:
    """Split a name without dropping words, at the last comma or first space depending on style.

    Both parts are trimmed. If the separator is missing, the right-hand part is null.
    """
    trimmed = F.trim(full_name)
    if style == LAST_COMMA_FIRST:
        has_comma = trimmed.contains(",")
        right = F.substring_index(trimmed, ",", -1)
        left = F.left(trimmed, F.length(trimmed) - F.length(right) - 1)
        return F.when(has_comma, F.trim(right)), F.when(
            has_comma, F.trim(left)
        ).otherwise(trimmed)
    space_pos = F.instr(trimmed, " ")
    return F.substring_index(trimmed, " ", 1), F.when(
        space_pos > 0, F.trim(F.substr(trimmed, space_pos))
    )


def compose_name(
    first_name: ColumnOrName, last_name: ColumnOrName, style: str
) -> Column:
    """Format a full name in the given style; null if either part is null."""
    if style == LAST_COMMA_FIRST:
        return F.concat(last_name, F.lit(", "), first_name)
    return F.concat(first_name, F.lit(" "), last_name)
