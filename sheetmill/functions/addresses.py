"""Spreadsheet addresses: column letters, cell addresses such as AB12, ranges such as A1:I40."""

from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName, as_column

# Maximum sheet dimensions in the XLSX format.
MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384

_ALPHABET_SIZE = len(ascii_uppercase)
_LETTER_CODE_OFFSET = ord("A") - 1
# Seven letters are enough to represent any 32-bit column number.
_MAX_INT_LETTERS = 7
_ADDRESS_PATTERN = r"[A-Z]{1,3}[0-9]{1,7}"


def column_number_to_letters(number: int) -> str:
    """Convert a column number to letters, for use in schemas: 1 is A, 26 is Z, 27 is AA."""
    quotient, digit = divmod(number - 1, _ALPHABET_SIZE)
    return (column_number_to_letters(quotient) if quotient else "") + ascii_uppercase[
        digit
    ]


def number_for(letters: str) -> int:
    """Convert column letters to a number; the inverse of :func:`column_number_to_letters`."""
    digits = (ord(letter) - _LETTER_CODE_OFFSET for letter in reversed(letters.upper()))
    return sum(
        digit * _ALPHABET_SIZE**position for position, digit in enumerate(digits)
    )


def column_letters(number: ColumnOrName, max_letters: int = _MAX_INT_LETTERS) -> Column:
    """Build an expression that converts a column number to letters: 1 is A, 26 is Z, 27 is AA."""
    number = as_column(number)
    letters = []
    for position in reversed(range(max_letters)):
        offset = number - number_for("A" * (position + 1))
        digit = F.floor(offset / _ALPHABET_SIZE**position) % _ALPHABET_SIZE
        letters.append(F.when(offset >= 0, F.char(digit + ord("A"))))
    return F.concat_ws("", *letters)


def sheet_column_letters(number: ColumnOrName) -> Column:
    """Convert a column number to letters, assuming it does not exceed ``MAX_SHEET_COLUMNS``."""
    return column_letters(number, len(column_number_to_letters(MAX_SHEET_COLUMNS)))


def address_column(address: ColumnOrName) -> Column:
    """Extract the column number from a cell address."""
    first, second, third = (
        F.ascii(F.substring(address, position, 1)) - _LETTER_CODE_OFFSET
        for position in (1, 2, 3)
    )
    first_two = first * _ALPHABET_SIZE + second
    return (
        F.when(second < 1, first)
        .when(third < 1, first_two)
        .otherwise(first_two * _ALPHABET_SIZE + third)
    )


def address_row(address: ColumnOrName) -> Column:
    """Extract the row number from a cell address."""
    return F.btrim(address, F.lit(ascii_uppercase)).try_cast("bigint")


def parse_range_bounds(range_ref: ColumnOrName) -> Column:
    """Parse a range or single address into its first and last row and column; null if invalid."""
    relative_ref = F.translate(range_ref, "$", "")
    corners = F.split(relative_ref, ":")
    rows = F.transform(corners, address_row)
    columns = F.transform(corners, address_column)
    bounds = F.struct(
        F.array_min(rows).alias("first_row"),
        F.array_max(rows).alias("last_row"),
        F.array_min(columns).alias("first_column"),
        F.array_max(columns).alias("last_column"),
    )
    return F.when(
        relative_ref.rlike(rf"\A{_ADDRESS_PATTERN}(:{_ADDRESS_PATTERN})?\z"), bounds
    )
