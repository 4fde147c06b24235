"""Parse and convert spreadsheet numbers and dates, which arrive as possibly malformed strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName, as_column

# Matches a decimal number. Stricter than Spark's cast, which also accepts 'NaN', '1d' and '.5'.
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,2})?"

# Date serials count days from 1899-12-30; the maximum serial corresponds to 9999-12-31.
SERIAL_EPOCH = "DATE '1899-12-30'"
MAX_DATE_SERIAL = 2958465


def is_number(text: ColumnOrName) -> Column:
    """Check whether the text is a decimal number, ignoring surrounding spaces; null if it is null."""
    return as_column(text).rlike(rf"\A *{NUMBER_PATTERN} *\z")


def to_number(text: ColumnOrName) -> Column:
    """Parse the text as a double; null if it is not a number."""
    return F.when(is_number(text), as_column(text).try_cast("double"))


def serial_to_date(text: ColumnOrName, truncate: bool = False) -> Column:
    """Convert a date serial to a date; null if the text is non-numeric or out of range.

    The fractional part is the time of day. It is rounded half up, or dropped if ``truncate`` is set.
    """
    text = as_column(text)
    serial = text.try_cast("double")
    # Round via half days: doubling is exact in binary floating point, whereas adding 0.5 is not.
    days = (
        serial.cast("int")
        if truncate
        else F.shiftright((serial * 2).cast("int") + 1, 1)
    )
    # Fast path: nearly all serials are five-digit integers, which need no regex or cast to double.
    int_serial = text.try_cast("int")
    is_five_digit = (
        (F.octet_length(text) == 5)
        & text.between("10000", "99999")
        & (int_serial >= 10000)
    )
    is_valid_serial = is_number(text) & serial.between(0, MAX_DATE_SERIAL)
    return days_to_date(F.when(is_five_digit, int_serial).when(is_valid_serial, days))


def days_to_date(days: ColumnOrName) -> Column:
    """Convert an integer number of days since the spreadsheet epoch to a date."""
    return F.date_add(F.expr(SERIAL_EPOCH), days)


def date_to_serial(day: ColumnOrName) -> Column:
    """Convert a date to the number of days since the spreadsheet epoch."""
    return F.datediff(day, F.expr(SERIAL_EPOCH))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")
