"""Date sets encoded as bitmasks: the calendar is split into blocks, with one bit per day.

``bit_or`` can then union a person's days before the shuffle, however many rows duplicate them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName, as_column

DAYS_PER_BLOCK = 32


def day_block(day: ColumnOrName) -> Column:
    """Return the index of the block that contains the date."""
    return F.floor(F.unix_date(day) / DAYS_PER_BLOCK).cast("int")


def block_offset_to_date(block: ColumnOrName, offset: Column | int) -> Column:
    """Return the date at a zero-based offset within a block."""
    return F.date_from_unix_date(as_column(block) * DAYS_PER_BLOCK + offset)


def day_bitmask(day: ColumnOrName) -> Column:
    """Return a bitmask with only this date's bit set."""
    offset = F.pmod(F.unix_date(day), F.lit(DAYS_PER_BLOCK))
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def date_range_bitmask(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the bitmask of an inclusive date range. Both dates must be in the same block."""
    return day_bitmask(end_date) * 2 - day_bitmask(start_date)


def earliest_day(block: ColumnOrName, bits: Column) -> Column:
    """Return the earliest date in a bitmask; null if no bit is set."""
    return F.when(
        bits != 0, block_offset_to_date(block, F.bit_count(bits.bitwiseAND(-bits) - 1))
    )


def bitmask_to_dates(block: ColumnOrName, bits: Column) -> Column:
    """Decode a bitmask into an array of dates in ascending order."""
    offsets = F.sequence(F.lit(0), F.lit(DAYS_PER_BLOCK - 1))
    set_bit_offsets = F.filter(offsets, lambda offset: F.getbit(bits, offset) == 1)
    return F.transform(
        set_bit_offsets, lambda offset: block_offset_to_date(block, offset)
    )
