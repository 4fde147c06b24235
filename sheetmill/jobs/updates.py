"""Applying a feed of resent sheets to a stored ledger, grid or payroll table.

A large table is sliced by pay period, and each slice's files hold ranges of workbooks. An update
rewrites only the files that hold a row which the feed touches, and commits them at once, so a
stopped run leaves the old table whole. A plain table must be imported once, which lays it out like
that and adds the columns in which merges note where each row came from.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.paths import path_unit, path_year, sheet_fortnight
from sheetmill.functions.periods import day_slice, period_slice
from sheetmill.jobs.payroll import PAYROLL, QUARANTINE
from sheetmill.operators import merges
from sheetmill.operators.dedupe import keep_first
from sheetmill.operators.key_sets import split_off_unique
from sheetmill.operators.records import (
    convert_dates,
    convert_keeping_texts,
    find_records,
)
from sheetmill.schemas import (
    DATE_TEXTS,
    DELIVERED_SHEET,
    LEDGER,
    PERSON_DAY,
    RECORD,
    SHEET,
    WRITTEN_PERSON_DAY,
)
from sheetmill.sources.grids import GRID
from sheetmill.storage.scratch import checkpoint, spooled
from sheetmill.storage.store import Change, Merged, Slicing, Store, clustered

LEDGER_TABLE = "ledger"
COPIES = "copies"
CHANGES = "changes"

# Tables that are sliced by delivery put this many consecutive ones together, in a ring of slices.
DELIVERIES_PER_SLICE = 1_000
DELIVERY_SLICES = 1_024


def by_delivery(*within: str) -> Slicing:
    """The layout of a table whose key is ``delivery_id`` and these columns."""
    ring = F.expr(
        f"int(pmod(delivery_id div {DELIVERIES_PER_SLICE}, {DELIVERY_SLICES}))"
    )
    return Slicing(ring, ["delivery_id", *within])


def by_day(key: Sequence[str] = PERSON_DAY) -> Slicing:
    """The layout of a table of person-days. A resent sheet's people mostly share their workbook."""
    return Slicing(day_slice(), key, cluster=["filepath"])


def by_sheet() -> Slicing:
    """The layout of a grid. A sheet's slice follows from its names alone."""
    fortnight = F.coalesce(sheet_fortnight("sheet", path_unit("filepath")), F.lit(0))
    return Slicing(
        period_slice(path_year("filepath"), fortnight), SHEET, [*SHEET, "row_num"]
    )


def import_ledger(ledger: DataFrame, output: str) -> None:
    """Store a copy of a plain ledger as the target of merges."""
    with Store(ledger.sparkSession, output).begin() as change:
        change.load(LEDGER_TABLE, merges.as_merge_target(ledger), by_day())


def import_grid(grid: DataFrame, output: str, with_payroll: bool = False) -> None:
    """Store a copy of a grid as the target of merges, and maybe its records and payroll table."""
    with Store(grid.sparkSession, output).begin() as change:
        undelivered = grid.withColumn("delivery_id", F.lit(None).cast("bigint"))
        is_sliced = change.load(GRID, undelivered, by_sheet())
        if with_payroll:
            _import_payroll(change, grid, is_sliced)


def _import_payroll(change: Change, grid: DataFrame, is_sliced: bool) -> None:
    """Store all records of a grid, and the first of each person-day.

    Finding the records brings each sheet's rows together, so they are written from where they are.
    Of a large table, only the person-days that may have copies are shuffled again.
    """
    layout = by_day(WRITTEN_PERSON_DAY) if is_sliced else None
    copies = change.load_arranged(COPIES, _typed_records(grid), layout)
    if layout:
        contested, unique = split_off_unique(copies, layout.key)
        firsts = unique.unionByName(
            clustered(keep_first(contested, layout.key, RECORD), layout)
        )
    else:
        firsts = keep_first(copies, WRITTEN_PERSON_DAY, RECORD)
    change.load_arranged(PAYROLL, firsts, layout)


def append_late_sheets(feed: DataFrame, output: str) -> DataFrame:
    """Add the feed's person-days that the stored ledger lacks; no stored row changes."""
    records = convert_dates(find_records(feed, sheet_key=DELIVERED_SHEET))
    store = Store(feed.sparkSession, output)
    with store.begin() as change:
        change.extend(LEDGER_TABLE, records, by_day(), merges.new_person_days)
    return store.read(LEDGER_TABLE)


def merge_corrections(feed: DataFrame, output: str) -> DataFrame:
    """Merge the feed into the stored ledger so that each person-day's newest record wins."""
    store = Store(feed.sparkSession, output)
    with store.begin() as change:
        correct_ledger(change, find_records(feed, sheet_key=DELIVERED_SHEET))
    return store.read(LEDGER_TABLE)


def correct_ledger(change: Change, records: DataFrame) -> None:
    """Merge raw records into the ledger, and those without a whole person-day into a quarantine."""
    is_whole = F.expr(" AND ".join(f"{field} IS NOT NULL" for field in PERSON_DAY))
    with spooled(convert_keeping_texts(records)) as typed:
        accepted = typed.filter(is_whole).drop(*DATE_TEXTS)
        change.merge(
            LEDGER_TABLE, accepted, by_day(), merges.apply_corrections, reread=True
        )
        change.extend(
            QUARANTINE, typed.filter(~is_whole), by_delivery(*RECORD), merges.new_rows
        )


def refresh_grid(feed: DataFrame, output: str) -> DataFrame:
    """Replace every resent sheet of the stored grid, as a whole, by its newest version."""
    store = Store(feed.sparkSession, output)
    with store.begin() as change:
        refresh_sheets(change, feed)
    return store.read(GRID)


def refresh_sheets(change: Change, feed: DataFrame) -> Merged:
    """Merge feed rows into the grid."""
    rows = feed.select(
        *feed.drop("delivery_id", "sent_at", "received_at").columns, "delivery_id"
    )
    return change.merge(GRID, rows, by_sheet(), merges.replace_sheets)


def refresh_payroll(feed: DataFrame, output: str) -> DataFrame:
    """Replace resent sheets and keep the stored payroll equal to that of the new grid.

    Only the person-days in the old and new versions of those sheets are decided again, among all
    their stored copies. So a day that a sheet withdraws is deleted, unless a copy elsewhere takes
    its place. The changes are returned, and appended to a table under the ``version`` of the
    commit.
    """
    layout = by_day(WRITTEN_PERSON_DAY)
    with Store(feed.sparkSession, output).begin() as change:
        withdrawn, added = (
            checkpoint(_typed_records(x)) for x in refresh_sheets(change, feed)
        )
        touched = withdrawn.unionByName(added)

        def exchange(stored: DataFrame, _: DataFrame) -> DataFrame:
            remaining = stored.join(withdrawn.hint("merge"), list(RECORD), "left_anti")
            return remaining.unionByName(added)

        copies = change.merge(COPIES, touched, layout, exchange).after
        firsts = keep_first(copies, layout.key, RECORD)
        payroll = change.merge(PAYROLL, touched, layout, lambda *_: firsts)
        changes = merges.changes_between(*payroll, layout.key, LEDGER)
        return change.append(
            CHANGES, changes.withColumn("version", F.lit(change.version))
        )


def _typed_records(grid: DataFrame) -> DataFrame:
    return convert_keeping_texts(find_records(grid))
