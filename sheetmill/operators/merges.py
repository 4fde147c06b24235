"""Merging sheets that were sent again or sent late into what is already stored.

Each merge takes the stored rows of the keys that a feed touches, and the feed's own rows, and
returns the rows to store. Applying it twice changes nothing. Stored rows that came from no delivery
have a null ``delivery_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.dedupe import keep_first
from sheetmill.operators.partitioning import join_nulls_equal, running, with_totals
from sheetmill.operators.records import find_records
from sheetmill.schemas import (
    DELIVERED_SHEET,
    LEDGER,
    PERSON_DAY,
    RECORD,
    ROW,
    SHEET,
    TERMS,
)
from sheetmill.storage.scratch import checkpoint


def as_merge_target(ledger: DataFrame) -> DataFrame:
    """A plain ledger with the columns in which merges note where a row came from."""
    return ledger.selectExpr(
        *LEDGER,
        "bigint(NULL) AS delivery_id",
        "bigint(NULL) AS row_num",
        "int(NULL) AS layout",
        "'kept' AS action",
    )


def new_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Every row that is not stored yet, once."""
    return rows.subtract(stored.select(*rows.columns))


def new_person_days(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The earliest delivered record of each person-day that is not stored yet."""
    firsts = keep_first(records, PERSON_DAY, ["delivery_id", *RECORD])
    known = stored.select(*PERSON_DAY).distinct()
    additions = join_nulls_equal(firsts, known.hint("merge"), PERSON_DAY, "left_anti")
    return additions.withColumn("action", F.lit("inserted")).select(*stored.columns)


def apply_corrections(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Let the newest delivered record of each person-day replace all its rows, or be added.

    The records must have complete person-days. One that is older than the stored row loses.
    """
    offered = records.withColumns({"action": F.lit("updated"), "is_new": F.lit(True)})
    rows = stored.withColumn("is_new", F.lit(False)).unionByName(offered)
    newest_first = [F.isnull("delivery_id"), F.bitwise_not("delivery_id"), *RECORD]
    # A replayed record ties with its stored self, which sorts first, so the action stays.
    ranked = F.struct(
        *newest_first, "is_new", *rows.drop(*PERSON_DAY, *RECORD, "is_new").columns
    )
    return (
        rows.groupBy(*PERSON_DAY)
        .agg(F.min(ranked).alias("winner"), F.every("is_new").alias("is_new_day"))
        .select(*PERSON_DAY, "is_new_day", "winner.*")
        .withColumn("action", F.expr("if(is_new_day, 'inserted', action)"))
        .select(*stored.columns)
    )


def replace_sheets(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Keep of every resent sheet exactly the rows of its newest version."""
    versions = stored.filter("delivery_id IS NOT NULL").unionByName(
        feed, allowMissingColumns=True
    )
    newest = with_totals(versions, SHEET, {"newest": (F.max, "delivery_id")})
    rows = keep_first(newest.filter("delivery_id = newest"), ROW, ["delivery_id"])
    return rows.select(*stored.columns)


def changes_between(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """What turns one table into another, where each has one row per key, as ``change_kind``.

    A row is an 'insert' or a 'delete', or gives an 'update_before' and an 'update_after'.
    """
    row = F.struct(*dict.fromkeys([*key, *columns]))
    before, after = (
        rows.select(*key, row.alias(n)) for rows, n in ((old, "old"), (new, "new"))
    )
    sides = """stack(2,
        if(new IS NULL, 'delete', 'update_before'), old,
        if(old IS NULL, 'insert', 'update_after'), new
    ) AS (change_kind, row)"""
    differing = join_nulls_equal(before, after, key, "full").filter("NOT old <=> new")
    return (
        differing.selectExpr(sides)
        .filter("row IS NOT NULL")
        .select("change_kind", "row.*")
    )


def list_changes(feed: DataFrame) -> DataFrame:
    """The person-days that each version of a sheet added, removed or changed against the last."""
    previous = {"previous_delivery_id": (F.max, "delivery_id")}
    versions = feed.select(*DELIVERED_SHEET).distinct()
    steps = checkpoint(
        running(versions, SHEET, "delivery_id", previous, include_current=False)
        .filter("previous_delivery_id IS NOT NULL")
        .selectExpr("*", "explode(array(previous_delivery_id, delivery_id)) AS version")
    )
    records = find_records(feed, sheet_key=DELIVERED_SHEET).select(
        *SHEET,
        *PERSON_DAY,
        F.col("delivery_id").alias("version"),
        F.struct("row_num", "layout", F.struct(*TERMS).alias("terms")).alias("record"),
    )
    kind = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        records.join(steps, [*SHEET, "version"])
        .groupBy(*DELIVERED_SHEET, "previous_delivery_id", *PERSON_DAY)
        .agg(
            F.expr("(min(record) FILTER (WHERE version != delivery_id)).terms AS old"),
            F.expr("(min(record) FILTER (WHERE version = delivery_id)).terms AS new"),
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *SHEET,
            "delivery_id",
            "first_name",
            "last_name",
            "dob AS dob_text",
            "work_date AS work_date_text",
            "previous_delivery_id",
            f"{kind} AS change_kind",
            "old.hourly_rate AS old_rate",
            "new.hourly_rate AS new_rate",
        )
    )
