"""Queries that apply the feed of resent sheets to stored copies of the ledger and the grid."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.jobs import updates
from sheetmill.operators import merges
from sheetmill.schemas import LEDGER_COLUMNS
from sheetmill.sources.tables import read_table
from sheetmill.storage.scratch import new_scratch_path


def ledger_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new person-days to the ledger and return the result."""
    output_path = new_scratch_path(spark, "ledger")
    updates.import_ledger(read_table(spark, data_dir, "pay_ledger"), output_path)
    merged = updates.append_late_sheets(
        read_table(spark, data_dir, "resent_rows"), output_path
    )
    return merged.selectExpr(*LEDGER_COLUMNS, "action = 'inserted' AS inserted")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest correction for each person-day into the ledger and return the result."""
    output_path = new_scratch_path(spark, "ledger")
    updates.import_ledger(read_table(spark, data_dir, "pay_ledger"), output_path)
    merged = updates.merge_corrections(
        read_table(spark, data_dir, "resent_rows"), output_path
    )
    return merged.select(*LEDGER_COLUMNS, "action")


def grid_replace_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each resent sheet in the grid with its latest version and return the result."""
    output_path = new_scratch_path(spark, "grid")
    updates.import_grid(read_table(spark, data_dir, "sheet_rows"), output_path)
    return updates.refresh_grid(read_table(spark, data_dir, "resent_rows"), output_path)


def resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or changed by each resent version of a sheet."""
    return merges.list_sheet_changes(read_table(spark, data_dir, "resent_rows"))


def payroll_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payroll inserts, deletes and updates caused by replacing the resent sheets."""
    output_path = new_scratch_path(spark, "payroll")
    updates.import_grid(
        read_table(spark, data_dir, "sheet_rows"), output_path, with_payroll=True
    )
    changes = updates.refresh_payroll(
        read_table(spark, data_dir, "resent_rows"), output_path
    )
    return changes.select("change_kind", "dob_text", "work_date_text", *LEDGER_COLUMNS)
