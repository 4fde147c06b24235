"""Queries over the roster of employment spells."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sheetmill.jobs import exports, rosters
from sheetmill.operators import categories, identity, records, spells, workforce
from sheetmill.plans import AS_OF
from sheetmill.schemas import CATEGORIES
from sheetmill.sources.tables import read_table
from sheetmill.storage.scratch import new_scratch_path

# First date covered by the raw grid; earlier dates are in the ledger.
GRID_START = date(2023, 1, 1)


def spells_to_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each spell into one row per day, with hourly rate, fortnight and year."""
    return spells.expand_spells(read_table(spark, data_dir, "roster"), AS_OF).select(
        "spell_id",
        "work_date",
        "first_name",
        "last_name",
        "full_name_one",
        "full_name_two",
        "dob",
        "hourly_rate",
        "emp_start",
        "emp_end",
        *CATEGORIES,
        "fortnight",
        "pay_year",
    )


def pay_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension with pay years and fortnights that covers all spells."""
    return spells.build_calendar(read_table(spark, data_dir, "roster"), AS_OF)


def overlapping_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping spells that belong to the same person."""
    return spells.find_overlaps(read_table(spark, data_dir, "roster"), AS_OF)


def daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and total hourly cost per unit and day."""
    return workforce.compute_daily_headcount(
        read_table(spark, data_dir, "roster"), AS_OF
    )


def wage_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up employed days and wage cost by unit, department and year, with subtotals."""
    return workforce.roll_up_wage_cost(read_table(spark, data_dir, "roster"), AS_OF)


def starters_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute starters, rehires, leavers and closing headcount per unit and fortnight."""
    return workforce.compute_turnover(read_table(spark, data_dir, "roster"), AS_OF)


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the grid with the roster and return people with missing or unexpected days."""
    paid_df = records.convert_dates(
        records.find_records(read_table(spark, data_dir, "sheet_rows"))
    )
    return workforce.reconcile(
        read_table(spark, data_dir, "roster"), paid_df, GRID_START, AS_OF
    )


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each spell to a person ID by fuzzy matching on name and date of birth."""
    return identity.cluster_people(read_table(spark, data_dir, "roster"))


def roster_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each spell's category codes and report the fields with unmatched labels."""
    codes_df = read_table(spark, data_dir, "code_labels")
    return categories.look_up_codes(read_table(spark, data_dir, "roster"), codes_df)


def roster_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the roster to JSON Lines and read it back."""
    roster_df = read_table(spark, data_dir, "roster")
    return rosters.export_roster(roster_df, new_scratch_path(spark, "roster"))


def roster_to_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the roster's daily rows to workbooks and summarise each sheet."""
    roster_df = read_table(spark, data_dir, "roster")
    manifest = exports.roster_to_workbooks(
        roster_df, new_scratch_path(spark, "workbooks"), AS_OF
    )
    return exports.summarise_written_sheets(manifest).drop("records")
