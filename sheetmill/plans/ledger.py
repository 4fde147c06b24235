"""Queries that clean, summarise, aggregate and export the stored payroll table."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.jobs import exports
from sheetmill.operators import (
    ledger,
    printing,
    rates,
    sampling,
    totals,
    workbook_groups,
)
from sheetmill.plans import AS_OF
from sheetmill.schemas import SHEET_KEY
from sheetmill.sources.tables import read_table
from sheetmill.storage.scratch import new_scratch_path


def ledger_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by person-day, keeping the first row and the number of copies."""
    return ledger.deduplicate_ledger(read_table(spark, data_dir, "pay_ledger"))


def person_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee with their work date range and latest employment terms."""
    return ledger.build_person_directory(read_table(spark, data_dir, "pay_ledger"))


def days_to_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive daily rows into employment spells."""
    return ledger.rebuild_spells(read_table(spark, data_dir, "pay_ledger"))


def rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each person's SCD Type 2 history of rate, employment type and position."""
    return ledger.build_rate_history(read_table(spark, data_dir, "pay_ledger"))


def fortnight_pay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate people, days and gross pay by unit, fortnight and employment type."""
    return totals.aggregate_pay(read_table(spark, data_dir, "pay_ledger"))


def dense_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and people per office, unit, year and fortnight, zero-filling empty groups."""
    return totals.count_all_periods(read_table(spark, data_dir, "pay_ledger"))


def approx_people_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people each unit paid per fortnight and per year."""
    return totals.estimate_distinct_people(read_table(spark, data_dir, "pay_ledger"))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly rate quantiles per position and employment type."""
    return rates.estimate_quantiles(read_table(spark, data_dir, "pay_ledger"))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose rate is above five times, or below a fifth of, their group's median."""
    return rates.find_outliers(read_table(spark, data_dir, "pay_ledger"))


def roster_rate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spells whose paid rate differs from the roster rate, with the amount overpaid."""
    roster_df = read_table(spark, data_dir, "roster")
    return rates.find_rate_mismatches(
        read_table(spark, data_dir, "pay_ledger"), roster_df, AS_OF
    )


def workbook_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group workbooks into connected components linked by shared person-days."""
    return workbook_groups.group_workbooks(read_table(spark, data_dir, "pay_ledger"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 25 rows per workbook for manual review."""
    return sampling.sample_workbooks(read_table(spark, data_dir, "pay_ledger"))


def ledger_to_layout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render ledger rows in each unit's sheet layout, including headers."""
    return printing.render_sheets(read_table(spark, data_dir, "pay_ledger"))


def ledger_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger to globally sorted files and return the rows with their ranks."""
    ledger_df = read_table(spark, data_dir, "pay_ledger")
    return exports.export_sorted_ledger(ledger_df, new_scratch_path(spark, "sorted"))


def workbook_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger to workbooks and count rows written and records read back per sheet."""
    ledger_df = read_table(spark, data_dir, "pay_ledger")
    return exports.reissue_workbooks(
        ledger_df, new_scratch_path(spark, "workbooks")
    ).selectExpr(
        *SHEET_KEY,
        "data_rows AS rows_written",
        "records AS records_read",
        "first_day",
        "last_day"
    )
