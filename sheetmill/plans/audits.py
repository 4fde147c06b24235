"""Data quality queries on the raw grid: naming, value profiles, duplicates and dropped records."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import copies, filing, profiles, quality
from sheetmill.sources.tables import read_table


def file_name_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the folder, unit, year and fortnight from each sheet's file path and name."""
    return filing.parse_sheet_names(read_table(spark, data_dir, "sheet_rows"))


def misfiled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose work date falls outside their sheet's pay period."""
    return filing.find_misfiled_records(read_table(spark, data_dir, "sheet_rows"))


def stranded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records excluded from the payroll because of a missing or reformatted header."""
    return filing.recover_orphan_records(read_table(spark, data_dir, "sheet_rows"))


def missing_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fortnightly sheets that are missing or empty in each yearly workbook."""
    return filing.find_missing_sheets(read_table(spark, data_dir, "sheet_rows"))


def serial_date_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw date values to show where rounding and truncation differ or both fail."""
    return profiles.profile_serials(read_table(spark, data_dir, "sheet_rows"))


def full_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile full names to show which ones the standard split parses incorrectly."""
    return profiles.profile_names(read_table(spark, data_dir, "sheet_rows"))


def grid_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, numeric and distinct counts and value lengths per layout and field."""
    return profiles.profile_fields(read_table(spark, data_dir, "sheet_rows"))


def frequent_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each column's most frequent values, such as type markers and other recurring labels."""
    return profiles.find_frequent_values(read_table(spark, data_dir, "sheet_rows"))


def sheet_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's rows by class: kept, duplicate, header, blank, orphan or junk."""
    return quality.count_rows_by_class(read_table(spark, data_dir, "sheet_rows"))


def rule_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payroll rows that differ between the standard and lenient rule sets."""
    return quality.compare_rule_sets(read_table(spark, data_dir, "sheet_rows"))


def duplicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables duplicated within or across sheets, along with their originals."""
    return copies.find_duplicate_tables(read_table(spark, data_dir, "sheet_rows"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person-days with conflicting duplicates that keep-first deduplication would hide."""
    return copies.find_conflicts(read_table(spark, data_dir, "sheet_rows"))


def near_duplicate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sheets with nearly identical sets of person-days, such as edited copies."""
    return copies.find_similar_sheets(read_table(spark, data_dir, "sheet_rows"))
