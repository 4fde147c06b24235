"""Queries that transform the raw grid into the payroll table, including intermediate steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.columns import count_distinct
from sheetmill.jobs import payroll
from sheetmill.operators import headers, records
from sheetmill.schemas import LEDGER_COLUMNS, PERIOD_KEY, PERSON_KEY, RECORD_KEY
from sheetmill.sources.tables import read_table, table_path
from sheetmill.storage.scratch import new_scratch_path


def payroll_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the grid's three layouts into one payroll table, dropping junk and duplicates."""
    grid_path = table_path(data_dir, "sheet_rows")
    return payroll.build_payroll(spark, grid_path, new_scratch_path(spark, "payroll"))


def payroll_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the row count of the payroll table."""
    n_rows = payroll.count_payroll(spark, table_path(data_dir, "sheet_rows"))
    return spark.sql("SELECT bigint(:n_rows) AS n_rows", {"n_rows": n_rows})


def payroll_normalise_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payroll table with the lenient rules, sorted and ranked by person and day."""
    return payroll.build_sorted_payroll(spark, table_path(data_dir, "sheet_rows"))


def archive_to_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payroll table from all workbooks in the archives."""
    archives_path = table_path(data_dir, "zip_archives")
    return payroll.archives_to_payroll(
        spark, archives_path, new_scratch_path(spark, "payroll")
    )


def archive_to_payroll_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lenient, sorted payroll from the archives twice; the rerun uses the cached grid."""
    archives_path = table_path(data_dir, "zip_archives")
    output_path = new_scratch_path(spark, "grid")
    payroll.archives_to_sorted_payroll(spark, archives_path, output_path)
    return payroll.archives_to_sorted_payroll(spark, archives_path, output_path)


def archive_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's load status; a date that is not an Excel serial rejects the archive."""
    archives_path = table_path(data_dir, "zip_archives")
    return payroll.load_sound_archives(
        spark, archives_path, new_scratch_path(spark, "payroll")
    )


def payroll_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined records, each with its first invalid field."""
    grid_path = table_path(data_dir, "sheet_rows")
    quarantine_df = payroll.validate_records(
        spark, grid_path, new_scratch_path(spark, "records")
    )
    return quarantine_df.select(*RECORD_KEY, "field_name", "raw_value", "n_faults")


def payroll_publish_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payroll table twice to the same path and summarise it by unit and period."""
    grid_path = table_path(data_dir, "sheet_rows")
    output_path = new_scratch_path(spark, "published")
    payroll.publish_payroll(spark, grid_path, output_path)
    published_df = payroll.publish_payroll(spark, grid_path, output_path)
    return published_df.groupBy("unit", *PERIOD_KEY).agg(
        F.count("*").alias("n_rows"),
        count_distinct(*PERSON_KEY).alias("n_people"),
        F.min("work_date").alias("first_day"),
        F.max("work_date").alias("last_day"),
    )


def header_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid row's concatenated text and, for header rows, the matching layout."""
    return headers.detect_headers(read_table(spark, data_dir, "sheet_rows"))


def table_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid row's running header counts and the nearest header at or above it."""
    return headers.segment_tables(read_table(spark, data_dir, "sheet_rows"))


def sheet_header_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise headers per sheet to find sheets with missing, repeated or mixed headers."""
    return headers.summarise_headers(read_table(spark, data_dir, "sheet_rows"))


def layout_records_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct records of all layouts in the canonical columns, as raw strings."""
    grid_df = read_table(spark, data_dir, "sheet_rows")
    return records.find_records(grid_df).select(*LEDGER_COLUMNS).distinct()
