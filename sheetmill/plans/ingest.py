"""Queries that read archives, workbooks and sheet dumps."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.cells import count_non_null, row_cells
from sheetmill.jobs import ingest
from sheetmill.schemas import ROW_KEY, SHEET_KEY
from sheetmill.sources.archives import list_members
from sheetmill.sources.files import build_inventory, filter_workbooks
from sheetmill.sources.grids import get_letter_columns
from sheetmill.sources.tables import read_table, table_path
from sheetmill.sources.workbooks import ParsedWorkbooks, count_wide_cells
from sheetmill.storage.scratch import new_scratch_path

# Timestamp of the first of the three runs in :func:`ingest_resume`.
FIRST_RUN_AT = datetime(2023, 7, 1, tzinfo=UTC)


def archive_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all workbooks in the archives and return the stored raw grid."""
    archives_path = table_path(data_dir, "zip_archives")
    return count_wide_cells(
        ingest.ingest_archives(spark, archives_path, new_scratch_path(spark, "grid"))
    )


def folder_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all standalone workbooks and return the stored raw grid."""
    files_path = table_path(data_dir, "workbook_files")
    return count_wide_cells(
        ingest.ingest_folder(spark, files_path, new_scratch_path(spark, "grid"))
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and cells per sheet after an interrupted ingest, a restart and a no-op rerun."""
    files_path = table_path(data_dir, "workbook_files")
    output_path = new_scratch_path(spark, "grid")
    interrupted_run = ingest.ingest_in_batches(
        spark, files_path, output_path, FIRST_RUN_AT, min_batches=2
    )
    next(interrupted_run)
    interrupted_run.close()
    ingest.ingest_new_files(spark, files_path, output_path)
    grid_df = ingest.ingest_new_files(spark, files_path, output_path)
    return grid_df.groupBy(*SHEET_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum(count_non_null(row_cells(grid_df))).alias("n_cells"),
    )


def ingest_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each skipped or partially ingested archive and workbook, with the reason."""
    archives_path = table_path(data_dir, "zip_archives")
    files_path = table_path(data_dir, "workbook_files")
    return ingest.report_ingest_errors(
        spark, archives_path, files_path, new_scratch_path(spark, "problems")
    )


def archive_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each archive and flag those selected for ingestion."""
    return list_members(read_table(spark, data_dir, "zip_archives"))


def workbook_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each standalone file's path parts, size, workbook flags and first identical copy."""
    return build_inventory(read_table(spark, data_dir, "workbook_files"))


def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheets of each standalone workbook with their positions and used ranges."""
    workbooks_df = filter_workbooks(read_table(spark, data_dir, "workbook_files"))
    return ParsedWorkbooks(workbooks_df, only_ranges=True).sheets()


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per populated cell of each standalone workbook."""
    return ParsedWorkbooks(
        filter_workbooks(read_table(spark, data_dir, "workbook_files"))
    ).cells()


def sheet_files_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dumped sheets separately, combine them and format each row as 'A=...|B=...'."""
    dumps_df = read_table(spark, data_dir, "sheet_dumps")
    grid_df = ingest.combine_sheets(dumps_df, new_scratch_path(spark, "sheets"))
    letter_columns = get_letter_columns(grid_df)
    labels = F.lit([f"{letter}=" for letter in letter_columns])
    labelled_cells = F.zip_with(
        labels, F.array(*letter_columns), lambda label, text: F.concat(label, text)
    )
    return grid_df.select(
        *ROW_KEY,
        F.concat_ws("|", labelled_cells).alias("row_text"),
        F.lit(len(letter_columns)).alias("grid_width"),
    )
