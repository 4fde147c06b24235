"""Queries that stream all available data from a table and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.jobs.payroll import PAYROLL
from sheetmill.jobs.updates import LEDGER_TABLE, import_ledger
from sheetmill.plans import AS_OF
from sheetmill.schemas import LEDGER_COLUMNS
from sheetmill.sources.grids import GRID_TABLE
from sheetmill.sources.tables import read_table, read_table_stream
from sheetmill.sources.workbooks import count_wide_cells
from sheetmill.storage.scratch import new_scratch_path
from sheetmill.storage.store import TableStore
from sheetmill.streaming import arrivals, feeds, monitors


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of workbooks and return the resulting grid."""
    files_df = read_table_stream(spark, data_dir, "workbook_files")
    output_path = new_scratch_path(spark, "grid")
    arrivals.ingest_workbooks(files_df, output_path).awaitTermination()
    return count_wide_cells(TableStore(spark, output_path).read(GRID_TABLE))


def stream_archive_to_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of archives into the payroll table and return the result."""
    archives_df = read_table_stream(spark, data_dir, "zip_archives")
    output_path = new_scratch_path(spark, "payroll")
    arrivals.maintain_payroll(archives_df, output_path).awaitTermination()
    return TableStore(spark, output_path).read(PAYROLL).select(*LEDGER_COLUMNS)


def stream_roster_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode a stream of roster lines into daily rows."""
    lines_df = read_table_stream(spark, data_dir, "roster_lines")
    output_path = new_scratch_path(spark, "days")
    arrivals.expand_rosters(lines_df, output_path, AS_OF).awaitTermination()
    return TableStore(spark, output_path).read(arrivals.DAYS_TABLE)


def stream_sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed records from the feed, whose rows may arrive before their header."""
    feed_df = read_table_stream(spark, data_dir, "resent_rows")
    output_path = new_scratch_path(spark, "records")
    feeds.extract_records(feed_df, output_path).awaitTermination()
    return TableStore(spark, output_path).read(feeds.RECORDS_TABLE)


def stream_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's corrections into the ledger and return the result."""
    feed_df = read_table_stream(spark, data_dir, "resent_rows")
    output_path = new_scratch_path(spark, "ledger")
    import_ledger(read_table(spark, data_dir, "pay_ledger"), output_path)
    feeds.maintain_ledger(feed_df, output_path).awaitTermination()
    return (
        TableStore(spark, output_path)
        .read(LEDGER_TABLE)
        .select(*LEDGER_COLUMNS, "delivery_id")
    )


def stream_latest_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each resent sheet, regardless of arrival order."""
    feed_df = read_table_stream(spark, data_dir, "resent_rows")
    output_path = new_scratch_path(spark, "grid")
    feeds.maintain_sheets(feed_df, output_path).awaitTermination()
    return TableStore(spark, output_path).read(GRID_TABLE)


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's deliveries, rows and delays by send date."""
    feed_df = read_table_stream(spark, data_dir, "resent_rows")
    output_path = new_scratch_path(spark, "intake")
    monitors.monitor_intake(feed_df, output_path).awaitTermination()
    return TableStore(spark, output_path).read(monitors.DAILY_INTAKE_TABLE)


def stream_fortnight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count rows, distinct person-days and people per fortnight."""
    ledger_df = read_table_stream(spark, data_dir, "pay_ledger")
    output_path = new_scratch_path(spark, "totals")
    monitors.monitor_fortnights(ledger_df, output_path).awaitTermination()
    return TableStore(spark, output_path).read(monitors.FORTNIGHT_TOTALS_TABLE)
