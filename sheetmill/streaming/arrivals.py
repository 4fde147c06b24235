"""Streaming ingestion of workbooks, archives and JSON Lines rosters."""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sheetmill.functions.paths import WORKBOOK_SUFFIX
from sheetmill.jobs.ingest import IngestFn, append_grid, process_new_files
from sheetmill.jobs.payroll import PAYROLL, QUARANTINE
from sheetmill.jobs.updates import slice_by_day
from sheetmill.operators.dedupe import keep_first
from sheetmill.operators.records import convert_dates_keeping_raw, find_records
from sheetmill.operators.spells import expand_spells
from sheetmill.schemas import PERIOD_KEY, PERSON_KEY, RECORD_KEY, RAW_PERSON_DAY_KEY
from sheetmill.sources.archives import unpack_archives
from sheetmill.sources.files import find_files, filter_workbooks
from sheetmill.sources.rosters import parse_lines, split_malformed_lines
from sheetmill.storage.store import Change, TableStore
from sheetmill.streaming.runner import StaleFileCleaner, start_update_stream

DAYS_TABLE = "days"


def ingest_workbooks(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the rows of incoming workbooks to the grid table, and their errors to a separate table."""
    return start_update_stream(filter_workbooks(files), output, append_grid, interval)


def maintain_payroll(
    archives: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the records of incoming archives into the payroll table.

    Each stored row retains its grid position and raw date strings, so a record that arrives later
    but sorts earlier replaces it. The result is therefore independent of arrival order.
    """
    return start_update_stream(archives, output, _merge_archives, interval)


def watch_workbooks(
    spark: SparkSession, location: str, output: str, seconds: float | None = None
) -> None:
    """Like :func:`ingest_workbooks`, but poll a directory. Files must appear atomically, e.g. by rename.

    The directory is listed once, or repeatedly at an interval of ``seconds``, and compared with the
    store's log of processed files. Unlike Spark's file source, this handles any file name and any
    number of files.
    """
    _poll_folder(spark, location, WORKBOOK_SUFFIX, output, append_grid, seconds)


def watch_archives(
    spark: SparkSession, location: str, output: str, seconds: float | None = None
) -> None:
    """Like :func:`maintain_payroll`, but poll a directory; see :func:`watch_workbooks`."""
    _poll_folder(spark, location, ".zip", output, _merge_archives, seconds)


def _poll_folder(
    spark: SparkSession,
    input_dir: str,
    suffix: str,
    output: str,
    ingest_fn: IngestFn,
    seconds: float | None,
) -> None:
    store = TableStore(spark, output)
    cleaner = StaleFileCleaner()
    while True:
        for change in process_new_files(
            store, find_files(spark, input_dir, suffix), ingest_fn
        ):
            cleaner.after(change)
        if seconds is None:
            return
        time.sleep(seconds)


def _merge_archives(change: Change, archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    def deduplicate_records(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return keep_first(
            existing_df.unionByName(new_df), RAW_PERSON_DAY_KEY, RECORD_KEY
        )

    workbooks_df = unpack_archives(
        archives.withColumnRenamed("filepath", "archive_path")
    )
    grid_df, errors_df = append_grid(change, workbooks_df)
    records_df = convert_dates_keeping_raw(find_records(grid_df))
    change.merge(
        PAYROLL, records_df, slice_by_day(RAW_PERSON_DAY_KEY), deduplicate_records
    )
    return grid_df, errors_df


def expand_rosters(
    lines: DataFrame,
    output: str,
    as_of: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Expand incoming roster lines into daily rows and append them; quarantine malformed lines."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        spells_df, malformed_df = split_malformed_lines(parse_lines(batch_df))
        days_df = expand_spells(spells_df, as_of)
        change.append(
            DAYS_TABLE,
            days_df.select(
                "line_id", "work_date", *PERSON_KEY, "hourly_rate", *PERIOD_KEY
            ),
        )
        change.append(QUARANTINE, malformed_df)

    return start_update_stream(lines, output, process_batch, interval)
