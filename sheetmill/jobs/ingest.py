"""Ingest archives, folders and sheet dumps into the raw grid table."""

import logging
from collections.abc import Callable, Iterator
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.schemas import ROW_KEY
from sheetmill.sinks.files import write_files
from sheetmill.sinks.sheet_files import write_sheet_files
from sheetmill.sources.archives import find_archives, read_archives, unpack_archives
from sheetmill.sources.files import find_workbooks
from sheetmill.sources.grids import GRID_TABLE, get_letter_columns
from sheetmill.sources.workbooks import ParsedWorkbooks
from sheetmill.storage.filesystem import Location
from sheetmill.storage.scratch import checkpoint_with_metrics
from sheetmill.storage.store import Change, TableStore

log = logging.getLogger(__name__)

PROBLEMS = "problems"
FILES = "files"
SHEET_FILES = "sheet_files"
SHEET_INDEX = "sheet_index"

# Approximate number of files per cluster core in each committed batch of a resumable ingest.
BATCH_FILES_PER_CORE = 5_000

# Ingests files within a transaction and returns the resulting grid rows and problems.
IngestFn = Callable[[Change, DataFrame], tuple[DataFrame, DataFrame]]


def ingest_archives(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Ingest all workbooks from zip archives, overwriting the grid table."""
    return _store_grid(
        ParsedWorkbooks(read_archives(spark, location)), TableStore(spark, output)
    )


def ingest_folder(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Ingest all workbooks under a folder, overwriting the grid table."""
    return _store_grid(
        ParsedWorkbooks(find_workbooks(spark, location)), TableStore(spark, output)
    )


def _store_grid(workbooks: ParsedWorkbooks, store: TableStore) -> DataFrame:
    with store.begin() as change:
        replace_grid(change, workbooks)
    return store.read(GRID_TABLE)


def replace_grid(
    change: Change,
    workbooks: ParsedWorkbooks,
    grid_table: str = GRID_TABLE,
    problems_table: str = PROBLEMS,
) -> None:
    change.replace(grid_table, workbooks.grid())
    change.set_aside(
        problems_table, workbooks.problems(), "files were skipped or cut short"
    )


def append_grid(change: Change, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse workbooks, append their grid rows and problems to the store, and return both."""
    workbooks = ParsedWorkbooks(files)
    return change.append(GRID_TABLE, workbooks.grid()), change.append(
        PROBLEMS, workbooks.problems()
    )


def extract_archives(spark: SparkSession, location: str, folder: str) -> int:
    """Extract workbooks from archives into a new folder, named by archive path and member name."""
    workbooks = unpack_archives(find_archives(spark, location), tidy_names=True)
    return write_files(workbooks.filter("problem IS NULL"), folder)


def rebuild_grid(spark: SparkSession, folder: str, grid_path: str) -> DataFrame:
    """Overwrite the plain Parquet grid at ``grid_path`` and return a status row per workbook.

    Each file is reported as 'read', 'cut_short' or 'unreadable', with the number of sheets and rows
    written for it. File paths are relative to ``folder``. Problems are written to
    ``<grid_path>_problems``, and the store's metadata to the parent folder of ``grid_path``.
    """
    root = Location(spark, folder).qualified()
    relative_path = F.substr("filepath", F.lit(len(root) + 2))
    files = find_workbooks(spark, root).withColumn("filepath", relative_path)
    output, _, grid_table = Location(spark, grid_path).qualified().rpartition("/")
    store = TableStore(spark, output)
    problems_table = f"{grid_table}_{PROBLEMS}"
    with store.begin() as change:
        replace_grid(change, ParsedWorkbooks(files), grid_table, problems_table)

    count_exprs = [
        F.count_distinct("sheet").alias("n_sheets"),
        F.count("*").alias("n_rows"),
    ]
    file_counts = store.read(grid_table).groupBy("filepath").agg(*count_exprs)
    failed_files = store.read(problems_table).selectExpr(
        "item_path AS filepath",
        "if(problem = 'unreadable_sheet', 'cut_short', 'unreadable') AS status",
    )
    return (
        files.select("filepath", "size_bytes")
        .join(failed_files, "filepath", "left")
        .join(file_counts, "filepath", "left")
        .fillna({"status": "read", "n_sheets": 0, "n_rows": 0})
    )


def report_ingest_errors(
    spark: SparkSession, archive_location: str, folder: str, output: str
) -> DataFrame:
    """Write a table of the archives and workbooks that an ingest would skip or only partly read."""
    inputs = {
        "zip_archives": read_archives(spark, archive_location),
        "workbook_files": find_workbooks(spark, folder),
    }
    archive_problems, file_problems = (
        ParsedWorkbooks.check(files).select(F.lit(origin).alias("origin"), "*")
        for origin, files in inputs.items()
    )
    store = TableStore(spark, output)
    with store.begin() as change:
        change.set_aside(
            PROBLEMS,
            archive_problems.unionByName(file_problems),
            "files have a problem",
        )
    return store.read(PROBLEMS)


def ingest_new_files(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Append workbooks that no previous run has processed to the grid table, and return it."""
    for committed in ingest_in_batches(spark, location, output):
        log.info("committed version %d of %s", committed.version, committed.location)
    return TableStore(spark, output).read(GRID_TABLE)


def ingest_in_batches(
    spark: SparkSession,
    location: str,
    output: str,
    modified_before: datetime | None = None,
    min_batches: int = 1,
) -> Iterator[Change]:
    """Ingest unprocessed workbooks in batches, yielding each committed change."""
    files = find_workbooks(spark, location)
    batch_key = "filepath"
    if len(files.inputFiles()) > 1:
        # Batch by input file so that each batch scans only its own part of the table.
        batch_key = "_metadata.file_path"
    if modified_before:
        files = files.filter(files["modified_at"] < modified_before)
    return process_new_files(
        TableStore(spark, output), files, append_grid, batch_key, min_batches
    )


def process_new_files(
    store: TableStore,
    files: DataFrame,
    ingest_fn: IngestFn,
    batch_key: str = "filepath",
    min_batches: int = 1,
) -> Iterator[Change]:
    """Ingest the files not yet recorded in the store, yielding each committed change.

    Each batch's rows are committed atomically with the record of its files, whether they succeeded
    or failed, so an interrupted run can resume without losing or duplicating rows. Files with the
    same ``batch_key`` value go into the same batch.
    """
    files = files.withColumn("lot", F.xxhash64(batch_key))
    pending = files.select("filepath", "lot")
    if store.has(FILES):
        pending = pending.join(store.read(FILES), "filepath", "left_anti")
    pending, metrics = checkpoint_with_metrics(pending, n_files=F.count("*"))
    if not metrics["n_files"] and store.has(GRID_TABLE):
        return

    batch_size = BATCH_FILES_PER_CORE * store.spark.sparkContext.defaultParallelism
    n_batches = max(min_batches, ceil(metrics["n_files"] / batch_size))
    for batch_index in range(n_batches):
        in_batch = f"pmod(lot, {n_batches}) = {batch_index}"
        batch_paths = pending.filter(in_batch).drop("lot")
        with store.begin() as change:
            _, problems = ingest_fn(
                change,
                files.filter(in_batch).join(batch_paths, "filepath", "left_semi"),
            )
            problems = problems.withColumnRenamed("item_path", "filepath")
            change.append(FILES, batch_paths.join(problems, "filepath", "left"))
        yield change


def combine_sheets(sheet_dumps: DataFrame, output: str) -> DataFrame:
    """Write each sheet with its own schema, plus a combined grid with columns merged by name."""
    spark = sheet_dumps.sparkSession
    store = TableStore(spark, output)
    with store.begin() as change:
        root = change.replace_folder(SHEET_FILES)
        if change.replace_counted(SHEET_INDEX, write_sheet_files(sheet_dumps, root)):
            grid = spark.read.parquet(root, mergeSchema=True)
        else:
            grid = sheet_dumps.select(*ROW_KEY)
        change.replace(GRID_TABLE, grid.select(*ROW_KEY, *get_letter_columns(grid)))
    return store.read(GRID_TABLE)


def read_sheet(
    spark: SparkSession, output: str, filepath: str, sheet: str
) -> DataFrame:
    """Read a sheet written by :func:`combine_sheets` in its own schema, scanning only its files."""
    store = TableStore(spark, output)
    sheet_filter = (F.col("filepath") == filepath) & (F.col("sheet") == sheet)
    files = [
        row["file"] for row in store.read(SHEET_INDEX).filter(sheet_filter).collect()
    ]
    if not files:
        raise KeyError((filepath, sheet))
    root = store.folder(SHEET_FILES)
    return spark.read.parquet(*[f"{root}/{file}" for file in files]).filter(
        sheet_filter
    )
