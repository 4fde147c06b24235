"""Build the clean payroll table from a stored raw grid or directly from archives."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.columns import switch
from sheetmill.functions.periods import period_columns
from sheetmill.jobs.ingest import ingest_archives, replace_grid
from sheetmill.layouts import LAYOUTS
from sheetmill.operators.dedupe import keep_first
from sheetmill.operators.key_sets import split_by_key_uniqueness
from sheetmill.operators.partitioning import broadcast_if_small, null_safe_join
from sheetmill.operators.quality import (
    check_records,
    count_invalid_dates,
    locate_invalid_dates,
)
from sheetmill.operators.ranking import number_rows
from sheetmill.operators.records import (
    LENIENT_RULES,
    convert_dates,
    convert_dates_keeping_raw,
    count_person_days,
    find_records,
    deduplicate_records,
    normalise,
)
from sheetmill.schemas import (
    DATE_TEXT_COLUMNS,
    FIELDS,
    LEDGER_COLUMNS,
    PERSON_DAY_KEY,
    RECORD_KEY,
    RAW_PERSON_DAY_KEY,
)
from sheetmill.sources.archives import find_archives, list_workbooks, unpack_archives
from sheetmill.sources.grids import GRID_TABLE, read_grid
from sheetmill.sources.workbooks import ParsedWorkbooks
from sheetmill.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
    spooled,
)
from sheetmill.storage.store import TableStore

log = logging.getLogger(__name__)

PAYROLL = "payroll"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"
VERDICTS = "verdicts"

# Above this many grid rows, deduplication shuffles only the records that may have duplicates.
SHUFFLED_WHOLE_ROWS = 1_000_000


class InvalidDateError(ValueError):
    """Raised in strict mode when a date cell is not a valid spreadsheet serial date."""


def build_payroll(
    spark: SparkSession, grid_location: str, output: str, strict: bool = False
) -> DataFrame:
    """Write the payroll table for a grid, and log its row count and invalid date count.

    In ``strict`` mode, fail before writing if any record, even a duplicate, has an invalid date.
    """
    grid = read_grid(spark, grid_location)
    store = TableStore(spark, output)
    records = find_records(grid)
    if strict:
        _raise_on_invalid_dates(
            convert_dates_keeping_raw(records).agg(count_invalid_dates()).first()[0]
        )
    with _deduplicated_records(
        records, grid.count()
    ) as deduplicated, store.begin() as change:
        payroll, observation = observe_metrics(
            convert_dates_keeping_raw(deduplicated),
            n_rows=F.count("*"),
            n_unusable=count_invalid_dates(),
        )
        change.replace(PAYROLL, payroll.select(*LEDGER_COLUMNS))
    log.info(
        "%(n_rows)d payroll rows; %(n_unusable)d date cells are no serial",
        observation.get,
    )
    return store.read(PAYROLL)


@contextmanager
def _deduplicated_records(records: DataFrame, n_grid_rows: int) -> Iterator[DataFrame]:
    """Yield the first record per person-day. The result is only valid inside the ``with`` block."""
    if n_grid_rows <= SHUFFLED_WHOLE_ROWS:
        yield deduplicate_records(records)
    else:
        with spooled(records) as materialised:
            possible_duplicates, unique = split_by_key_uniqueness(
                materialised, PERSON_DAY_KEY
            )
            yield unique.unionByName(deduplicate_records(possible_duplicates))


def count_payroll(spark: SparkSession, grid_location: str) -> int:
    """Print and return the number of rows in the payroll table of a grid."""
    (n_rows,) = count_person_days(read_grid(spark, grid_location)).first()
    print(n_rows)
    return n_rows


def build_sorted_payroll(spark: SparkSession, grid_location: str) -> DataFrame:
    """Return the payroll table under the lenient rules, sorted and numbered by person and day."""
    return number_rows(
        normalise(read_grid(spark, grid_location), LENIENT_RULES),
        PERSON_DAY_KEY,
        "sort_rank",
    )


def archives_to_payroll(
    spark: SparkSession, location: str, output: str, strict: bool = False
) -> DataFrame:
    """Run the full pipeline: ingest archives into the grid, then build the payroll table."""
    ingest_archives(spark, location, output)
    return build_payroll(spark, output, output, strict)


def load_sound_archives(
    spark: SparkSession, location: str, output: str, strict: bool = False
) -> DataFrame:
    """Write the payroll table from archives with no invalid dates, and return each one's status.

    A single invalid date cell rejects its whole archive, which then neither adds rows nor displaces
    any during deduplication. The status row locates the first invalid cell. In ``strict`` mode, an
    invalid date fails the job instead and nothing is committed.
    """
    archives = find_archives(spark, location)
    store = TableStore(spark, output)
    members = checkpoint(list_workbooks(archives))
    archive_lookup = members.filter("problem IS NULL").drop("problem")
    with store.begin() as change:
        replace_grid(change, ParsedWorkbooks(unpack_archives(archives)))
        typed_records = convert_dates_keeping_raw(find_records(change.read(GRID_TABLE)))
        records = checkpoint(
            null_safe_join(typed_records, archive_lookup, ["filepath"])
        )
        date_checks, metrics = checkpoint_with_metrics(
            locate_invalid_dates(records, "archive_path"), unusable=F.sum("bad_cells")
        )
        if strict:
            _raise_on_invalid_dates(metrics["unusable"])
        rejected_archives = broadcast_if_small(
            date_checks.filter("bad_cells > 0").select("archive_path")
        )
        accepted = null_safe_join(
            records, rejected_archives, ["archive_path"], "left_anti"
        )
        change.replace(
            PAYROLL,
            keep_first(accepted, RAW_PERSON_DAY_KEY, RECORD_KEY).select(
                *LEDGER_COLUMNS
            ),
        )

        file_counts = (
            change.read(PAYROLL)
            .groupBy("filepath")
            .count()
            .join(archive_lookup, "filepath")
        )
        archive_counts = file_counts.groupBy("archive_path").agg(
            F.sum("count").alias("rows_published")
        )
        status_expr = (
            "CASE WHEN status THEN 'unreadable' WHEN bad_cells > 0 THEN 'refused' END"
        )
        archive_statuses = (
            members.groupBy("archive_path")
            .agg(F.expr("bool_or(problem = 'unreadable_archive') AS status"))
            .join(date_checks, "archive_path", "left")
            .join(archive_counts, "archive_path", "left")
            .withColumn("status", F.expr(status_expr))
            .fillna(
                {
                    "status": "accepted",
                    "n_records": 0,
                    "bad_cells": 0,
                    "rows_published": 0,
                }
            )
        )
        change.replace(VERDICTS, archive_statuses)
    return store.read(VERDICTS)


def _raise_on_invalid_dates(n_invalid: int | None) -> None:
    if n_invalid:
        raise InvalidDateError(f"{n_invalid} date cells are no serial")


def archives_to_sorted_payroll(
    spark: SparkSession, location: str, output: str
) -> DataFrame:
    """Run the full lenient pipeline, skipping the ingest if a complete grid already exists."""
    if TableStore(spark, output).has(GRID_TABLE):
        log.info("reusing the grid at %s", output)
    else:
        ingest_archives(spark, location, output)
    return build_sorted_payroll(spark, output)


def validate_records(
    spark: SparkSession, grid_location: str, output: str, strict: bool = False
) -> DataFrame:
    """Write valid records typed, quarantine the rest with raw values, and return the quarantine.

    In ``strict`` mode, fail without committing if a non-empty date cell is not a serial date.
    """
    checked, observation = observe_metrics(
        check_records(find_records(read_grid(spark, grid_location))),
        accepted=F.expr("count_if(n_faults = 0)"),
        quarantined=F.expr("count_if(n_faults > 0)"),
        unusable=count_invalid_dates(),
    )
    columns_by_table = {
        ACCEPTED: [*RECORD_KEY, *FIELDS],
        QUARANTINE: [
            *RECORD_KEY,
            *FIELDS,
            *DATE_TEXT_COLUMNS,
            "field_name",
            "raw_value",
            "n_faults",
        ],
    }
    store = TableStore(spark, output)
    with store.begin() as change:
        change.split(checked, checked["n_faults"] == 0, columns_by_table)
        if strict:
            _raise_on_invalid_dates(observation.get["unusable"])
    log.info(
        "%(accepted)d records accepted, %(quarantined)d quarantined", observation.get
    )
    return store.read(QUARANTINE)


def publish_payroll(spark: SparkSession, grid_location: str, output: str) -> DataFrame:
    """Overwrite the payroll table, partitioned by unit and pay year."""
    unit = switch("layout", {layout.number: layout.unit for layout in LAYOUTS})
    payroll = convert_dates(
        deduplicate_records(find_records(read_grid(spark, grid_location)))
    )
    partition_cols = ["unit", "pay_year"]
    # Rebalance to avoid small files and split large partitions; sort for data skipping by fortnight.
    output_df = (
        payroll.select(*LEDGER_COLUMNS, unit.alias("unit"))
        .withColumns(period_columns())
        .hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, "fortnight")
    )
    store = TableStore(spark, output)
    with store.begin() as change:
        change.replace(PAYROLL, output_df, partition_by=partition_cols)
    return store.read(PAYROLL)


def read_period(
    spark: SparkSession, output: str, unit: str, pay_year: int, fortnight: int
) -> DataFrame:
    """Read one fortnight of a published table without listing or scanning other partitions."""
    partition_df = TableStore(spark, output).read_partition(
        PAYROLL, unit=unit, pay_year=pay_year
    )
    return partition_df.filter(partition_df["fortnight"] == fortnight)
