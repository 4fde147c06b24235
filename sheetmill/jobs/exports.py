"""Export rosters and ledgers as workbooks, zipped workbooks and sorted files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.cells import is_employment_type
from sheetmill.functions.columns import first_match
from sheetmill.functions.numbers import days_to_date
from sheetmill.functions.paths import base_name, folder_of, path_unit
from sheetmill.functions.periods import hourly_rate
from sheetmill.jobs.payroll import archives_to_payroll
from sheetmill.jobs.rosters import write_enriched_lines
from sheetmill.layouts import LAYOUTS, UNITS
from sheetmill.operators.categories import DEFAULT_SEED
from sheetmill.operators.headers import header_layout
from sheetmill.operators.ledger import filter_dated_rows, deduplicate_ledger
from sheetmill.operators.quality import match_days_to_payroll
from sheetmill.operators.ranking import rank_rows
from sheetmill.operators.records import record_fields
from sheetmill.operators.spans import split_by_fortnight
from sheetmill.operators.spells import build_employment_spans, expand_spells
from sheetmill.schemas import PERSON_KEY, PERSON_DAY_KEY
from sheetmill.sinks.workbooks import pack_archives, write_workbooks
from sheetmill.sources.rosters import read_lines
from sheetmill.sources.workbooks import read_self_contained_workbooks
from sheetmill.storage.scratch import checkpoint
from sheetmill.storage.store import Change, TableStore

WORKBOOKS = "workbooks"
MANIFEST = "manifest"
CONTINUED_SHEETS = "continued_sheets"
ARCHIVES = "archives"
ARCHIVE_LIST = "archive_list"
UNKNOWN_UNITS = "unknown_units"
MISMATCHES = "mismatches"
SORTED_LEDGER = "sorted_ledger"
MISMATCHED_DAYS = "damaged_days"
UNEXPECTED_ROWS = "unexpected_rows"


def export_sorted_ledger(ledger_df: DataFrame, output: str) -> DataFrame:
    """Rank the ledger by person and day, and write files whose path order matches the rank order."""
    ranked_df = rank_rows(ledger_df, PERSON_DAY_KEY, "sort_rank")
    partitioned_df = ranked_df.withColumn(
        "range_no", sortable_range_name(F.spark_partition_id())
    )
    store = TableStore(ledger_df.sparkSession, output)
    with store.begin() as change:
        sorted_df = partitioned_df.sortWithinPartitions("range_no", "sort_rank")
        change.replace(SORTED_LEDGER, sorted_df, partition_by=["range_no"])
    return store.read(SORTED_LEDGER).drop("range_no")


def sortable_range_name(partition_id: Column) -> Column:
    """Zero-pad a partition id to sort in numeric order. Spark's file names only do so up to 99,999."""
    return F.lpad(partition_id.cast("string"), 10, "0")


def roster_to_workbooks(
    roster_df: DataFrame, output: str, as_of: date | None = None
) -> DataFrame:
    """Write the roster's daily rows as workbooks, one folder per office, and return the manifest."""
    store = TableStore(roster_df.sparkSession, output)
    with store.begin() as change:
        _write_spells(change, roster_df.withColumnRenamed("office", "folder"), as_of)
    return read_manifest(store)


def export_jsonl_to_workbooks(
    spark: SparkSession,
    location: str,
    codes: DataFrame,
    output: str,
    as_of: date | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full export: enrich JSONL rosters, write their daily rows as workbooks and zip them.

    Each source file gets one folder and one archive. Returns the workbook manifest.
    """
    store = TableStore(spark, output)
    _export_jsonl(store, location, codes, as_of, seed)
    return read_manifest(store)


def check_round_trip(
    spark: SparkSession,
    location: str,
    codes: DataFrame,
    output: str,
    as_of: date | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export JSONL rosters, re-ingest the archives, and return each day's reconciliation outcome.

    Missing or changed days are stored, as are payroll rows that match no source line, for example
    when the unit's layout splits a name incorrectly.
    """
    store = TableStore(spark, output)
    days_df = expand_spells(_export_jsonl(store, location, codes, as_of, seed), as_of)
    payroll_df = archives_to_payroll(spark, store.folder(ARCHIVES), output)
    reconciled_df, unexpected_df = match_days_to_payroll(days_df, payroll_df)
    outcomes_df = reconciled_df.select(
        "line_id",
        "work_date",
        *PERSON_KEY,
        "unit",
        "emp_type",
        "job_position",
        "outcome",
    )
    with TableStore(spark, output).begin() as change:
        change.set_aside(
            MISMATCHED_DAYS,
            outcomes_df.filter("outcome != 'same'"),
            "days did not survive",
        )
        change.set_aside(
            UNEXPECTED_ROWS, unexpected_df, "payroll rows match no exported day"
        )
    return outcomes_df


def reissue_workbooks(ledger_df: DataFrame, output: str) -> DataFrame:
    """Write a ledger's dated, deduplicated rows as workbooks and return a read-back sheet summary.

    Sheets with fewer parsed records than data rows are stored as mismatches.
    """
    spans_df = (
        deduplicate_ledger(filter_dated_rows(ledger_df))
        .withColumns({"folder": folder_of("filepath"), "unit": path_unit("filepath")})
        .filter("unit IS NOT NULL")
        .withColumns(dict.fromkeys(["first_day", "last_day"], F.col("work_date")))
    )
    with TableStore(ledger_df.sparkSession, output).begin() as change:
        _write(change, spans_df, ["first_day", *PERSON_KEY])
        summary_df = checkpoint(summarise_written_sheets(read_manifest(change)))
        change.set_aside(
            MISMATCHES, summary_df.filter("data_rows != records"), "sheets lose rows"
        )
    return summary_df


def read_manifest(store: TableStore) -> DataFrame:
    """Read an export's manifest and add each workbook's current ``location``."""
    location = F.concat(F.lit(f"{store.folder(WORKBOOKS)}/"), "file")
    return store.read(MANIFEST).withColumn("location", location)


def summarise_written_sheets(manifest_df: DataFrame) -> DataFrame:
    """Compute each sheet's row and record counts, date range and rate sum from the written files.

    The file name determines the layout, and records are counted only if the sheet starts with that
    layout's header. A sheet split across workbooks is aggregated under the first workbook's path.
    A corrupt file fails the job.
    """
    labelled_df = manifest_df.withColumn(
        "filepath", F.concat_ws(":", "part", "first_filepath")
    )
    grid_df = read_self_contained_workbooks(labelled_df)
    file_name = base_name("filepath")
    layout_number = first_match(
        (file_name.startswith(layout.workbook_prefix), layout.number)
        for layout in LAYOUTS
    )
    parsed_df = grid_df.withColumn("layout", layout_number).withColumns(record_fields())
    is_first_row = parsed_df["row_num"] == 1
    has_header = F.bool_and(
        ~is_first_row | header_layout(grid_df).eqNullSafe(parsed_df["layout"])
    )
    record_count = F.when(
        has_header, F.count_if(is_employment_type("emp_type"))
    ).otherwise(0)
    return (
        parsed_df.withColumn(
            "day",
            F.when(~is_first_row, days_to_date(parsed_df["work_date"].try_cast("int"))),
        )
        .groupBy(
            F.expr("substr(filepath, instr(filepath, ':') + 1) AS filepath"), "sheet"
        )
        .agg(
            # The first workbook has every sheet of its continuations and possibly earlier ones,
            # so the maximum is the sheet's position in that workbook.
            F.max("sheet_no").alias("sheet_no"),
            F.count_if(~is_first_row).alias("data_rows"),
            record_count.alias("records"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum(
                F.when(~is_first_row, parsed_df["hourly_rate"].try_cast("double"))
            ).alias("rate_sum"),
        )
    )


def _export_jsonl(
    store: TableStore, location: str, codes: DataFrame, as_of: date | None, seed: int
) -> DataFrame:
    """Commit the enriched lines, workbooks and archives, and return the enriched lines."""
    with store.begin() as change:
        lines_df = read_lines(store.spark, location)
        enriched_df = write_enriched_lines(change, lines_df, codes, seed).drop(
            "enriched_line"
        )
        spells_df = enriched_df.withColumnsRenamed(
            {"line_id": "spell_id", "source_file": "folder"}
        )
        _write_spells(change, spells_df, as_of)
        archives_df = pack_archives(
            read_manifest(change), change.replace_folder(ARCHIVES)
        )
        change.replace(ARCHIVE_LIST, archives_df)
    return enriched_df


def _write_spells(change: Change, spells_df: DataFrame, as_of: date | None) -> None:
    is_known_unit = spells_df["unit"].isin(*UNITS).eqNullSafe(True)
    change.set_aside(
        UNKNOWN_UNITS, spells_df.filter(~is_known_unit), "spells have no known unit"
    )
    with_rate_df = spells_df.filter(is_known_unit).withColumn(
        "hourly_rate", hourly_rate("wage")
    )
    spans_df = split_by_fortnight(build_employment_spans(with_rate_df, as_of))
    _write(change, spans_df, ["department", "spell_id"], all_periods=True)


def _write(
    change: Change,
    spans_df: DataFrame,
    sort_cols: Sequence[str],
    all_periods: bool = False,
) -> None:
    workbooks_dir = change.replace_folder(WORKBOOKS)
    change.replace(
        MANIFEST, write_workbooks(spans_df, workbooks_dir, sort_cols, all_periods)
    )
    continuations_df = change.read(MANIFEST).filter("part > 1")
    continued_sheets_df = continuations_df.select(
        "first_filepath", "filepath", "part", F.inline("sheets")
    )
    change.set_aside(
        CONTINUED_SHEETS, continued_sheets_df, "full sheets go on in further workbooks"
    )
