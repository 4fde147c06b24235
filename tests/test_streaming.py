"""Tests for streaming jobs with out-of-order input, restarts, replays and a failed micro-batch."""

from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from sheetmill.jobs import updates
from sheetmill.jobs.ingest import PROBLEMS
from sheetmill.jobs.payroll import PAYROLL, QUARANTINE
from sheetmill.plans import AS_OF, payroll, streams, streams_sql, updates_sql
from sheetmill.schemas import LEDGER_COLUMNS
from sheetmill.sources.grids import GRID_TABLE
from sheetmill.sources.tables import read_table, read_table_stream, table_path
from sheetmill.sources.workbooks import count_wide_cells
from sheetmill.storage.store import TableStore
from sheetmill.streaming import arrivals, feeds, monitors
from tests.support.comparing import assert_same_rows, run_duckdb_query
from tests.support.rosters import iter_json_objects, iter_daily_rows
from tests.support.stops import stopped_before_commit
from tests.support.tables import make_arrow_table, read_files, read_rows
from tests.support.workbooks import iter_grid_rows


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path, output, monkeypatch):
    """Return a runner that streams a table to a job in three micro-batches with injected faults.

    The first batch is replayed and the second fails once. Stored tables exceed the size threshold
    from the second batch on, so they are partitioned during the run.
    """
    monkeypatch.setattr("sheetmill.storage.store.UNSLICED_BYTES", 0)

    def run(job, table: str) -> TableStore:
        rows = read_rows(awkward_dir, table)
        Random(3).shuffle(rows)
        input_dir = Path(table_path(tmp_path, table))
        input_dir.mkdir()

        def run_stream() -> None:
            job(read_table_stream(spark, tmp_path, table), output).awaitTermination()

        def write_batch(batch_id: int) -> None:
            pq.write_table(
                make_arrow_table(table, rows[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )

        write_batch(0)
        run_stream()
        for commit_file in Path(output, "_stream", "commits").iterdir():
            commit_file.unlink()
        write_batch(1)
        with stopped_before_commit():
            run_stream()
        write_batch(2)
        run_stream()
        store = TableStore(spark, output)
        assert store.last_batch[1] == 2
        return store

    return run


@pytest.mark.parametrize(
    ("job", "source", "table", "sql"),
    [
        (
            feeds.extract_records,
            "resent_rows",
            feeds.RECORDS_TABLE,
            streams_sql.DELIVERED_RECORDS,
        ),
        (feeds.maintain_sheets, "resent_rows", GRID_TABLE, updates_sql.LATEST_SHEETS),
        (
            monitors.monitor_intake,
            "resent_rows",
            monitors.DAILY_INTAKE_TABLE,
            streams_sql.DAILY_INTAKE,
        ),
        (
            monitors.monitor_fortnights,
            "pay_ledger",
            monitors.FORTNIGHT_TOTALS_TABLE,
            streams_sql.FORTNIGHT_TOTALS,
        ),
    ],
    ids=["records", "sheets", "intake", "fortnights"],
)
def test_result_is_independent_of_batching(
    run_roughly, awkward_dir, job, source, table, sql
):
    assert_same_rows(
        run_roughly(job, source).read(table), run_duckdb_query(awkward_dir, sql)
    )


def test_stream_merges_corrections_into_ledger(
    spark, run_roughly, awkward_dir, output, tmp_path
):
    for target in (output, tmp_path / "at once"):
        updates.import_ledger(read_table(spark, awkward_dir, "pay_ledger"), target)
    store = run_roughly(feeds.maintain_ledger, "resent_rows")
    updates.merge_corrections(
        read_table(spark, awkward_dir, "resent_rows"), tmp_path / "at once"
    )

    ledger_df = store.read(updates.LEDGER_TABLE).select(*LEDGER_COLUMNS, "delivery_id")
    assert_same_rows(
        ledger_df, run_duckdb_query(awkward_dir, streams_sql.LEDGER_BY_DELIVERY)
    )
    assert_same_rows(
        store.read(QUARANTINE), TableStore(spark, tmp_path / "at once").read(QUARANTINE)
    )


def test_stream_ingests_workbooks(run_roughly, awkward_dir):
    store = run_roughly(arrivals.ingest_workbooks, "workbook_files")
    expected = iter_grid_rows(read_files(awkward_dir, "workbook_files"))
    assert_same_rows(count_wide_cells(store.read(GRID_TABLE)), expected)
    assert store.read(PROBLEMS).count() == 5


def test_streamed_archives_match_batch_payroll(spark, run_roughly, awkward_dir):
    store = run_roughly(arrivals.maintain_payroll, "zip_archives")
    batch_df = payroll.archive_to_payroll(spark, awkward_dir)
    assert_same_rows(store.read(PAYROLL).select(*LEDGER_COLUMNS), batch_df)
    assert store.read(PROBLEMS).count() == 8


def test_stream_expands_roster_lines_to_daily_rows(run_roughly, awkward_dir):
    store = run_roughly(partial(arrivals.expand_rosters, as_of=AS_OF), "roster_lines")
    assert_same_rows(
        store.read(arrivals.DAYS_TABLE),
        [row for _, row in iter_daily_rows(awkward_dir)],
    )
    n_malformed = len(read_rows(awkward_dir, "roster_lines")) - len(
        list(iter_json_objects(awkward_dir))
    )
    assert store.read(QUARANTINE).count() == n_malformed


def test_missing_checkpoint_fails_stream(spark, awkward_dir, output):
    def run_stream() -> None:
        lines_df = read_table_stream(spark, awkward_dir, "roster_lines")
        arrivals.expand_rosters(lines_df, output, AS_OF).awaitTermination()

    run_stream()
    Path(output, "_stream").rename(Path(output, "_mislaid"))
    with pytest.raises(Exception, match="does not belong to the store"):
        run_stream()


def test_streaming_full_tables_matches_batch_results(spark, sample_dir):
    expected_grid = iter_grid_rows(read_files(sample_dir, "workbook_files"))
    assert_same_rows(streams.stream_workbook_ingest(spark, sample_dir), expected_grid)
    expected_days = [row for _, row in iter_daily_rows(sample_dir)]
    assert_same_rows(streams.stream_roster_days(spark, sample_dir), expected_days)
    batch_df = payroll.archive_to_payroll(spark, sample_dir)
    assert_same_rows(streams.stream_archive_to_payroll(spark, sample_dir), batch_df)
