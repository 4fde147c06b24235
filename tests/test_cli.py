"""Tests for the command-line interface."""

import inspect
import os

import pytest

from sheetmill.cli import build_parser, main
from sheetmill.jobs.exports import ARCHIVES
from sheetmill.sources.grids import read_grid
from sheetmill.storage.store import TableStore
from tests.support.awkward_files import JSON_LINES, WORKBOOKS

COMMANDS = [
    "run in out",
    "run-lenient in out",
    "ingest in out",
    "ingest-folder in out",
    "ingest-new in out",
    "normalise in out",
    "count in",
    "watch in out --seconds 1",
    "load in out --strict",
    "extract in out",
    "rebuild in out",
    "refresh in out --grid old",
    "validate in out --strict",
    "publish in out",
    "merge in out --ledger old",
    "query pay_calendar in",
]


@pytest.mark.parametrize("command", COMMANDS)
def test_parsed_arguments_match_job_signature(command):
    arguments = vars(build_parser().parse_args(command.split()))
    job, _, _ = (arguments.pop(name) for name in ("job", "local", "verbose"))
    inspect.signature(job).bind("spark", **arguments)


def test_export_and_ingest_round_trip(spark, tmp_path, output, capsys):
    ndjson_path = tmp_path / "site.ndjson"
    ndjson_path.write_text(JSON_LINES[0])
    main(["export", str(ndjson_path), output, "--as-of", "2024-12-10"])
    main(["ingest", TableStore(spark, output).folder(ARCHIVES), output])
    main(["count", output])
    assert capsys.readouterr().out == "10\n"


def test_query_command_writes_parquet(spark, awkward_dir, output):
    main(["query", "roster_code_lookup", awkward_dir, "--output", output])
    assert spark.read.parquet(output).count() == 92


def test_watch_folder_ingests_files_with_old_modification_times(
    spark, tmp_path, output
):
    inbox = tmp_path / "inbox"
    (inbox / "archive").mkdir(parents=True)
    for name, mtime in (
        ("new.xlsx", 1_700_000_000),
        ("archive/old.xlsx", 1_000_000_000),
    ):
        (inbox / name).write_bytes(WORKBOOKS["b/wide.xlsx"])
        os.utime(inbox / name, (mtime, mtime))
        main(["watch-folder", str(inbox), output])
    assert read_grid(spark, output).count() == 4
