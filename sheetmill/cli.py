"""Turn messy payroll spreadsheets into clean tables, and clean tables back into workbooks."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from sheetmill.jobs import exports, ingest, payroll, updates
from sheetmill.operators.categories import DEFAULT_SEED, build_standard_codes
from sheetmill.plans.catalog import get_named_queries
from sheetmill.session import get_cluster_session, get_local_session
from sheetmill.sources.grids import read_grid
from sheetmill.sources.tables import read_parquet_with_schema
from sheetmill.streaming import arrivals

_OPTIONS = {
    "--strict": {"action": "store_true", "help": "fail on a date that is no serial"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the last day of open spells (today)",
    },
    "--codes": {"help": "a Parquet table of code lists (the standard ones)"},
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "for drawing the categories",
    },
    "--ledger": {"help": "a Parquet ledger to start from (the one in the store)"},
    "--grid": {"help": "a raw grid to start from (the one in the store)"},
    "--seconds": {
        "type": float,
        "help": "keep looking for new files this often (look once)",
    },
    "--output": {
        "help": "a new folder for the result as Parquet (show the first rows)"
    },
}


def _run_sorted_payroll(spark: SparkSession, location: str, output: str) -> None:
    payroll.archives_to_sorted_payroll(spark, location, output).show()


def _run_merge(spark: SparkSession, feed: str, output: str, ledger: str | None) -> None:
    if ledger:
        updates.import_ledger(
            read_parquet_with_schema(spark, ledger, "pay_ledger"), output
        )
    updates.merge_corrections(
        read_parquet_with_schema(spark, feed, "resent_rows"), output
    )


def _run_refresh(spark: SparkSession, feed: str, output: str, grid: str | None) -> None:
    if grid:
        updates.import_grid(read_grid(spark, grid), output, with_payroll=True)
    updates.refresh_payroll(
        read_parquet_with_schema(spark, feed, "resent_rows"), output
    )


def _run_export(spark: SparkSession, codes: str | None, **arguments) -> None:
    codes_df = (
        read_parquet_with_schema(spark, codes, "code_labels")
        if codes
        else build_standard_codes(spark)
    )
    exports.export_jsonl_to_workbooks(spark, codes=codes_df, **arguments)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    result_df = get_named_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


_COMMANDS = {
    "run": (
        payroll.archives_to_payroll,
        "location output --strict",
        "zip archives to the payroll",
    ),
    "load": (
        payroll.load_sound_archives,
        "location output --strict",
        "only the sound archives",
    ),
    "run-lenient": (
        _run_sorted_payroll,
        "location output",
        "the same, lenient and sorted; reuses a grid",
    ),
    "ingest": (
        ingest.ingest_archives,
        "location output",
        "zip archives to the raw grid",
    ),
    "ingest-folder": (
        ingest.ingest_folder,
        "location output",
        "loose workbooks to the raw grid",
    ),
    "extract": (
        ingest.extract_archives,
        "location folder",
        "zip archives to loose workbooks",
    ),
    "rebuild": (
        ingest.rebuild_grid,
        "folder grid_path",
        "loose workbooks to a grid at that path",
    ),
    "ingest-new": (
        ingest.ingest_new_files,
        "location output",
        "add new workbooks to the raw grid",
    ),
    "watch": (
        arrivals.watch_archives,
        "location output --seconds",
        "keep the payroll current",
    ),
    "watch-folder": (
        arrivals.watch_workbooks,
        "location output --seconds",
        "keep a grid current",
    ),
    "normalise": (
        payroll.build_payroll,
        "grid_location output --strict",
        "grid to the payroll",
    ),
    "count": (
        payroll.count_payroll,
        "grid_location",
        "print the size of the payroll table",
    ),
    "validate": (
        payroll.validate_records,
        "grid_location output --strict",
        "quarantine faults",
    ),
    "publish": (
        payroll.publish_payroll,
        "grid_location output",
        "payroll by unit and year",
    ),
    "merge": (
        _run_merge,
        "feed output --ledger",
        "apply resent sheets to a stored ledger",
    ),
    "refresh": (
        _run_refresh,
        "feed output --grid",
        "apply resent sheets to a grid and its payroll",
    ),
    "export": (
        _run_export,
        "location output --codes --as-of --seed",
        "JSON lines to zipped workbooks",
    ),
    "query": (
        _run_query,
        "name data_dir --output",
        "run a named query on a folder of tables",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sheetmill", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="show Spark's own log too"
    )
    options = {
        **_OPTIONS,
        "name": {"choices": sorted(get_named_queries()), "metavar": "name"},
    }
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments, summary) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=summary, description=job.__doc__ or summary
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **options.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job, cores, verbose = (arguments.pop(name) for name in ("job", "local", "verbose"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sheetmill").setLevel(logging.INFO)
    spark = get_local_session(cores) if cores else get_cluster_session()
    if verbose:
        spark.sparkContext.setLogLevel("INFO")
    job(spark, **arguments)
