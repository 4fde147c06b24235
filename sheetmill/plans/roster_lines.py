"""Queries over raw rosters in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.paths import folder_of
from sheetmill.functions.periods import period_columns
from sheetmill.jobs import exports, rosters
from sheetmill.plans import AS_OF
from sheetmill.schemas import CATEGORIES, PERIOD_KEY
from sheetmill.sources.rosters import infer_schema
from sheetmill.sources.tables import read_table, table_path
from sheetmill.storage.scratch import new_scratch_path


def roster_json_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into typed fields, quarantining lines that are not JSON objects."""
    lines_path = table_path(data_dir, "roster_lines")
    return rosters.load_roster(spark, lines_path, new_scratch_path(spark, "roster"))


def roster_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the roster schema: each JSON key and the common type of its values."""
    return infer_schema(read_table(spark, data_dir, "roster_lines"))


def roster_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a reproducibly sampled department, unit, employment type and position to each line."""
    lines_path = table_path(data_dir, "roster_lines")
    codes_df = read_table(spark, data_dir, "code_labels")
    enriched_df = rosters.enrich_roster(
        spark, lines_path, codes_df, new_scratch_path(spark, "roster")
    )
    return enriched_df.select("line_id", *CATEGORIES, "enriched_line")


def roster_lines_to_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lines to workbooks and total the rows and rates read back per source and period."""
    lines_path = table_path(data_dir, "roster_lines")
    codes_df = read_table(spark, data_dir, "code_labels")
    output_path = new_scratch_path(spark, "workbooks")
    return (
        exports.summarise_written_sheets(
            exports.export_jsonl_to_workbooks(
                spark, lines_path, codes_df, output_path, AS_OF
            )
        )
        .filter("data_rows > 0")
        .withColumns(period_columns("first_day"))
        .groupBy(folder_of("filepath").alias("source_file"), *PERIOD_KEY)
        .agg(F.sum("data_rows").alias("data_rows"), F.sum("rate_sum").alias("rate_sum"))
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each exported day is unchanged, changed or lost after an archive round trip."""
    lines_path = table_path(data_dir, "roster_lines")
    codes_df = read_table(spark, data_dir, "code_labels")
    return exports.check_round_trip(
        spark, lines_path, codes_df, new_scratch_path(spark, "trip"), AS_OF
    )
