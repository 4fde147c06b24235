"""Queries over sheets that use a custom template or no template."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import ragged, templates
from sheetmill.sources.tables import read_table


def registry_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from the grid using the templates in the registry."""
    registry_df = read_table(spark, data_dir, "sheet_layouts")
    return templates.normalise_by_registry(
        read_table(spark, data_dir, "sheet_rows"), registry_df
    )


def unknown_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header rows that match no registered template."""
    registry_df = read_table(spark, data_dir, "sheet_layouts")
    return templates.find_unknown_headers(
        read_table(spark, data_dir, "sheet_rows"), registry_df
    )


def normalise_by_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from the sheet dumps, mapping columns to fields by header name."""
    return templates.normalise_by_names(read_table(spark, data_dir, "sheet_dumps"))


def ragged_column_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column usage in the sheet dumps by column letter."""
    return ragged.profile_column_usage(read_table(spark, data_dir, "sheet_dumps"))


def cell_block_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect contiguous blocks of populated cells in each sheet dump as candidate tables."""
    return ragged.find_blocks(read_table(spark, data_dir, "sheet_dumps"))
