"""Queries that use machine learning where fixed rules are insufficient."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.models.column_fields import infer_column_fields
from sheetmill.models.layout_discovery import discover_layouts
from sheetmill.models.row_kinds import classify_row_kinds
from sheetmill.models.wages import impute_wages
from sheetmill.sources.tables import read_table
from sheetmill.storage.scratch import new_scratch_path


def row_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each grid row as header, data, junk or blank, training on hand-labelled rows."""
    grid_df = read_table(spark, data_dir, "sheet_rows")
    labels_df = read_table(spark, data_dir, "row_labels")
    return classify_row_kinds(grid_df, labels_df, new_scratch_path(spark, "row-kinds"))


def column_field_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field of each column in the sheet dumps, training on those with a header."""
    dumps_df = read_table(spark, data_dir, "sheet_dumps")
    return infer_column_fields(dumps_df, new_scratch_path(spark, "column-fields"))


def wage_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a wage for each spell and use it to impute missing or invalid wages."""
    return impute_wages(
        read_table(spark, data_dir, "roster"), new_scratch_path(spark, "wages")
    )


def layout_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the templates used in the sheet dumps and propose registry entries."""
    registry_df = read_table(spark, data_dir, "sheet_layouts")
    return discover_layouts(read_table(spark, data_dir, "sheet_dumps"), registry_df)
