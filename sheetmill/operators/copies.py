"""Detect duplicate tables, near-duplicate sheets and conflicting person-days in the raw grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.columns import group_digest, concat_matching_names, switch
from sheetmill.layouts import LAYOUTS
from sheetmill.operators.headers import header_layout, with_nearest_header
from sheetmill.operators.partitioning import null_safe_join
from sheetmill.operators.records import find_records, has_type_marker, record_fields
from sheetmill.operators.similarity import find_similar_sets
from sheetmill.schemas import PERSON_DAY_KEY, ROW_KEY, SHEET_KEY, EMPLOYMENT_TERMS
from sheetmill.storage.scratch import checkpoint


def find_duplicate_tables(grid: DataFrame) -> DataFrame:
    """Return tables whose records duplicate an earlier table, with the original's location.

    A table spans from one header to the next. Row order, row ids and non-record rows are ignored.
    """
    with_layout = grid.withColumn("layout", header_layout(grid))
    is_record = switch(
        "layout", {layout.number: has_type_marker(layout) for layout in LAYOUTS}
    )
    tables = checkpoint(
        with_nearest_header(with_layout, with_layout["layout"].isNotNull(), ["layout"])
        .filter("header.row_num < row_num")
        .withColumn("layout", F.col("header.layout"))
        .filter(is_record)
        .withColumns(record_fields())
        .groupBy(*SHEET_KEY, F.col("header.row_num").alias("header_row"))
        .agg(
            F.count("*").alias("n_records"),
            group_digest(*PERSON_DAY_KEY, *EMPLOYMENT_TERMS).alias("content"),
        )
    )
    table_key = [*SHEET_KEY, "header_row"]
    originals = (
        tables.groupBy("content")
        .agg(
            F.min(F.struct(*table_key)).alias("original"),
            F.count("*").alias("n_tables"),
        )
        .filter("n_tables > 1")
    )
    return (
        null_safe_join(tables, originals, ["content"])
        .filter(F.struct(*table_key) != F.col("original"))
        .selectExpr(
            *table_key,
            "n_records",
            *[f"original.{c} AS original_{c}" for c in table_key],
        )
    )


def find_similar_sheets(grid: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return sheet pairs whose person-day sets have a Jaccard similarity >= ``threshold``."""
    return find_similar_sets(find_records(grid), SHEET_KEY, PERSON_DAY_KEY, threshold)


def find_conflicts(grid: DataFrame) -> DataFrame:
    """Return person-days with conflicting employment terms, and the row kept for each."""
    versions = (
        find_records(grid)
        .groupBy(*PERSON_DAY_KEY, *EMPLOYMENT_TERMS)
        .agg(F.count("*").alias("n_records"), F.min(F.struct(*ROW_KEY)).alias("kept"))
    )
    field_differs = {
        field: F.min(F.struct(field)) != F.max(F.struct(field))
        for field in EMPLOYMENT_TERMS
    }
    return (
        versions.groupBy(*PERSON_DAY_KEY)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_versions"),
            concat_matching_names(field_differs).alias("differing_fields"),
            F.min("kept").alias("kept"),
        )
        .filter("n_versions > 1")
        .withColumnsRenamed({"dob": "dob_text", "work_date": "work_date_text"})
        .withColumns({f"kept_{name}": F.col(f"kept.{name}") for name in ROW_KEY})
        .drop("kept")
    )
