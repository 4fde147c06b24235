"""Data profiling for the raw cell values in a grid.

Values are highly repetitive, so each profile groups by value first and evaluates each one once.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.columns import switch
from sheetmill.functions.names import split_name, split_name_whole
from sheetmill.functions.numbers import is_number, serial_to_date, to_number
from sheetmill.layouts import LAYOUTS, NAME_STYLES
from sheetmill.operators.partitioning import null_safe_join
from sheetmill.operators.records import find_records, select_record_rows
from sheetmill.schemas import CELL_COLUMNS, DATE_FIELDS


def profile_fields(grid: DataFrame) -> DataFrame:
    """Return null, empty, padded, numeric and distinct counts and length range per layout field."""
    field_names = {
        layout.number: F.lit(
            ["full_name" if f in NAME_STYLES else f for f in layout.fields]
        )
        for layout in LAYOUTS
    }
    cell_cols = CELL_COLUMNS[: max(len(layout.fields) for layout in LAYOUTS)]
    value_counts = (
        select_record_rows(grid)
        .select("layout", F.posexplode(F.array(*cell_cols)).alias("place", "text"))
        .groupBy("layout", "place", "text")
        .agg(F.count("*").alias("n"))
    )
    text = value_counts["text"]
    conditions = {
        "n_null": text.isNull(),
        "n_empty": text == "",
        "n_padded": text.startswith(" ") | text.endswith(" "),
        "n_numbers": is_number(text),
    }
    profiles = value_counts.groupBy("layout", "place").agg(
        F.sum("n").alias("n_records"),
        *[
            F.sum(F.when(cond, value_counts["n"]).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ],
        F.count(text).alias("n_distinct"),
        F.min(F.length(text)).alias("min_length"),
        F.max(F.length(text)).alias("max_length"),
    )
    # Exploding a slice drops the column positions that a layout does not use, after aggregation.
    field_name = F.explode(
        F.slice(switch("layout", field_names), profiles["place"] + 1, 1)
    )
    return profiles.select(
        "layout", field_name.alias("field_name"), *profiles.columns[2:]
    )


def profile_serials(grid: DataFrame) -> DataFrame:
    """Return each distinct raw value of the date fields with its rounded and truncated dates."""
    value_counts = (
        find_records(grid)
        .unpivot([], list(DATE_FIELDS), "field_name", "raw_text")
        .filter("raw_text IS NOT NULL")
        .groupBy("field_name", "raw_text")
        .agg(F.count("*").alias("n_cells"))
    )
    rounded_date = serial_to_date("raw_text")
    status = F.when(rounded_date.isNull(), "invalid").when(
        to_number("raw_text") % 1 == 0, "whole"
    )
    return value_counts.withColumns(
        {
            "rounded_date": rounded_date,
            "truncated_date": serial_to_date("raw_text", truncate=True),
            "status": status.otherwise("fraction"),
        }
    )


def profile_names(grid: DataFrame) -> DataFrame:
    """Split each distinct full name by both the standard rule and the rule that keeps all words."""
    full_name_layouts = [layout for layout in LAYOUTS if layout.name_style]
    name_cells = {
        layout.number: F.col(layout.cells[layout.name_style])
        for layout in full_name_layouts
    }
    name_counts = (
        select_record_rows(grid)
        .groupBy("layout", switch("layout", name_cells).alias("full_name"))
        .agg(F.count("*").alias("n_records"))
        .filter("full_name IS NOT NULL")
    )
    splitters = {
        ("first_name", "last_name"): split_name,
        ("whole_first", "whole_last"): split_name_whole,
    }
    name_parts = {
        col_name: switch(
            "layout",
            {
                layout.number: split_fn("full_name", layout.name_style)[i]
                for layout in full_name_layouts
            },
        )
        for output_cols, split_fn in splitters.items()
        for i, col_name in enumerate(output_cols)
    }
    differs_sql = "NOT (first_name <=> whole_first AND last_name <=> whole_last)"
    return name_counts.withColumns(name_parts).withColumn(
        "differs", F.expr(differs_sql)
    )


def find_frequent_values(grid: DataFrame, one_in: int = 200) -> DataFrame:
    """Find the values whose frequency among a column's non-null cells exceeds ``1 / one_in``.

    A single pass counts each batch independently and discards values below half that threshold,
    so the long tail of rare values is never shuffled. Frequencies are therefore underestimated by
    at most half the threshold, and no value rarer than half the threshold is reported.
    """

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column_letter, cells in zip(batch.column_names, batch.columns):
                non_null = cells.drop_null()
                value_counts = non_null.value_counts()
                is_candidate = pc.greater(
                    value_counts.field("counts"), len(non_null) / (2 * one_in)
                )
                values, counts = value_counts.filter(is_candidate).flatten()
                # An extra row with a null cell_text holds the total number of non-null cells.
                yield pa.record_batch(
                    {
                        "column_letter": pa.repeat(column_letter, len(values) + 1),
                        "cell_text": pa.concat_arrays(
                            [values, pa.nulls(1, values.type)]
                        ),
                        "n": pa.concat_arrays([counts, pa.array([len(non_null)])]),
                    }
                )

    approx_counts = (
        grid.select(*CELL_COLUMNS)
        .mapInArrow(count_batches, "column_letter string, cell_text string, n bigint")
        .groupBy("column_letter", "cell_text")
        .agg(F.sum("n").alias("approx_count"))
    )
    totals = approx_counts.groupBy("column_letter").agg(
        F.max("approx_count").alias("n_filled")
    )
    is_frequent = f"if(cell_text IS NULL, 0, approx_count) * {2 * one_in} > n_filled"
    return null_safe_join(approx_counts, totals, ["column_letter"]).filter(is_frequent)
