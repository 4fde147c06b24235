"""Normalise sheets that match none of the three built-in layouts.

Each header row maps fields to column positions, either through a template registry or through its
column names. The mapping applies to all rows up to the next header. Records are not deduplicated.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.cells import cell_name, is_employment_type, row_cells, row_text
from sheetmill.functions.columns import first_match
from sheetmill.functions.names import split_name, split_name_whole
from sheetmill.layouts import FIRST_LAST, LAST_COMMA_FIRST, NAME_STYLES, printed_name
from sheetmill.operators.headers import match_header_layout, with_nearest_header
from sheetmill.operators.records import convert_dates
from sheetmill.schemas import FIELDS, ROW_KEY, SHEET_KEY

# Fields whose column positions are stored in a header's ``places`` array, in this order.
TEMPLATE_FIELDS = (*FIELDS, *NAME_STYLES)

# In a sheet without a fixed layout, a row containing both of these names is a header.
REQUIRED_HEADER_NAMES = ("date", "emp_type")
# Minimum number of registered header names a row must contain to be a candidate header.
MIN_KNOWN_NAMES = 3


def get_registered_headers(registry: DataFrame) -> DataFrame:
    """Return each distinct registered header with its ``printed`` cells, ``layout`` and ``places``."""
    positions = [
        F.min(F.when(F.col("field_name") == f, F.col("column_no")))
        for f in TEMPLATE_FIELDS
    ]
    layouts = registry.groupBy("layout").agg(
        F.expr(
            "map_from_entries(collect_set(struct(column_no, header_text))) AS texts"
        ),
        F.array(*positions).alias("places"),
    )
    header_cells_expr = "transform(sequence(1, array_max(map_keys(texts))), n -> try_element_at(texts, n))"
    return (
        layouts.filter("array_min(map_keys(texts)) >= 1")
        .groupBy(F.expr(header_cells_expr).alias("printed"))
        .agg(
            F.min("layout").alias("layout"),
            F.min_by("places", "layout").alias("places"),
        )
    )


def match_registry(grid: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join grid rows to the registered headers.

    Every row gets ``cells`` and ``header_text``; matching rows also get ``layout`` and ``places``.
    """
    rows = grid.select(
        *ROW_KEY, row_cells(grid).alias("cells"), row_text(grid).alias("header_text")
    )
    join_condition = "header_text = concat_ws(',', printed) AND slice(cells, 1, size(printed)) = printed"
    return rows.join(
        get_registered_headers(registry), F.expr(join_condition), "left"
    ).drop("printed")


def normalise_by_registry(grid: DataFrame, registry: DataFrame) -> DataFrame:
    """Extract typed records below each header that exactly matches a registered template."""
    rows = match_registry(grid, registry)
    data_rows = _select_data_rows(
        rows, rows["layout"].isNotNull(), ["layout", "places"]
    )
    style_conditions = {style: _place(style).isNotNull() for style in NAME_STYLES}
    return convert_dates(
        data_rows.select(
            *ROW_KEY, "header.layout", *_canonical_fields(style_conditions, split_name)
        )
    )


def find_unknown_headers(grid: DataFrame, registry: DataFrame) -> DataFrame:
    """Return candidate header rows that are not in the registry, grouped by their text.

    ``matched_layout`` is the built-in layout that the loose header patterns would assign to the row.
    """
    known_names = registry.agg(F.sort_array(F.collect_set("header_text"))).scalar()

    def is_known_name(cell: Column) -> Column:
        # Most cells start with a digit and sort before every known name, so skip normalising them.
        sorts_before_names = cell.between("0", ":") & (F.get("known", 0) > ":")
        name = F.replace(cell_name(cell), F.lit("-"), F.lit("_"))
        return ~sorts_before_names & F.array_contains("known", name)

    candidate_headers = grid.withColumn("known", known_names).filter(
        F.size(F.filter(row_cells(grid), is_known_name)) >= MIN_KNOWN_NAMES
    )
    return (
        match_registry(candidate_headers, registry)
        .filter("layout IS NULL")
        .groupBy("header_text")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(*SHEET_KEY).alias("n_sheets"),
            F.min("filepath").alias("first_filepath"),
        )
        .withColumn("matched_layout", match_header_layout("header_text"))
    )


def parse_header_names(cells_col: str = "cells") -> Column:
    """Parse the cells as column names, or return null if a required header name is missing."""
    names = F.transform(cells_col, cell_name)
    # A single regex check on the concatenated text avoids per-cell work for nearly all rows.
    may_be_header = F.concat_ws(",", cells_col).rlike(f"(?i){REQUIRED_HEADER_NAMES[0]}")
    has_required_names = F.size(
        F.array_intersect(names, F.lit(list(REQUIRED_HEADER_NAMES)))
    ) == len(REQUIRED_HEADER_NAMES)
    return F.when(may_be_header & has_required_names, names)


def normalise_by_names(raw_rows: DataFrame) -> DataFrame:
    """Extract typed records from sheets with reordered, extra or missing columns."""
    rows = raw_rows.withColumn("names", parse_header_names())
    positions = [
        F.nullif(F.array_position("names", printed_name(field)).cast("int"), F.lit(0))
        for field in TEMPLATE_FIELDS
    ]
    data_rows = _select_data_rows(
        rows, rows["names"].isNotNull(), [F.array(*positions).alias("places")]
    )
    style_conditions = {
        LAST_COMMA_FIRST: _get_cell(LAST_COMMA_FIRST).contains(","),
        FIRST_LAST: _place(FIRST_LAST).isNotNull(),
    }
    return convert_dates(
        data_rows.select(
            *ROW_KEY, *_canonical_fields(style_conditions, split_name_whole)
        )
    )


def _select_data_rows(
    rows: DataFrame, is_header: Column, header_cols: list
) -> DataFrame:
    rows_below_header = with_nearest_header(rows, is_header, header_cols).filter(
        "header.row_num < row_num"
    )
    return rows_below_header.filter(is_employment_type(_get_cell("emp_type")))


def _place(field: str) -> Column:
    return F.col("header.places")[TEMPLATE_FIELDS.index(field)]


def _get_cell(field: str) -> Column:
    return F.get("cells", _place(field) - 1)


def _canonical_fields(
    style_conditions: Mapping[str, Column],
    split_fn: Callable[[Column, str], tuple[Column, Column]],
) -> list[Column]:
    """Build the canonical columns, splitting the full name by the first matching name style."""
    fields = {field: _get_cell(field) for field in FIELDS}
    for index, field in enumerate(("first_name", "last_name")):
        cases = (
            (condition, split_fn(_get_cell(style), style)[index])
            for style, condition in style_conditions.items()
        )
        fields[field] = first_match(cases).otherwise(fields[field])
    return [value.alias(field) for field, value in fields.items()]
