"""Normalise a raw grid into a canonical payroll table.

A row produces a record for a layout if that layout's header applies to it and the layout's type
cell contains an employment type. This check separates data from junk, totals and notes. A row
below headers of several layouts can produce one record for each.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.cells import is_employment_type
from sheetmill.functions.columns import first_match, switch
from sheetmill.functions.names import split_name
from sheetmill.functions.numbers import date_to_serial, serial_to_date
from sheetmill.layouts import LAST_COMMA_FIRST, LAYOUTS, Layout
from sheetmill.operators.dedupe import keep_first
from sheetmill.operators.headers import (
    first_header_aggs,
    header_layout,
    lenient_header_layout,
)
from sheetmill.operators.partitioning import with_group_aggregates
from sheetmill.schemas import (
    DATE_FIELDS,
    DATE_TEXT_COLUMNS,
    FIELDS,
    LEDGER_COLUMNS,
    PERSON_DAY_KEY,
    RECORD_KEY,
    SHEET_KEY,
)


@dataclass(frozen=True)
class ParsingRules:
    """Options that distinguish standard from lenient grid parsing."""

    #: Returns the layout number of a header row.
    header_test: Callable[[DataFrame], Column]
    #: Whether a header also applies to the rows above it.
    header_governs_sheet: bool
    #: Whether an empty "Last, First" cell produces an empty first name instead of null.
    keep_empty_names: bool
    #: Whether the time component of a date serial is truncated instead of rounded.
    truncate_serials: bool
    #: Whether deduplication compares parsed dates instead of raw cell text.
    match_on_dates: bool


STANDARD_RULES = ParsingRules(
    header_test=header_layout,
    header_governs_sheet=False,
    keep_empty_names=False,
    truncate_serials=False,
    match_on_dates=False,
)
LENIENT_RULES = ParsingRules(
    header_test=lenient_header_layout,
    header_governs_sheet=True,
    keep_empty_names=True,
    truncate_serials=True,
    match_on_dates=True,
)


def has_type_marker(layout: Layout) -> Column:
    """Check whether a row has an employment type in the cell where the layout expects it."""
    return is_employment_type(layout.cells["emp_type"])


def is_candidate_record() -> Column:
    """Check whether a row would produce a record under a matching header."""
    return reduce(or_, map(has_type_marker, LAYOUTS))


def _layout_fields(layout: Layout, rules: ParsingRules) -> dict[str, Column]:
    fields = {field: F.col(cell) for field, cell in layout.cells.items()}
    if style := layout.name_style:
        first_name, last_name = split_name(fields[style], style)
        if rules.keep_empty_names and style == LAST_COMMA_FIRST:
            first_name = F.when(fields[style] == "", "").otherwise(first_name)
        fields.update(first_name=first_name, last_name=last_name)
    return fields


def record_fields(rules: ParsingRules = STANDARD_RULES) -> dict[str, Column]:
    """Return expressions that extract each canonical field as raw text for the row's ``layout``."""
    cases = [
        (F.expr(f"layout = {layout.number}"), _layout_fields(layout, rules))
        for layout in LAYOUTS
    ]
    return {
        field: first_match((condition, fields[field]) for condition, fields in cases)
        for field in FIELDS
    }


def _yields_record(
    layout: Layout, rules: ParsingRules, first_header_col: str
) -> Column:
    predicate = "IS NOT NULL" if rules.header_governs_sheet else "<= row_num"
    return F.expr(f"{first_header_col} {predicate}") & has_type_marker(layout)


def classify_rows(
    grid: DataFrame,
    rules: ParsingRules = STANDARD_RULES,
    sheet_key: Sequence[str] = SHEET_KEY,
) -> DataFrame:
    """Add ``header_type`` and ``layouts``, an array of the row's matching layouts and nulls.

    A layout applies to exactly the rows at or below its first header in the sheet, so one small
    aggregate per sheet replaces a running count and avoids sorting the grid.
    """
    header_aggs = first_header_aggs()
    tagged = grid.withColumn("header_type", rules.header_test(grid))
    layouts = [
        F.when(_yields_record(layout, rules, first_header_col), layout.number)
        for layout, first_header_col in zip(LAYOUTS, header_aggs)
    ]
    return (
        with_group_aggregates(tagged, sheet_key, header_aggs)
        .withColumn("layouts", F.array(*layouts))
        .drop(*header_aggs)
    )


def select_record_rows(
    grid: DataFrame,
    rules: ParsingRules = STANDARD_RULES,
    sheet_key: Sequence[str] = SHEET_KEY,
) -> DataFrame:
    """Return the grid rows that produce records, once per matching ``layout``."""
    # Spark pushes the first filter below the join, so junk and long notes are never shuffled.
    return (
        classify_rows(grid, rules, sheet_key)
        .filter(is_candidate_record())
        .selectExpr(*grid.columns, "explode(layouts) AS layout")
        .filter("layout IS NOT NULL")
    )


def find_records(
    grid: DataFrame,
    rules: ParsingRules = STANDARD_RULES,
    sheet_key: Sequence[str] = SHEET_KEY,
) -> DataFrame:
    """Extract all records, including duplicates, with their location, layout and raw fields."""
    records = select_record_rows(grid, rules, sheet_key).withColumns(
        record_fields(rules)
    )
    return records.select(*sheet_key, "row_num", "layout", *FIELDS)


def convert_dates(
    records: DataFrame, rules: ParsingRules = STANDARD_RULES
) -> DataFrame:
    """Convert the three date fields from serials to dates. Invalid serials become null."""
    return records.withColumns(
        {field: serial_to_date(field, rules.truncate_serials) for field in DATE_FIELDS}
    )


def convert_dates_keeping_raw(records: DataFrame) -> DataFrame:
    """Apply :func:`convert_dates`, preserving the raw cell text in ``dob_text`` etc."""
    return convert_dates(
        records.withColumns(dict(zip(DATE_TEXT_COLUMNS, map(F.col, DATE_FIELDS))))
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first record of each person-day, ordered by file, sheet, row and layout."""
    return keep_first(records, PERSON_DAY_KEY, RECORD_KEY)


def normalise(grid: DataFrame, rules: ParsingRules = STANDARD_RULES) -> DataFrame:
    """Convert a grid to a payroll table with the ledger columns and one row per person-day."""
    records = find_records(grid, rules)
    if rules.match_on_dates:
        return deduplicate_records(convert_dates(records, rules)).select(
            *LEDGER_COLUMNS
        )
    return convert_dates(deduplicate_records(records), rules).select(*LEDGER_COLUMNS)


def normalise_by_rule_sets(
    grid: DataFrame, rule_sets: Sequence[ParsingRules]
) -> DataFrame:
    """Normalise a grid under several rule sets without extra scans, tagging rows with ``rule_set``.

    A record is shuffled once for all rule sets that assign it the same person-day key, and the
    rows they keep for that key are adjacent in the output.
    """

    def build_dedup_key(rules: ParsingRules) -> Column:
        fields = record_fields(rules)
        if rules.match_on_dates:
            # Format dates as serials, which usually match the raw text, so rule sets share keys.
            for field in DATE_FIELDS:
                parsed_date = serial_to_date(field, rules.truncate_serials)
                fields[field] = date_to_serial(parsed_date).cast("string")
        return F.struct(*(fields[field].alias(field) for field in PERSON_DAY_KEY))

    def parse_date(field: str) -> Column:
        dates = (serial_to_date(field, rules.truncate_serials) for rules in rule_sets)
        return switch("rule_set", dict(enumerate(dates)))

    tagged, header_aggs, dedup_keys = grid, {}, {}
    for i, rules in enumerate(rule_sets):
        tagged = tagged.withColumn(f"header_type_{i}", rules.header_test(grid))
        record_conditions = {}
        for layout in LAYOUTS:
            first_header_col = f"first_header_{i}_{layout.number}"
            is_header = F.col(f"header_type_{i}") == layout.number
            header_aggs[first_header_col] = (F.min, F.when(is_header, F.col("row_num")))
            record_conditions[layout.number] = _yields_record(
                layout, rules, first_header_col
            )
        dedup_keys[f"key_{i}"] = F.when(
            switch("layout", record_conditions), build_dedup_key(rules)
        )

    layouts = F.array(
        *(F.when(has_type_marker(layout), layout.number) for layout in LAYOUTS)
    )
    record = F.struct(
        *RECORD_KEY, *(f for f in FIELDS if f not in ("first_name", "last_name"))
    )
    deduplicated = (
        with_group_aggregates(tagged, SHEET_KEY, header_aggs)
        .filter(is_candidate_record())
        .withColumn("layout", F.explode(layouts))
        .filter("layout IS NOT NULL")
        .withColumns(record_fields())
        .withColumns(dedup_keys)
        .withColumn("key", F.explode_outer(F.array_distinct(F.array(*dedup_keys))))
        .filter("key IS NOT NULL")
        .withColumns({name: F.col(name) == F.col("key") for name in dedup_keys})
        .groupBy("key")
        .agg(
            F.array(*(F.min(F.when(F.col(name), record)) for name in dedup_keys)).alias(
                "firsts"
            )
        )
        .select("key", F.posexplode_outer("firsts").alias("rule_set", "first"))
        .filter("first IS NOT NULL")
        .select("rule_set", "key.first_name", "key.last_name", "first.*")
    )
    return deduplicated.withColumns({f: parse_date(f) for f in DATE_FIELDS}).select(
        "rule_set", *LEDGER_COLUMNS
    )


def count_person_days(grid: DataFrame) -> DataFrame:
    """Return the standard payroll table's row count as ``n_rows`` by counting distinct keys."""
    return (
        find_records(grid)
        .select(*PERSON_DAY_KEY)
        .distinct()
        .selectExpr("count(*) AS n_rows")
    )
