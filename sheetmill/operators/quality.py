"""Data quality checks on the rows that normalisation keeps, drops or cannot parse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.cells import row_cells
from sheetmill.functions.columns import first_match, switch
from sheetmill.functions.day_sets import day_bitmask, day_block, bitmask_to_dates
from sheetmill.functions.numbers import is_number, to_number
from sheetmill.layouts import EMPLOYMENT_TYPES
from sheetmill.operators.key_sets import KeySet
from sheetmill.operators.partitioning import null_safe_join
from sheetmill.operators.records import (
    LENIENT_RULES,
    STANDARD_RULES,
    classify_rows,
    convert_dates_keeping_raw,
    normalise_by_rule_sets,
    record_fields,
)
from sheetmill.schemas import (
    DATE_FIELDS,
    LEDGER_COLUMNS,
    PERSON_KEY,
    PERSON_DAY_KEY,
    RECORD_KEY,
    ROW_KEY,
    SHEET_KEY,
    EMPLOYMENT_TERMS,
)
from sheetmill.storage.scratch import checkpoint

# Relative tolerance within which two rates are considered equal, allowing for formatting differences.
RATE_TOLERANCE = 1e-9


def check_records(records: DataFrame) -> DataFrame:
    """Parse dates and add ``n_faults`` plus the first error's ``field_name`` and ``raw_value``."""
    error_conditions = {
        "first_name": F.expr("coalesce(first_name, '') = ''"),
        "last_name": F.expr("coalesce(last_name, '') = ''"),
        **{field: F.isnull(field) for field in DATE_FIELDS},
        "hourly_rate": ~is_number("hourly_rate").eqNullSafe(True),
    }
    raw_values = {
        field: F.col(f"{field}_text" if field in DATE_FIELDS else field)
        for field in error_conditions
    }
    first_invalid_field = first_match(
        (is_invalid, field) for field, is_invalid in error_conditions.items()
    )
    return (
        convert_dates_keeping_raw(records)
        .withColumn(
            "n_faults",
            sum(is_invalid.cast("int") for is_invalid in error_conditions.values()),
        )
        .withColumn("field_name", F.when(F.col("n_faults") > 0, first_invalid_field))
        .withColumn("raw_value", switch("field_name", raw_values))
    )


def count_invalid_dates() -> Column:
    """Return an aggregate counting the non-null date cells that are not valid serials.

    The input must have both the parsed date columns and their raw ``*_text`` columns.
    """
    return F.expr(
        " + ".join(f"count({field}_text) - count({field})" for field in DATE_FIELDS)
    )


def locate_invalid_dates(records: DataFrame, group_col: str) -> DataFrame:
    """Count parsed records and invalid dates (``bad_cells``) per group; locate the first bad cell."""
    invalid_text = F.coalesce(
        *(F.expr(f"if({f} IS NULL, {f}_text, NULL)") for f in DATE_FIELDS)
    )
    first_invalid = F.min(
        F.when(
            invalid_text.isNotNull(), F.struct(*RECORD_KEY, invalid_text.alias("text"))
        )
    )
    return records.groupBy(group_col).agg(
        F.count("*").alias("n_records"),
        count_invalid_dates().alias("bad_cells"),
        *(first_invalid[name].alias(f"bad_{name}") for name in (*ROW_KEY, "text")),
    )


def match_days_to_payroll(
    days: DataFrame, payroll: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the days with their reconciliation ``outcome``, and the unmatched payroll rows.

    The outcome is 'lost' if the day is missing from the payroll, otherwise 'same' or 'changed'
    depending on whether the employment terms match. The payroll is aggregated once into day
    bitmasks per person and terms, and only that aggregate is joined.
    """
    # A null date has its own block, in which it is the only day.
    join_keys = [*PERSON_KEY, "block"]
    day_bit = F.coalesce(day_bitmask("work_date"), F.lit(1))
    days, payroll_days = (
        df.withColumn("block", day_block("work_date")) for df in (days, payroll)
    )
    labels = F.struct("emp_start", "emp_type", "job_position")
    terms = F.struct(
        labels.alias("labels"), to_number("hourly_rate").alias("rate"), "days"
    )
    payroll_masks = checkpoint(
        payroll_days.groupBy(*join_keys, *EMPLOYMENT_TERMS)
        .agg(F.bit_or(day_bit).alias("days"))
        .groupBy(*join_keys)
        .agg(F.collect_list(terms).alias("found"), F.bit_or("days").alias("paid_days"))
    )

    def matches_terms(entry: Column) -> Column:
        rate = F.col("hourly_rate")
        is_close = F.abs(entry.rate - rate) <= RATE_TOLERANCE * F.abs(entry.rate)
        has_day = entry.days.bitwiseAND(day_bit) != 0
        return (
            has_day
            & (entry.labels == labels)
            & (entry.rate.eqNullSafe(rate) | is_close)
        )

    is_missing = F.coalesce("paid_days", F.lit(0)).bitwiseAND(day_bit) == 0
    outcome = (
        F.when(is_missing, "lost")
        .when(F.exists("found", matches_terms), "same")
        .otherwise("changed")
    )
    joined = null_safe_join(days, payroll_masks.hint("shuffle_hash"), join_keys, "left")

    expected_masks = days.groupBy(*join_keys).agg(F.bit_or(day_bit).alias("days"))
    unmatched_keys = (
        null_safe_join(payroll_masks, expected_masks.hint("merge"), join_keys, "left")
        .withColumn("days", F.expr("paid_days & ~coalesce(days, 0L)"))
        .filter("days != 0")
        .select(
            *PERSON_KEY,
            F.explode_outer(bitmask_to_dates("block", F.col("days"))).alias(
                "work_date"
            ),
        )
    )
    return (
        joined.withColumn("outcome", outcome).drop("block", "found", "paid_days"),
        KeySet(unmatched_keys, PERSON_DAY_KEY).matching(payroll),
    )


def count_rows_by_class(grid: DataFrame) -> DataFrame:
    """Count the kept, duplicate, header, blank, orphan and junk rows in each sheet.

    An orphan contains an employment type, so it looks like data, but has no matching header. Rows
    are classified only once: a single aggregation both counts them by sheet and finds the first
    record of each person-day.
    """
    cells = row_cells(grid)
    fallback_class = (
        F.when(F.array_max(cells).isNull(), "blank")
        .when(F.arrays_overlap(cells, F.lit(list(EMPLOYMENT_TYPES))), "orphan")
        .otherwise("junk")
    )
    row_class_sql = """
        CASE WHEN array_max(layouts) IS NOT NULL THEN 'record'
             WHEN header_type IS NOT NULL THEN 'header' ELSE look END
    """
    # Emit each row once with a null layout for counting, plus once for each record it produces.
    exploded = (
        classify_rows(grid.withColumn("look", fallback_class))
        .withColumn("layout", F.expr("explode(array_union(layouts, array(NULL)))"))
        .withColumns(
            {
                **record_fields(),
                "kind": F.expr(f"if(layout IS NULL, {row_class_sql}, 'kept')"),
            }
        )
    )
    group_key = F.when(F.isnull("layout"), F.array(*SHEET_KEY)).otherwise(
        F.array(*PERSON_DAY_KEY)
    )
    non_record_classes = ("header", "blank", "orphan", "junk")
    return (
        exploded.groupBy(
            "kind", *(F.get(group_key, i) for i in range(len(PERSON_DAY_KEY)))
        )
        .agg(F.count("*").alias("n"), F.min(F.struct(*ROW_KEY)).alias("first"))
        .select("kind", "n", "first.*")
        .groupBy(*SHEET_KEY)
        .agg(
            F.expr("sum(if(kind = 'kept', 0, n)) AS n_rows"),
            F.expr("count(DISTINCT if(kind = 'kept', row_num, NULL)) AS n_kept"),
            *[
                F.expr(f"sum(if(kind = '{name}', n, 0)) AS n_{name}")
                for name in ("record", *non_record_classes)
            ],
        )
        .withColumn("n_duplicate", F.expr("n_record - n_kept"))
        .select(
            *SHEET_KEY,
            "n_rows",
            "n_kept",
            "n_duplicate",
            *[f"n_{name}" for name in non_record_classes],
        )
    )


def compare_rule_sets(grid: DataFrame) -> DataFrame:
    """Return the payroll rows whose counts differ between the standard and lenient rules."""
    return (
        normalise_by_rule_sets(grid, [STANDARD_RULES, LENIENT_RULES])
        .groupBy(*LEDGER_COLUMNS)
        .agg(
            F.expr("count_if(rule_set = 0) AS n_standard"),
            F.expr("count_if(rule_set = 1) AS n_lenient"),
        )
        .filter("n_standard != n_lenient")
    )
