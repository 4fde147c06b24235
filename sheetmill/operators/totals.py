"""Payroll aggregations by unit and pay period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.columns import count_distinct, row_hash
from sheetmill.functions.day_sets import day_bitmask
from sheetmill.functions.numbers import to_number
from sheetmill.functions.paths import folder_of, path_unit
from sheetmill.functions.periods import HOURS_PER_DAY, period_columns
from sheetmill.operators.ledger import filter_dated_rows, deduplicate_ledger
from sheetmill.schemas import PERIOD_KEY, PERSON_KEY
from sheetmill.storage.scratch import checkpoint_with_metrics

# Log2 of the number of HyperLogLog registers; this value gives a standard error of 0.8%.
HLL_PRECISION = 14


def _with_unit_and_period(df: DataFrame) -> DataFrame:
    return df.withColumns({"unit": path_unit("filepath"), **period_columns()})


def aggregate_pay(ledger: DataFrame) -> DataFrame:
    """Aggregate deduplicated days, people and gross pay by unit, period and employment type."""
    return (
        _with_unit_and_period(deduplicate_ledger(filter_dated_rows(ledger)))
        .withColumn("rate", to_number("hourly_rate"))
        .groupBy("unit", *PERIOD_KEY, "emp_type")
        .agg(
            F.count("*").alias("person_days"),
            count_distinct(*PERSON_KEY).alias("n_people"),
            F.expr("count_if(rate IS NULL) AS unpriced_days"),
            (F.sum("rate") * HOURS_PER_DAY).alias("gross_pay"),
        )
    )


def count_all_periods(ledger: DataFrame) -> DataFrame:
    """Count rows and people for every combination of observed folder, unit, year and fortnight.

    Only the number of folders grows with the data. The other three dimensions are bounded by the
    layouts and the calendar, so they are exploded from literal arrays for each folder.
    """
    dimension_types = {"unit": "string", "pay_year": "int", "fortnight": "int"}
    counts, dimension_values = checkpoint_with_metrics(
        _with_unit_and_period(filter_dated_rows(ledger))
        .filter("unit IS NOT NULL")
        .groupBy(folder_of("filepath").alias("folder"), *dimension_types)
        .agg(
            F.count("*").alias("n_rows"), count_distinct(*PERSON_KEY).alias("n_people")
        ),
        **{name: F.collect_set(name) for name in dimension_types},
    )
    combinations = counts.select("folder").distinct()
    for name, data_type in dimension_types.items():
        values = F.lit(sorted(dimension_values[name])).cast(f"array<{data_type}>")
        combinations = combinations.withColumn(name, F.explode(values))
    return combinations.join(counts, ["folder", *dimension_types], "left").fillna(
        0, ["n_rows", "n_people"]
    )


def estimate_distinct_people(ledger: DataFrame) -> DataFrame:
    """Count rows and estimate distinct people per unit and period.

    A null fortnight marks the yearly total. Only HyperLogLog sketches are shuffled, and each yearly
    sketch is the union of that year's fortnightly sketches.
    """
    period_sketches = (
        _with_unit_and_period(filter_dated_rows(ledger))
        .withColumn("person", row_hash(0, *PERSON_KEY))
        .groupBy("unit", *PERIOD_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("person", HLL_PRECISION).alias("people"),
        )
    )
    return period_sketches.groupingSets(
        [["unit", *PERIOD_KEY], ["unit", "pay_year"]], "unit", *PERIOD_KEY
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("approx_people"),
    )


def build_attendance(ledger: DataFrame) -> DataFrame:
    """Return the row count and a ``days`` bitmask of work dates for each period and person."""
    daily_attendance = filter_dated_rows(ledger).withColumns(
        {**period_columns(), "n_rows": F.lit(1), "days": day_bitmask("work_date")}
    )
    return merge_attendance(daily_attendance)


def merge_attendance(attendance: DataFrame) -> DataFrame:
    """Merge attendance rows by period and person.

    A fortnight is shorter than a block, so each of its days maps to a distinct bit.
    """
    return attendance.groupBy(*PERIOD_KEY, *PERSON_KEY).agg(
        F.sum("n_rows").alias("n_rows"), F.bit_or("days").alias("days")
    )


def total_attendance(attendance: DataFrame) -> DataFrame:
    """Count rows, distinct person-days, people and duplicate rows per period."""
    totals = attendance.groupBy(*PERIOD_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.bit_count("days")).alias("person_days"),
        F.count("*").alias("n_people"),
    )
    return totals.withColumn("duplicate_rows", totals["n_rows"] - totals["person_days"])
