"""Deduplicate a stored payroll ledger and aggregate it per person."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.numbers import to_number
from sheetmill.operators.dedupe import keep_first
from sheetmill.operators.partitioning import null_safe_join
from sheetmill.operators.spans import collapse_days_to_spans
from sheetmill.schemas import (
    LEDGER_COLUMNS,
    PERSON_KEY,
    PERSON_DAY_KEY,
    SHEET_KEY,
    EMPLOYMENT_TERMS,
)


def _dedupe_sort_key() -> Column:
    """Return a struct that orders a person-day's duplicates and holds all their non-key columns.

    Duplicates sort by file, sheet and numeric row id, then by the remaining columns, nulls last.
    """
    tie_breakers = {
        "row_no": to_number("row_id"),
        **{c: F.col(c) for c in ("row_id", *EMPLOYMENT_TERMS)},
    }
    sort_cols = [
        col
        for c, value in tie_breakers.items()
        for col in (value.isNull(), value.alias(c))
    ]
    return F.struct(*SHEET_KEY, *sort_cols)


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Keep the first row per person-day, with the original row count as ``n_copies``."""
    deduped = ledger.groupBy(*PERSON_DAY_KEY).agg(
        F.min(_dedupe_sort_key()).alias("kept"), F.count("*").alias("n_copies")
    )
    return deduped.select(
        *[c if c in PERSON_DAY_KEY else f"kept.{c}" for c in LEDGER_COLUMNS], "n_copies"
    )


def filter_dated_rows(ledger: DataFrame) -> DataFrame:
    return ledger.filter("work_date IS NOT NULL")


def build_person_directory(ledger: DataFrame) -> DataFrame:
    """Return one row per person with their work date range and latest employment terms."""
    dated = filter_dated_rows(ledger)
    spans = dated.groupBy(*PERSON_KEY).agg(
        F.min("work_date").alias("first_day"),
        F.max("work_date").alias("last_day"),
        F.count_distinct("work_date").alias("n_days"),
        F.count_distinct("filepath").alias("n_workbooks"),
    )
    latest = keep_first(dated, PERSON_KEY, [F.desc("work_date"), _dedupe_sort_key()])
    return null_safe_join(
        spans, latest.select(*PERSON_KEY, *EMPLOYMENT_TERMS), PERSON_KEY
    )


def rebuild_spells(ledger: DataFrame) -> DataFrame:
    """Group each person's consecutive work days into numbered spells, with the gap before each."""
    spell_window = Window.partitionBy(*PERSON_KEY).orderBy("first_day")
    return collapse_days_to_spans(ledger, PERSON_KEY).select(
        *PERSON_KEY,
        F.row_number().over(spell_window).alias("spell_no"),
        "first_day",
        "last_day",
        F.expr("datediff(last_day, first_day) + 1 AS n_days"),
        (F.datediff("first_day", F.lag("last_day").over(spell_window)) - 1).alias(
            "gap_days"
        ),
    )


def build_rate_history(ledger: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's rate, employment type and position.

    The ledger is deduplicated first, so each window partition has at most one row per calendar day.
    """
    tracked_cols = ["hourly_rate", "emp_type", "job_position"]
    person_window = Window.partitionBy(*PERSON_KEY)
    date_window = person_window.orderBy("work_date")
    version_starts = (
        deduplicate_ledger(filter_dated_rows(ledger))
        .withColumn("hourly_rate", to_number("hourly_rate"))
        .filter("hourly_rate IS NOT NULL")
        .select(*PERSON_DAY_KEY, F.struct(*tracked_cols).alias("terms"))
        .withColumns(
            {
                "terms_before": F.lag("terms").over(date_window),
                "day_no": F.row_number().over(date_window),
                "all_days": F.count("*").over(person_window),
            }
        )
        .filter("NOT terms <=> terms_before")
    )
    next_start = F.coalesce(
        F.lead("day_no").over(date_window), version_starts["all_days"] + 1
    )
    return version_starts.select(
        *PERSON_KEY,
        version_starts["work_date"].alias("valid_from"),
        F.date_sub(F.lead("work_date").over(date_window), 1).alias("valid_to"),
        "terms.*",
        (next_start - version_starts["day_no"]).alias("n_days"),
    )
