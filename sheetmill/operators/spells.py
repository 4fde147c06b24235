"""Convert employment spells to date spans and daily rows.

A spell ends ``days_employed`` days after its start, or on the as-of date if that is earlier or the
duration is null. The as-of date defaults to today.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.day_sets import day_block
from sheetmill.functions.names import compose_name
from sheetmill.functions.periods import (
    fortnight_bounds,
    fortnight_of_year,
    hourly_rate,
    period_columns,
)
from sheetmill.layouts import FIRST_LAST, LAST_COMMA_FIRST
from sheetmill.operators.partitioning import join_many_to_many, spread
from sheetmill.operators.spans import split_by_block, expand_days
from sheetmill.schemas import PERSON_KEY


def resolve_as_of_date(as_of: date | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of)


def build_employment_spans(roster: DataFrame, as_of: date | None = None) -> DataFrame:
    """Convert spells covering at least one day to spans and add their ``emp_end``."""
    duration_days = F.least(
        "days_employed", F.datediff(resolve_as_of_date(as_of), "emp_start")
    )
    emp_end = F.date_add("emp_start", duration_days)
    return roster.filter(
        roster["emp_start"].isNotNull() & (duration_days >= 0)
    ).withColumns(
        {"emp_end": emp_end, "first_day": roster["emp_start"], "last_day": emp_end}
    )


def expand_spells(roster: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row per spell and ``work_date``, with full names, hourly rate and pay period."""
    spans = spread(build_employment_spans(roster, as_of)).withColumns(
        {
            "full_name_one": compose_name("first_name", "last_name", FIRST_LAST),
            "full_name_two": compose_name("first_name", "last_name", LAST_COMMA_FIRST),
            "hourly_rate": hourly_rate("wage"),
        }
    )
    return (
        expand_days(spans).drop("first_day", "last_day").withColumns(period_columns())
    )


def get_employment_period(roster: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return a single span from the earliest start date to the as-of date.

    The result is empty if no spell has started by then.
    """
    period = roster.agg(
        F.min("emp_start").alias("first_day"),
        resolve_as_of_date(as_of).alias("last_day"),
    )
    return period.filter("first_day <= last_day")


def build_calendar(roster: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row per day of the employment period, with its year and fortnight."""
    start, end = fortnight_bounds("work_date")
    return expand_days(get_employment_period(roster, as_of)).select(
        "work_date",
        F.year("work_date").alias("pay_year"),
        F.dayofyear("work_date").alias("day_of_year"),
        fortnight_of_year("work_date").alias("fortnight"),
        start.alias("fortnight_start"),
        end.alias("fortnight_end"),
    )


def find_overlaps(roster: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return pairs of overlapping spells for the same person.

    When two spells overlap, one starts during the other. Each spell is therefore joined only to
    spells that start in a block of days it overlaps, so the cost scales with the output size rather
    than the number of spells per person.
    """
    spells = build_employment_spans(roster.dropna(subset=list(PERSON_KEY)), as_of)
    spell_struct = F.struct("emp_start", "spell_id", "emp_end", "office", "unit")
    spell_blocks = split_by_block(spells).select(
        *PERSON_KEY, "block", spell_struct.alias("earlier")
    )
    start_blocks = spells.select(
        *PERSON_KEY, day_block("emp_start").alias("block"), spell_struct.alias("later")
    )
    return (
        join_many_to_many(spell_blocks, start_blocks, [*PERSON_KEY, "block"])
        .filter("earlier < later AND later.emp_start <= earlier.emp_end")
        .selectExpr(
            "least(earlier.spell_id, later.spell_id) AS spell_a",
            "greatest(earlier.spell_id, later.spell_id) AS spell_b",
            "later.emp_start AS overlap_start",
            "least(earlier.emp_end, later.emp_end) AS overlap_end",
            "datediff(overlap_end, overlap_start) + 1 AS overlap_days",
            "earlier.office <=> later.office AS same_office",
            "earlier.unit <=> later.unit AS same_unit",
        )
    )
