"""Operations on date spans: rows with an inclusive ``first_day`` and ``last_day``.

Spans are tens of times smaller than the equivalent daily rows, and expanding them with
``sequence`` avoids a range join against a calendar table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.day_sets import (
    DAYS_PER_BLOCK,
    block_offset_to_date,
    day_bitmask,
    day_block,
    bitmask_to_dates,
)
from sheetmill.functions.periods import DAYS_PER_FORTNIGHT, fortnight_of_year
from sheetmill.operators.partitioning import join_many_to_many


def expand_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``work_date``."""
    return spans.withColumn(
        "work_date", F.expr("explode(sequence(first_day, last_day))")
    )


def _clip_spans(
    spans: DataFrame, lower_bound: Column, upper_bound: Column
) -> DataFrame:
    return spans.withColumns(
        {
            "first_day": F.greatest("first_day", lower_bound),
            "last_day": F.least("last_day", upper_bound),
        }
    )


def split_by_block(spans: DataFrame) -> DataFrame:
    """Split each span into one row per ``block`` of days that it overlaps."""
    blocks = F.explode(F.sequence(day_block("first_day"), day_block("last_day")))
    segments = spans.withColumn("block", blocks)
    return _clip_spans(
        segments,
        block_offset_to_date("block", 0),
        block_offset_to_date("block", DAYS_PER_BLOCK - 1),
    )


def split_by_year(spans: DataFrame) -> DataFrame:
    """Split each span into one row per ``pay_year`` that it overlaps."""
    years = F.explode(F.sequence(F.year("first_day"), F.year("last_day")))
    bounds = F.expr("make_date(pay_year, 1, 1)"), F.expr("make_date(pay_year, 12, 31)")
    return _clip_spans(spans.withColumn("pay_year", years), *bounds)


def split_by_fortnight(spans: DataFrame) -> DataFrame:
    """Split each span into one row per ``pay_year`` and ``fortnight`` that it overlaps."""
    fortnights = F.explode(
        F.sequence(fortnight_of_year("first_day"), fortnight_of_year("last_day"))
    )
    fortnight_start = F.expr(
        f"make_date(pay_year, 1, 1) + (fortnight * {DAYS_PER_FORTNIGHT} - 1)"
    )
    segments = split_by_year(spans).withColumn("fortnight", fortnights)
    return _clip_spans(
        segments, fortnight_start, F.date_add(fortnight_start, DAYS_PER_FORTNIGHT - 1)
    )


def join_covering_spans(
    days: DataFrame, spans: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Range join each ``work_date`` to every span with the same key that contains it.

    Each day is compared only with spans that overlap its block, and a skewed key is distributed
    across many tasks.
    """
    binned_days = days.withColumn("block", day_block("work_date"))
    candidates = join_many_to_many(
        binned_days, split_by_block(spans), [*key_cols, "block"]
    )
    return candidates.filter("work_date BETWEEN first_day AND last_day").drop("block")


def merge_spans(spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key.

    Spans with the same start date are pre-aggregated before the shuffle, so each window partition
    has at most one row per calendar day.
    """
    window = Window.partitionBy(*key_cols).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*key_cols, "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("after_gap", F.datediff("first_day", previous_max_end) > 1)
        .withColumn("gaps", F.count_if("after_gap").over(window))
        .groupBy(*key_cols, "gaps")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("gaps")
    )


def collapse_days_to_spans(days: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Collapse each key's consecutive ``work_date`` values into maximal spans."""
    bitmasks = (
        days.filter("work_date IS NOT NULL")
        .groupBy(*key_cols, day_block("work_date").alias("block"))
        .agg(F.bit_or(day_bitmask("work_date")).alias("days"))
    )
    starts = bitmask_to_dates("block", F.expr("days & ~shiftleft(days, 1)")).alias(
        "first_day"
    )
    ends = bitmask_to_dates("block", F.expr("days & ~shiftright(days, 1)")).alias(
        "last_day"
    )
    return merge_spans(
        bitmasks.select(*key_cols, F.inline(F.arrays_zip(starts, ends))), key_cols
    )
