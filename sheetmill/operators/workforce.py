"""Roster headcounts, costs and reconciliation, computed without expanding spells to daily rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.day_sets import (
    day_bitmask,
    day_block,
    earliest_day,
    date_range_bitmask,
)
from sheetmill.functions.periods import (
    daily_wage,
    hourly_rate,
    period_columns,
    count_weekdays,
)
from sheetmill.operators.partitioning import null_safe_join
from sheetmill.operators.spans import (
    split_by_block,
    split_by_year,
    expand_days,
    merge_spans,
)
from sheetmill.operators.spells import (
    resolve_as_of_date,
    build_employment_spans,
    get_employment_period,
)
from sheetmill.schemas import PERSON_KEY


def compute_daily_headcount(roster: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute active spells, distinct people and hourly cost for each unit and calendar day.

    Spans are split by block and segments with identical bounds are pre-aggregated, leaving a few
    hundred rows per unit and block regardless of roster size. Only those rows are expanded to days.
    """
    spans = build_employment_spans(roster, as_of)
    group_cols = ["unit", "first_day", "last_day"]
    spell_spans = spans.select(
        *group_cols, F.lit(1).alias("spells"), hourly_rate("wage").alias("cost")
    )
    person_spans = merge_spans(spans, ["unit", *PERSON_KEY]).select(
        *group_cols, F.lit(1).alias("people")
    )
    period = (
        get_employment_period(roster, as_of)
        .select(F.struct("first_day", "last_day"))
        .scalar()
    )
    calendar_spans = (
        roster.select("unit")
        .distinct()
        .withColumn("period", period)
        .select("unit", "period.first_day", "period.last_day")
    )

    weighted_spans = spell_spans.unionByName(person_spans, True).unionByName(
        calendar_spans, True
    )
    segment_totals = (
        split_by_block(weighted_spans)
        .groupBy(*group_cols)
        .agg(
            *[F.sum(measure).alias(measure) for measure in ("spells", "people", "cost")]
        )
    )
    return (
        expand_days(segment_totals)
        .groupBy("work_date", "unit")
        .agg(
            F.expr("coalesce(sum(spells), 0) AS n_spells"),
            F.expr("coalesce(sum(people), 0) AS n_people"),
            F.expr("coalesce(sum(cost), 0) AS hourly_cost"),
        )
    )


def roll_up_wage_cost(roster: DataFrame, as_of: date | None = None) -> DataFrame:
    """Aggregate spells, days and weekday wages by unit, department and year, with subtotals."""
    rollup_cols = ["unit", "department", "pay_year"]
    n_weekdays = count_weekdays("first_day", "last_day")
    yearly_totals = (
        split_by_year(build_employment_spans(roster, as_of))
        .groupBy(*rollup_cols)
        .agg(
            F.expr("count(*) AS active"),
            F.expr("count_if(first_day = emp_start) AS started"),
            F.expr("sum(datediff(last_day, first_day) + 1) AS days"),
            F.sum(F.when(n_weekdays > 0, daily_wage("wage") * n_weekdays)).alias(
                "cost"
            ),
        )
    )
    # Multi-year subtotals count each spell only in its start year to avoid double counting.
    totals = yearly_totals.rollup(*rollup_cols).agg(
        F.expr(f"{len(rollup_cols)} - bit_count(grouping_id()) AS detail_level"),
        F.expr("if(grouping(pay_year) = 0, sum(active), sum(started)) AS n_spells"),
        F.expr("sum(days) AS spell_days"),
        F.expr("coalesce(sum(cost), 0) AS wage_cost"),
    )
    return totals.select(
        "detail_level", *rollup_cols, "n_spells", "spell_days", "wage_cost"
    )


def compute_turnover(roster: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute starters, rehires, leavers and closing headcount per unit and fortnight."""
    spells = build_employment_spans(roster, as_of)
    rehired_people = (
        spells.groupBy(*PERSON_KEY)
        .agg(
            F.min("emp_start").alias("first_start"),
            F.max("emp_start").alias("last_start"),
        )
        .filter("first_start < last_start")
    )
    start_events = null_safe_join(
        spells, rehired_people, PERSON_KEY, "left"
    ).selectExpr(
        "unit",
        "emp_start AS day",
        "true AS is_start",
        "emp_start > first_start AS is_rehire",
    )
    end_events = spells.filter(
        spells["emp_end"] < resolve_as_of_date(as_of)
    ).selectExpr("unit", "emp_end AS day", "false AS is_start", "false AS is_rehire")
    cumulative_window = Window.partitionBy("unit").orderBy("pay_year", "fortnight")
    return (
        start_events.unionByName(end_events)
        .withColumns(period_columns("day"))
        .groupBy("unit", "pay_year", "fortnight")
        .agg(
            F.expr("count_if(is_start) AS starters"),
            F.expr("count_if(is_rehire) AS rehires"),
            F.expr("count_if(NOT is_start) AS leavers"),
        )
        .withColumn(
            "headcount", F.expr("sum(starters - leavers)").over(cumulative_window)
        )
    )


def reconcile(
    roster: DataFrame, payroll: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return people whose paid days differ from their employed days within the date range."""
    spans = (
        build_employment_spans(roster, end_date)
        .withColumn("first_day", F.greatest("first_day", F.lit(start_date)))
        .filter("first_day <= last_day")
    )
    expected_masks = split_by_block(spans).select(
        *PERSON_KEY,
        "block",
        date_range_bitmask("first_day", "last_day").alias("expected"),
    )
    # Out-of-range dates get a null bitmask. Filtering them out would repeat every date conversion.
    paid_masks = payroll.select(
        *PERSON_KEY,
        day_block("work_date").alias("block"),
        F.when(
            payroll["work_date"].between(start_date, end_date), day_bitmask("work_date")
        ).alias("paid"),
    )
    return (
        expected_masks.unionByName(paid_masks, allowMissingColumns=True)
        .fillna(0, ["expected", "paid"])
        .groupBy(*PERSON_KEY, "block")
        .agg(F.bit_or("expected").alias("expected"), F.bit_or("paid").alias("paid"))
        .groupBy(*PERSON_KEY)
        .agg(
            F.expr("sum(bit_count(expected)) AS expected_days"),
            F.expr("sum(bit_count(paid)) AS paid_days"),
            F.expr("sum(bit_count(expected & ~paid)) AS missing_days"),
            F.expr("sum(bit_count(paid & ~expected)) AS unexpected_days"),
            F.min(earliest_day("block", F.expr("expected ^ paid"))).alias(
                "first_difference"
            ),
        )
        .filter("first_difference IS NOT NULL")
    )
