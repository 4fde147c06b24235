"""Pay calendar expressions: years, fortnights and working time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName, as_column

# Fortnights restart on 1 January and are numbered 0 to 26; the first has 13 days, the last 2 or 3.
DAYS_PER_FORTNIGHT = 14
FORTNIGHTS_PER_YEAR = 27

# Working time used to convert a yearly wage to daily and hourly rates.
WEEKS_PER_YEAR = 52
WORKDAYS_PER_WEEK = 5
HOURS_PER_DAY = 8

FORTNIGHTS_PER_SLICE = 2


def fortnight_of_year(day: ColumnOrName) -> Column:
    """Return the date's zero-based fortnight number within its year."""
    return (F.dayofyear(day) / DAYS_PER_FORTNIGHT).cast("int")


def period_columns(day: ColumnOrName = "work_date") -> dict[str, Column]:
    """Return a date's ``pay_year`` and ``fortnight`` expressions, for use with ``withColumns``."""
    return {"pay_year": F.year(day), "fortnight": fortnight_of_year(day)}


def fortnight_bounds(day: ColumnOrName) -> tuple[Column, Column]:
    """Return the first and last day of the fortnight that contains the date."""
    year_start = F.trunc(day, "year")
    year_end = F.last_day(F.add_months(year_start, 11))
    start = F.date_sub(day, F.dayofyear(day) % DAYS_PER_FORTNIGHT)
    return F.greatest(start, year_start), F.least(
        F.date_add(start, DAYS_PER_FORTNIGHT - 1), year_end
    )


def count_weekdays(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the weekdays (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""
    start_weekday = F.weekday(start_date)
    days_since_monday = F.datediff(end_date, start_date) + 1 + start_weekday
    workdays_per_week = F.lit(WORKDAYS_PER_WEEK)
    return (
        F.floor(days_since_monday / 7) * workdays_per_week
        + F.least(days_since_monday % 7, workdays_per_week)
        - F.least(start_weekday, workdays_per_week)
    )


def daily_wage(yearly_wage: ColumnOrName) -> Column:
    return as_column(yearly_wage) / WEEKS_PER_YEAR / WORKDAYS_PER_WEEK


def hourly_rate(yearly_wage: ColumnOrName) -> Column:
    return daily_wage(yearly_wage) / HOURS_PER_DAY


def period_slice(year: Column, fortnight: Column) -> Column:
    """Return the table partition (slice) key for a pay period; 0 if the period is unknown.

    Corrections affect recent periods, so partitioning by period avoids full table rewrites.
    The year is taken modulo 100, which bounds the partition count even with outlier dates.
    """
    return F.coalesce(
        year % 100 * 100 + fortnight - fortnight % FORTNIGHTS_PER_SLICE, F.lit(0)
    )


def date_slice(day: ColumnOrName = "work_date") -> Column:
    """Return the table partition (slice) key for a date."""
    return period_slice(F.year(day), fortnight_of_year(day))
