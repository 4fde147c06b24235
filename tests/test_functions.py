"""Tests for column expressions against literal values and Python's datetime module."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sheetmill.functions import addresses, day_sets, names, numbers, paths, periods
from sheetmill.layouts import FIRST_LAST, LAST_COMMA_FIRST
from sheetmill.operators.spells import expand_spells
from tests.support.comparing import to_tuples
from tests.support.tables import make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates expressions on column ``x``, keyed by input value."""

    def evaluate_expressions(values, data_type, *expressions):
        df = spark.createDataFrame(zip(values), f"x {data_type}").select(
            "x", *expressions
        )
        return {value: tuple(results) for value, *results in to_tuples(df)}

    return evaluate_expressions


def test_serial_to_date(evaluate):
    day = date(2023, 7, 16)
    previous_day = date(2023, 7, 15)
    invalid_serials = [
        "",
        None,
        "-1",
        "2958465.1",
        "45123d",
        "4512a",
        "45123.",
        ".5",
        "1234\t",
        "४५१२३",
    ]
    expected = {
        **dict.fromkeys(["45123", " 045123 ", "+45123.49", "4.5123E4"], (day, day)),
        "45122.5": (day, previous_day),
        "0.49999999999999994": (date(1899, 12, 30),) * 2,
        "60.00": (date(1900, 2, 28),) * 2,
        "2958465": (date.max,) * 2,
        **dict.fromkeys(invalid_serials, (None, None)),
    }
    expressions = numbers.serial_to_date("x"), numbers.serial_to_date(
        "x", truncate=True
    )
    assert evaluate(expected, "string", *expressions) == expected


@pytest.mark.parametrize(
    ("style", "expected"),
    [
        (
            LAST_COMMA_FIRST,
            {
                "De Vries, Anna": ("Vries,", "De Vries", "Anna", "De Vries"),
                "Lee,Jr.,Ann": (None, "Lee", "Ann", "Lee,Jr."),
                "": (None, "", None, ""),
                None: (None,) * 4,
            },
        ),
        (
            FIRST_LAST,
            {
                "Anna De Vries": ("Anna", "De", "Anna", "De Vries"),
                " Ann  Lee": ("", "Ann", "Ann", "Lee"),
                "Ann": ("Ann", None, "Ann", None),
            },
        ),
    ],
)
def test_name_splitting(evaluate, style, expected):
    expressions = *names.split_name("x", style), *names.split_name_whole("x", style)
    assert evaluate(expected, "string", *expressions) == expected


def test_path_parsing(evaluate):
    expected = {
        "a/b/PAY 2024_extra.xlsx": ("a/b", "PAY 2024_extra", "SYDNEY", 2024, True),
        "payroll_0023.xlsx": ("", "payroll_0023", "MELBOURNE", 23, False),
        "a/PAYROLL-2024.xlsx.bak": ("a", "PAYROLL-2024.xlsx", None, None, None),
        "a/PAY 2024.xlsx\n": ("a", "PAY 2024", None, None, None),
        "a.b/..xlsx": ("a.b", "..xlsx", None, None, None),
    }
    extractors = (
        paths.folder_of,
        paths.stem_of,
        paths.path_unit,
        paths.path_year,
        paths.path_is_extra,
    )
    assert (
        evaluate(expected, "string", *[extract("x") for extract in extractors])
        == expected
    )


def test_column_letters(evaluate):
    expected = {
        1: "A",
        26: "Z",
        27: "AA",
        53: "BA",
        702: "ZZ",
        703: "AAA",
        2**31 - 1: "FXSHRXW",
    }
    assert evaluate(expected, "int", addresses.column_letters("x")) == {
        n: (expected[n],) for n in expected
    }
    assert {
        addresses.number_for(expected[n]): addresses.column_number_to_letters(n)
        for n in expected
    } == expected

    address = F.concat(addresses.sheet_column_letters("x"), F.lit("12"))
    column_numbers = range(1, addresses.MAX_SHEET_COLUMNS + 1)
    expressions = addresses.address_column(address), addresses.address_row(address)
    assert evaluate(column_numbers, "int", *expressions) == {
        number: (number, 12) for number in column_numbers
    }


def test_fortnight_number_and_bounds(evaluate):
    days_by_fortnight = {}
    for day in (date(2023, 1, 1) + timedelta(offset) for offset in range(731)):
        days_by_fortnight.setdefault(
            (day.year, day.timetuple().tm_yday // 14), []
        ).append(day)
    expected = {
        day: (n, days[0], days[-1])
        for (_, n), days in days_by_fortnight.items()
        for day in days
    }
    expressions = periods.fortnight_of_year("x"), *periods.fortnight_bounds("x")
    assert evaluate(expected, "date", *expressions) == expected


def test_weekday_counts_and_day_bitmasks_across_unix_epoch(evaluate):
    days = [date(1969, 11, 1) + timedelta(offset) for offset in range(100)]
    count_exprs = [
        periods.count_weekdays("x", F.date_add("x", length)) for length in range(16)
    ]
    block = day_sets.day_block("x")
    bitmask = day_sets.day_bitmask("x")
    decode_exprs = day_sets.earliest_day(block, bitmask), day_sets.bitmask_to_dates(
        block, bitmask
    )
    for day, (earliest, decoded_dates, *weekday_counts) in evaluate(
        days, "date", *decode_exprs, *count_exprs
    ).items():
        assert (earliest, decoded_dates) == (day, (day,))
        is_weekday = [(day + timedelta(offset)).weekday() < 5 for offset in range(16)]
        assert weekday_counts == [sum(is_weekday[: length + 1]) for length in range(16)]


def test_open_ended_spells_default_to_current_date(spark):
    spell_df = make_df(spark, "roster", [{}]).withColumn(
        "emp_start", F.current_date() - 2
    )
    assert expand_spells(spell_df).count() == 3
