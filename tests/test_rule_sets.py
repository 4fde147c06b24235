"""Tests for normalising records under multiple rule sets at once."""

import pytest

from sheetmill.layouts import LAYOUTS
from sheetmill.operators.quality import compare_rule_sets
from sheetmill.operators.records import (
    LENIENT_RULES,
    STANDARD_RULES,
    normalise,
    normalise_by_rule_sets,
)
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.staff import make_staff_sheet
from tests.support.tables import make_df, make_sheet_rows
from tests.support.traffic import shuffled


def test_records_identical_across_rule_sets_are_shuffled_as_one_row(spark):
    grid_df = make_df(spark, "sheet_rows", make_staff_sheet(range(1000), "a"))
    with shuffled(spark) as shuffle_metrics:
        assert compare_rule_sets(grid_df).collect() == []
    assert shuffle_metrics["rows"] == pytest.approx(3000, abs=100)


def test_combined_rule_sets_match_individual_runs(spark):
    data_rows = [
        ["1", name, dob, "44000", day, "CASUAL", "20", "CLERK"]
        for name in ("Lee, Ann", "", None)
        for dob in ("30000.0", "30000", "30000.6", "soon", None)
        for day in ("45123", "45122.5", None)
    ]
    grid_df = make_df(
        spark,
        "sheet_rows",
        make_sheet_rows([*data_rows[::7], LAYOUTS[0].headers, *data_rows]),
    )
    rule_sets = [STANDARD_RULES, LENIENT_RULES]
    individual_results = [to_tuples(normalise(grid_df, rules)) for rules in rule_sets]
    expected = [(n, *row) for n, rows in enumerate(individual_results) for row in rows]
    assert_same_rows(normalise_by_rule_sets(grid_df, rule_sets), expected)
