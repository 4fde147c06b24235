"""Tests for the optimisations used when writing and reading large worksheets."""

from datetime import date
from random import Random

import pytest

from sheetmill.operators.spells import build_employment_spans
from sheetmill.plans import AS_OF
from sheetmill.sinks.workbooks import write_workbooks
from sheetmill.sources.workbooks import ParsedWorkbooks, count_wide_cells
from tests.support.comparing import assert_same_rows
from tests.support.tables import make_df
from tests.support.workbooks import (
    iter_grid_rows,
    make_sheet_xml,
    make_inline_rows_xml,
    make_workbook,
)


def test_strings_are_escaped_before_spans_are_exploded_into_days(
    spark, tmp_path, capsys
):
    spell = {
        "office": "north",
        "unit": "SYDNEY",
        "emp_start": date(2023, 1, 2),
        "days_employed": 3,
    }
    roster_df = make_df(spark, "roster", [spell]).repartition(1)
    renamed_df = roster_df.withColumnsRenamed(
        {"office": "folder", "wage": "hourly_rate"}
    )
    write_workbooks(
        build_employment_spans(renamed_df, AS_OF), f"file:{tmp_path}", ["spell_id"]
    ).explain()
    per_day_plan, per_span_plan = capsys.readouterr().out.split(
        "Generate explode(sequence("
    )
    assert "escaped" in per_span_plan and "escaped" not in per_day_plan


@pytest.mark.usefixtures("any_scale")
def test_parses_dense_rows_mixed_with_short_empty_and_sparse_rows(spark):
    rng = Random(1)
    cell_values = [*"abcdefgh", "$1", " x &amp; y ", "", None]
    rows_xml = make_inline_rows_xml(
        rng.choices(cell_values, k=rng.choice([0, 3, 8, 9, 12])) for _ in range(80)
    )
    sheets = {
        "mixed": make_sheet_xml(rows_xml),
        "filled": make_sheet_xml(make_inline_rows_xml(["abcdefgh"] * 3), "A1:H3"),
    }
    files = {"a.xlsx": make_workbook(sheets)}
    grid_df = ParsedWorkbooks(
        spark.createDataFrame(files.items(), ["filepath", "file_bytes"])
    ).grid()
    assert_same_rows(count_wide_cells(grid_df), iter_grid_rows(files))
