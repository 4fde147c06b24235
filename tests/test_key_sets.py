"""Tests that key pre-filters preserve results and avoid shuffling most rows of a large table."""

import pytest

from sheetmill.jobs import updates
from sheetmill.jobs.payroll import PAYROLL
from sheetmill.operators.key_sets import KeySet, split_by_key_uniqueness
from sheetmill.operators.records import normalise
from sheetmill.schemas import LEDGER_COLUMNS
from sheetmill.storage.store import TableStore
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.staff import make_staff_sheet
from tests.support.tables import make_df
from tests.support.traffic import shuffled

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.mark.parametrize("max_words", [1, 1000])
def test_split_is_exact_regardless_of_filter_saturation(spark, monkeypatch, max_words):
    monkeypatch.setattr("sheetmill.operators.key_sets.MAX_WORDS", max_words)
    df = spark.range(600).selectExpr("int(nullif(id % 500, 0)) AS k", "id")
    key_set = KeySet(spark.range(100).selectExpr("nullif(id, 0) AS k"), ["k"])
    matched_rows = to_tuples(df.filter("id % 500 < 100"))
    unmatched_rows = to_tuples(df.filter("k >= 100"))
    unshuffled_df, shuffled_df = key_set.others(df)
    assert_same_rows(key_set.matching(df), matched_rows)
    assert_same_rows(unshuffled_df.union(shuffled_df), unmatched_rows)

    duplicate_candidates_df, unique_df = split_by_key_uniqueness(df, ["k"])
    assert set(matched_rows) <= set(to_tuples(duplicate_candidates_df))
    assert_same_rows(
        duplicate_candidates_df.union(unique_df), matched_rows + unmatched_rows
    )


def test_payroll_import_shuffles_records_only_for_extraction(spark, output):
    grid_df = make_df(
        spark,
        "sheet_rows",
        make_staff_sheet(range(1000), "b") + make_staff_sheet(range(20), "a"),
    )
    with shuffled(spark) as shuffle_metrics:
        updates.import_grid(grid_df, output, with_payroll=True)
    # Rows are shuffled as the grid, for the header join and as hashes; the rest are per-band totals.
    assert 1000 < shuffle_metrics["rows"] < 4500
    assert_same_rows(
        TableStore(spark, output).read(PAYROLL).select(*LEDGER_COLUMNS),
        to_tuples(normalise(grid_df)),
    )
