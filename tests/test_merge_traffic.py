"""Tests that merges avoid shuffling unaffected rows."""

import pytest

from sheetmill.jobs import updates
from sheetmill.operators import merges
from sheetmill.operators.records import convert_dates, find_records
from sheetmill.schemas import DELIVERED_SHEET_KEY
from sheetmill.storage.scratch import checkpoint
from tests.support.comparing import assert_same_rows
from tests.support.staff import make_staff_ledger, make_staff_sheet
from tests.support.tables import make_df
from tests.support.traffic import shuffled


@pytest.mark.usefixtures("at_scale")
def test_feed_too_large_to_broadcast_does_not_shuffle_ledger(spark, output):
    updates.import_ledger(
        make_df(spark, "pay_ledger", make_staff_ledger(range(1500))), output
    )
    feed_df = make_df(
        spark, "resent_rows", make_staff_sheet(range(0, 1500, 75), "a", delivery_id=1)
    )
    with shuffled(spark) as shuffle_metrics:
        merged_df = updates.merge_corrections(feed_df, output)
    assert 0 < shuffle_metrics["rows"] < 750
    assert_same_rows(
        merged_df.groupBy("action").count(), [("updated", 20), ("kept", 1480)]
    )


def test_corrections_and_matched_rows_are_shuffled_once(spark):
    target_df = merges.as_merge_target(
        make_df(spark, "pay_ledger", make_staff_ledger(range(100)))
    )
    feed_df = make_df(
        spark, "resent_rows", make_staff_sheet(range(300), "a", delivery_id=1)
    )
    corrections_df = checkpoint(
        convert_dates(find_records(feed_df, sheet_key=DELIVERED_SHEET_KEY))
    )
    with shuffled(spark) as shuffle_metrics:
        merged_df = checkpoint(merges.apply_corrections(target_df, corrections_df))
    assert 0 < shuffle_metrics["rows"] <= 100 + 300
    assert_same_rows(
        merged_df.groupBy("action").count(), [("updated", 100), ("inserted", 200)]
    )
