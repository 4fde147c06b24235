"""Tests that data which grows with the feed is not broadcast, even if its files are small."""

from sheetmill.operators import merges
from sheetmill.operators.partitioning import broadcast_if_small
from sheetmill.sources.tables import read_table
from tests.support.staff import make_staff_ledger
from tests.support.tables import write_tables


def test_join_side_above_size_threshold_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr("sheetmill.operators.partitioning.BROADCAST_BYTES", 100)
    spark.range(5000).join(
        broadcast_if_small(spark.range(1000)), "id", "left_semi"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_merges_do_not_broadcast_affected_person_days(spark, tmp_path, capsys):
    folder = write_tables(tmp_path, pay_ledger=make_staff_ledger(range(10)))
    target_df = merges.as_merge_target(read_table(spark, folder, "pay_ledger"))
    for merge_fn in (merges.apply_corrections, merges.new_person_days):
        merge_fn(target_df, target_df.drop("action")).explain()
    assert "Broadcast" not in capsys.readouterr().out
