"""Tests for table store commits, partitioning and the shared scratch directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.jobs import updates
from sheetmill.layouts import LAYOUTS
from sheetmill.storage.filesystem import Location
from sheetmill.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    get_scratch_dir,
)
from sheetmill.storage.store import SMALL_FOLDERS, PartitionSpec, TableStore
from sheetmill.streaming.runner import RETAINED_COMMITS, StaleFileCleaner
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.stops import stopped_before_commit
from tests.support.tables import make_df, make_sheet_rows


def ids(rows) -> list[int]:
    return sorted(row_id for (row_id,) in to_tuples(rows))


def test_transaction_is_visible_only_after_commit(spark, output):
    with TableStore(spark, output).begin() as txn:
        txn.append("t", spark.range(2))
        txn.append("t", spark.range(5, 6))
        assert ids(txn.read("t")) == [0, 1, 5]
        assert not TableStore(spark, output).has("t")
    assert ids(TableStore(spark, output).read("t")) == [0, 1, 5]


def test_second_concurrent_commit_fails(spark, output):
    first_txn = TableStore(spark, output).begin()
    second_txn = TableStore(spark, output).begin()
    first_txn.replace("t", spark.range(1))
    second_txn.replace("t", spark.range(9))
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert ids(TableStore(spark, output).read("t")) == [0]


def partition_by_tens() -> PartitionSpec:
    return PartitionSpec(F.expr("id div 10"), ["id"])


def test_replace_keeps_stable_path_and_retains_previous_version(spark, output):
    def replace_table(df: DataFrame) -> None:
        with TableStore(spark, output).begin() as txn:
            txn.replace("t", df)

    replace_table(spark.range(3))
    with stopped_before_commit():
        replace_table(spark.range(7))
    assert ids(spark.read.parquet(f"{output}/t")) == [0, 1, 2]
    replace_table(spark.range(8, 9))
    assert ids(spark.read.parquet(f"{output}/t")) == [8]
    assert ids(spark.read.parquet(output, recursiveFileLookup=True)) == [8]
    assert ids(pq.read_table(f"{output}/_retired/t")) == [0, 1, 2]


def test_next_writer_completes_interrupted_move(spark, output):
    with patch.object(Location, "move_to", side_effect=InterruptedError):
        with pytest.raises(InterruptedError), TableStore(spark, output).begin() as txn:
            txn.replace("t", spark.range(2))
    assert ids(TableStore(spark, output).read("t")) == [0, 1]
    TableStore(spark, output).begin()
    assert ids(spark.read.parquet(f"{output}/t")) == [0, 1]


def test_replace_refuses_to_overwrite_unmanaged_directory(spark, output):
    Path(output, "t").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        TableStore(spark, output).begin().replace("t", spark.range(1))


def test_table_is_partitioned_after_exceeding_size_threshold(
    spark, output, monkeypatch
):
    monkeypatch.setattr("sheetmill.storage.store.UNSLICED_BYTES", 0)
    with TableStore(spark, output).begin() as txn:
        txn.merge("t", spark.range(0, 30, 10), partition_by_tens(), DataFrame.union)
        assert len(txn.folders("t")) == 1
        merge_result = txn.merge(
            "t", spark.range(0, 2), partition_by_tens(), DataFrame.union
        )
        assert len(txn.folders("t")) == 3
        assert (ids(merge_result.before), ids(merge_result.after)) == ([0], [0, 0, 1])
        assert ids(txn.read("t")) == [0, 0, 1, 10, 20]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("n_offices", [10, 100])
def test_merge_rewrites_bounded_rows_regardless_of_office_count(
    spark, output, n_offices
):
    common_fields = {
        "last_name": "Lee",
        "dob": date(1982, 2, 18),
        "work_date": date(2023, 7, 16),
    }
    ledger_rows = [
        {
            "filepath": f"{office}/x.xlsx",
            "first_name": f"P{person}O{office}",
            **common_fields,
        }
        for office in range(n_offices)
        for person in range(20)
    ]
    updates.import_ledger(make_df(spark, "pay_ledger", ledger_rows), output)
    existing_files = set(Path(output).rglob("*.parquet"))
    data_rows = [
        [f"{n}", f"P{n}O7 Lee", "30000", "45123", "", "9", "1", "CASUAL"]
        for n in range(20)
    ]
    corrections = make_sheet_rows(
        [LAYOUTS[1].headers, *data_rows], "7/x.xlsx", delivery_id=1
    )

    merged_df = updates.merge_corrections(
        make_df(spark, "resent_rows", corrections), output
    )
    expected = [("updated", 20), ("kept", len(ledger_rows) - 20)]
    assert_same_rows(merged_df.groupBy("action").count(), expected)
    new_files = set(Path(output).rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 100


def test_long_run_bounds_part_and_file_counts_and_preserves_existing_files(
    spark, output
):
    store = TableStore(spark, output)
    cleaner = StaleFileCleaner()
    with store.begin() as txn:
        txn.append("t", spark.range(1).coalesce(1))
    existing_paths = set(Path(output).rglob("*"))
    for batch_id in range(1, 51):
        with store.begin() as txn:
            txn.append("t", spark.range(batch_id, batch_id + 1).coalesce(1))
        cleaner.after(txn)
        assert len(store.parts()) <= SMALL_FOLDERS
        assert (
            len(list(Path(output).rglob("*.parquet")))
            <= 2 * SMALL_FOLDERS + RETAINED_COMMITS
        )
    assert ids(store.read("t")) == list(range(51)) and all(
        path.exists() for path in existing_paths
    )


def test_cleaner_deletes_only_retired_versions_from_current_run(spark, output):
    store = TableStore(spark, output)
    cleaner = StaleFileCleaner()
    for version in range(3 * RETAINED_COMMITS):
        with store.begin() as txn:
            Location(spark, f"{txn.replace_folder('t')}/{version}.txt").create_text("")
        if version:
            cleaner.after(txn)
    retired_versions = sorted(
        int(file.stem) for file in Path(output, "_retired").rglob("*.txt")
    )
    assert retired_versions == [0, *range(version - RETAINED_COMMITS, version)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(cluster_session)
