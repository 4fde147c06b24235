"""A table store for a job's output directory, with atomic multi-table commits.

Spark's overwrite mode deletes the old files before writing the new ones, so an interrupted job
leaves neither. Here every write goes to a new directory, and a small commit file, written last,
lists the *parts* (directories or individual files) that make up each table::

    <location>/_commits/0000000002.json
    <location>/_parts/ledger/0000000002-5f3a9c1e/
    <location>/payroll/
    <location>/_retired/payroll/0000000002/

A fully overwritten table is moved to ``<location>/<table>`` after the commit, where any tool can
read it. Its previous version is archived in ``_retired``, since a job never deletes another run's
output. Append and merge targets stay in ``_parts`` and must be read through the store.
A store supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import deepcopy
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmill.operators.key_sets import KeySet
from sheetmill.storage.filesystem import Location
from sheetmill.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
)

log = logging.getLogger(__name__)

# A table is partitioned once its size in bytes, or the row count of one write, exceeds these limits.
UNSLICED_BYTES = 64 << 20
UNSLICED_ROWS = 1_000_000
# Maximum rows per file in a partitioned table; bounds what a merge rewrites for one changed row.
FILE_ROWS = 500_000
# Compact a partition's recent directories once this many of them are below this size.
SMALL_FOLDERS, SMALL_FOLDER_BYTES = 8, 32 << 20

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN = "slice"
_UNPARTITIONED = "all"


class PartitionSpec(NamedTuple):
    """Partitioning and clustering of a large table, chosen so that updates touch few files.

    ``by`` is an integer expression of bounded cardinality that is derived from ``key``.
    Within a partition, files are range-clustered by ``cluster`` and then by the key.
    """

    by: Column
    key: Sequence[str]
    cluster: Sequence[str] = ()


class MergeResult(NamedTuple):
    """The rows for the affected keys, before and after a merge."""

    before: DataFrame
    after: DataFrame


class TableStore:
    """A snapshot of the tables at a location, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location).qualified()
        names = self._at("_commits").child_names()
        self.version = max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )
        self._state = {"stream_id": None, "batch_id": None, "tables": {}}
        if self.version:
            self._state |= json.loads(self._at(self.commit_file).read_text())

    @property
    def commit_file(self) -> str:
        return f"_commits/{self.version:010d}.json"

    @property
    def last_batch(self) -> tuple[str | None, int | None]:
        """The ID of the stream that writes to this store and the ID of its last committed batch."""
        return self._state["stream_id"], self._state["batch_id"]

    def retired(self, table: str) -> str:
        """Return the store-relative archive path for the table version this commit replaced."""
        return f"_retired/{table}/{self.version:010d}"

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def parts(self) -> set[str]:
        """Return the store-relative paths of all tables' parts, as originally written."""
        return {part for table in self._state["tables"] for part in self._parts(table)}

    def folders(self, table: str, partitions: Iterable[int] | None = None) -> list[str]:
        """Return the paths of a table's parts, optionally limited to the given partitions."""
        staging_dir = self._entry(table).get("whole")
        parts = (
            [table]
            if staging_dir and not self._at(staging_dir).exists()
            else self._parts(table, partitions)
        )
        return [f"{self.location}/{part}" for part in parts]

    def folder(self, table: str) -> str:
        """Return the single directory of an output that is always fully overwritten."""
        (path,) = self.folders(table)
        return path

    def read(self, table: str, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a Parquet table or selected partitions; the others are pruned before file listing."""
        return self._scan(table, self.folders(table, partitions))

    def read_partition(self, table: str, **partition_values: str | int) -> DataFrame:
        """Read one Hive-style partition, given its column values with the outermost column first."""
        base_path = self.folder(table)
        path = "/".join(
            [
                base_path,
                *[f"{name}={value}" for name, value in partition_values.items()],
            ]
        )
        paths = [path] if Location(self.spark, path).exists() else []
        return self._scan(table, paths, basePath=base_path)

    def begin(self, batch: tuple[str, int] | None = None) -> "Change":
        """Begin a transaction. As a context manager, it commits unless the block raises."""
        self._move_into_place()
        return Change(self, batch)

    def _move_into_place(self) -> None:
        """Move staged tables to their final paths. If interrupted, the next writer finishes this."""
        for table, entry in self._state["tables"].items():
            if "whole" in entry and self._at(entry["whole"]).exists():
                if self._at(table).exists():
                    self._at(table).move_to(self._at(self.retired(table)))
                self._at(entry["whole"]).move_to(self._at(table))

    def _scan(self, table: str, paths: Sequence[str], **options: str) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*paths).select(*schema.names)

    def _parts(self, table: str, partitions: Iterable[int] | None = None) -> list[str]:
        parts_by_partition = self._entry(table)["folders"]
        selected_partitions = (
            parts_by_partition
            if partitions is None
            else [_UNPARTITIONED, *map(str, partitions)]
        )
        return [
            part
            for partition in selected_partitions
            for part in parts_by_partition.get(partition, [])
        ]

    def _entry(self, table: str) -> dict:
        if not self.has(table):
            raise FileNotFoundError(
                f"no table '{table}' has been committed at {self.location}"
            )
        return self._state["tables"][table]

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.location}/{relative_path}")


class Change(TableStore):
    """A transaction whose writes become visible atomically on commit. It reads its own writes.

    An overwritten table moves on commit, so reread it from the store afterwards. ``made`` lists the
    directories the transaction created, and ``replaced`` the tables it fully overwrote.
    """

    def __init__(self, store: TableStore, batch: tuple[str, int] | None):
        self._store = store
        self.spark = store.spark
        self.location = store.location
        self.version = store.version + 1
        self.made: list[str] = []
        self.replaced: set[str] = set()
        self._state = deepcopy(store._state)
        if batch:
            self._state["stream_id"], self._state["batch_id"] = batch

    def __enter__(self) -> "Change":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.commit()

    def commit(self) -> None:
        """Publish the writes. Fails if another writer has committed since the store was opened."""
        self._at(self.commit_file).create_text(json.dumps(self._state))
        self._store.version, self._store._state = self.version, self._state
        self._move_into_place()

    def replace_folder(self, name: str) -> str:
        """Return an empty staging directory, for any file format, that replaces ``name`` on commit."""
        return self._claim(name, self._new_folder(name))

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df``."""
        path = self.replace_folder(table)
        df.write.parquet(path, mode="append", partitionBy=list(partition_by) or None)
        self._entry(table)["schema"] = df.schema.jsonValue()

    def replace_counted(self, table: str, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count."""
        df, observation = observe_metrics(df, n_rows=F.count("*"))
        self.replace(table, df)
        return observation.get["n_rows"]

    def set_aside(self, table: str, invalid_df: DataFrame, message: str) -> None:
        """Overwrite a quarantine table with invalid rows, and log a warning if there are any."""
        if n_rows := self.replace_counted(table, invalid_df):
            log.warning("%d %s; see %s/%s", n_rows, message, self.location, table)

    def split(
        self,
        df: DataFrame,
        condition: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite two tables in one pass: one with the rows matching a condition, one with the rest.

        ``columns_by_table`` maps the two table names, in that order, to their columns.
        """
        staging_dir = self._new_folder("-".join(columns_by_table))
        df.withColumn("passed", condition).write.parquet(
            f"{self.location}/{staging_dir}", partitionBy="passed"
        )
        for (table, columns), partition_dir in zip(
            columns_by_table.items(), ["passed=true", "passed=false"]
        ):
            self._claim(table, f"{staging_dir}/{partition_dir}")
            self._entry(table)["schema"] = df.select(*columns).schema.jsonValue()

    def load(self, table: str, df: DataFrame, spec: PartitionSpec) -> bool:
        """Fully reload a merge target table, and return whether it was large enough to partition.

        ``df`` is counted first, then written.
        """
        if is_partitioned := df.count() > UNSLICED_ROWS:
            self.load_arranged(table, cluster_by_range(df, spec), spec)
        else:
            self.load_arranged(table, df, None)
        return is_partitioned

    def load_arranged(
        self, table: str, df: DataFrame, spec: PartitionSpec | None
    ) -> DataFrame:
        """Fully reload a table without a shuffle, and return the written rows.

        Rows that tend to change together should already be in the same Spark partition.
        """
        self._by_slice(table)
        self._state["tables"].pop(table, None)
        return self._write(table, df, spec)

    def append(
        self, table: str, df: DataFrame, spec: PartitionSpec | None = None
    ) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._write(table, cluster_by_range(df, spec) if spec else df, spec)

    def extend(
        self, table: str, df: DataFrame, spec: PartitionSpec, select_fn: CombineFn
    ) -> DataFrame:
        """Append ``select_fn(matched, df)``, where ``matched`` is the existing rows with a key in ``df``."""
        df, partitions, n_rows = materialize_with_partitions(df, spec.by)
        existing_df = self.read(table, partitions) if self.has(table) else df.limit(0)
        matched_df = KeySet(df, spec.key).matching(existing_df)
        return self.append(
            table,
            select_fn(matched_df, df),
            None if self._is_small(table, n_rows) else spec,
        )

    def merge(
        self,
        table: str,
        df: DataFrame,
        spec: PartitionSpec,
        combine_fn: CombineFn,
        reread: bool = False,
    ) -> MergeResult:
        """Upsert ``df``, replacing the existing rows that match its keys with ``combine_fn(matched, df)``.

        Only the key columns of affected partitions are scanned, and only files with a matching key
        are rewritten. Their unmatched rows are copied without a shuffle, except for a few when the
        key set is too large to broadcast. A table still too small to partition is fully rewritten.

        ``df`` is checkpointed first, unless ``reread`` indicates that it is cheap to read again.
        """
        df, partitions, n_rows = materialize_with_partitions(df, spec.by, reread)
        is_small = self._is_small(table, n_rows)
        before_df = unshuffled_df = shuffled_df = df.limit(0)
        if self.has(table):
            keys = KeySet(df, spec.key)
            existing_df = self._take_out_files(table, partitions, keys)
            before_df, (unshuffled_df, shuffled_df) = keys.matching(
                existing_df
            ), keys.others(existing_df)
        after_df = checkpoint(combine_fn(before_df, df))
        shuffled_df = shuffled_df.unionByName(after_df)
        if is_small:
            self._write(table, unshuffled_df.unionByName(shuffled_df), None)
        else:
            self._write(
                table,
                unshuffled_df.unionByName(cluster_by_range(shuffled_df, spec)),
                spec,
            )
        return MergeResult(before_df, after_df)

    def _take_out_files(
        self, table: str, partitions: Sequence[int], keys: KeySet
    ) -> DataFrame:
        """Remove unpartitioned files and files with matching keys from the manifest; return their rows."""
        parts_by_partition = self._by_slice(table)
        removed_parts = parts_by_partition.pop(_UNPARTITIONED, [])
        if self._parts(table, partitions):
            file_col = F.substring_index("_metadata.file_path", "/", -5).alias("file")
            existing_df = self.read(table, partitions).select(*keys.key, file_col)
            matched_df = keys.matching(existing_df).select("file")
            matched_files = {row.file for row in matched_df.distinct().collect()}
            matched_dirs = {file.rpartition("/")[0] for file in matched_files}
            for partition in parts_by_partition.keys() & set(map(str, partitions)):
                expanded_parts = (
                    self._files_in(part) if part in matched_dirs else [part]
                    for part in parts_by_partition[partition]
                )
                parts_by_partition[partition] = [
                    part
                    for parts in expanded_parts
                    for part in parts
                    if part not in matched_files
                ]
            removed_parts += sorted(matched_files)
        return self._read_parts(table, removed_parts)

    def _fold_small_folders(self, table: str, partition: str) -> None:
        """Compact small directories so that a partition's part list does not grow with every commit."""
        parts = self._by_slice(table)[partition]
        recent_dirs = [part for part in parts if not part.endswith(".parquet")][
            -2 * SMALL_FOLDERS :
        ]
        if len(recent_dirs) < SMALL_FOLDERS:
            return
        small_dirs = [
            part
            for part in recent_dirs
            if self._at(part).size_bytes() < SMALL_FOLDER_BYTES
        ]
        if len(small_dirs) >= SMALL_FOLDERS:
            compacted_dir = f"{self._new_folder(table)}/{_PARTITION_COLUMN}={partition}"
            writer = self._read_parts(table, small_dirs).coalesce(1).write
            writer.option("maxRecordsPerFile", FILE_ROWS).parquet(
                f"{self.location}/{compacted_dir}"
            )
            parts[:] = [
                *(part for part in parts if part not in small_dirs),
                compacted_dir,
            ]

    def _write(
        self, table: str, df: DataFrame, spec: PartitionSpec | None
    ) -> DataFrame:
        self._state["tables"].setdefault(
            table, {"schema": df.schema.jsonValue(), "folders": {}}
        )
        output_dir = self._new_folder(table)
        path = f"{self.location}/{output_dir}"
        if spec is None:
            df.write.parquet(path)
            written_parts = {_UNPARTITIONED: output_dir}
        else:
            partitioned_df = df.withColumn(_PARTITION_COLUMN, spec.by)
            writer = partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, *spec.cluster, *spec.key
            ).write
            writer.option("maxRecordsPerFile", FILE_ROWS).parquet(
                path, partitionBy=_PARTITION_COLUMN
            )
            partition_dirs = [
                name
                for name in self._at(output_dir).child_names()
                if name.startswith(_PARTITION_COLUMN)
            ]
            written_parts = {
                name.partition("=")[2]: f"{output_dir}/{name}"
                for name in partition_dirs
            }
        for partition, part in written_parts.items():
            parts = self._by_slice(table).setdefault(partition, [])
            self._fold_small_folders(table, partition)
            parts.append(part)
        return self._read_parts(table, written_parts.values())

    def _is_small(self, table: str, n_new_rows: int) -> bool:
        """Return whether the table is so small that partitioning would only create tiny files."""
        parts_by_partition = self._by_slice(table)
        if n_new_rows > UNSLICED_ROWS or parts_by_partition.keys() - {_UNPARTITIONED}:
            return False
        sizes = (
            self._at(part).size_bytes()
            for part in parts_by_partition.get(_UNPARTITIONED, [])
        )
        return sum(sizes) <= UNSLICED_BYTES

    def _by_slice(self, table: str) -> dict[str, list[str]]:
        """Return an updatable table's parts by partition. Raises for an overwrite-only table."""
        entry = self._state["tables"].get(table, {"folders": {}})
        if "whole" in entry:
            raise ValueError(
                f"'{table}' at {self.location} can only be replaced as a whole"
            )
        return entry["folders"]

    def _claim(self, table: str, staging_dir: str) -> str:
        if not self.has(table) and self._at(table).exists():
            raise FileExistsError(
                f"{self.location}/{table} is not a table of this store"
            )
        self._at(staging_dir).create_folder()
        self.replaced.add(table)
        self._state["tables"][table] = {
            "folders": {_UNPARTITIONED: [staging_dir]},
            "whole": staging_dir,
        }
        return f"{self.location}/{staging_dir}"

    def _new_folder(self, table: str) -> str:
        self.made.append(f"_parts/{table}/{self.version:010d}-{uuid.uuid4().hex[:8]}")
        return self.made[-1]

    def _files_in(self, directory: str) -> list[str]:
        names = sorted(self._at(directory).child_names())
        return [f"{directory}/{name}" for name in names if name.endswith(".parquet")]

    def _read_parts(self, table: str, parts: Iterable[str]) -> DataFrame:
        return self._scan(table, [f"{self.location}/{part}" for part in parts])


def materialize_with_partitions(
    df: DataFrame, partition_expr: Column, reread: bool = False
) -> tuple[DataFrame, list[int], int]:
    """Checkpoint ``df`` and return it with its distinct partition values and row count.

    ``partition_expr`` must have bounded cardinality. With ``reread``, ``df`` is assumed to be
    materialized already and is not checkpointed.
    """
    if reread:
        return df, *df.agg(F.collect_set(partition_expr), F.count("*")).first()
    df, metrics = checkpoint_with_metrics(
        df, slices=F.collect_set(partition_expr), n_rows=F.count("*")
    )
    return df, list(metrics["slices"]), metrics["n_rows"]


def cluster_by_range(df: DataFrame, spec: PartitionSpec) -> DataFrame:
    """Range-partition ``df`` to match the file layout of a partitioned table."""
    return df.repartitionByRange(spec.by, *spec.cluster, *spec.key)
