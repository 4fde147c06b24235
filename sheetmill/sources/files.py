"""Find files in a folder tree or in a Parquet table of ``filepath`` and ``file_bytes``.

Spark's built-in file sources silently skip empty files and names that start with a dot or an
underscore. This module lists folders on the executors instead, and tasks open files directly.
"""

import hashlib
from collections.abc import Iterable
from functools import partial

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.paths import (
    WORKBOOK_SUFFIX,
    base_name,
    folder_of,
    is_workbook_name,
    stem_of,
)
from sheetmill.operators.partitioning import null_safe_join, spread
from sheetmill.sources.tables import is_parquet_table, read_parquet_with_schema
from sheetmill.sources.task_rows import map_rows
from sheetmill.storage.filesystem import Location
from sheetmill.storage.scratch import checkpoint, checkpoint_with_metrics
from sheetmill.storage.task_files import (
    list_folder,
    open_file,
    register_pickle_by_value,
)

# Maximum folders a task lists per starting folder. The rest are deferred to the next pass.
FOLDERS_PER_PASS = 200

_ENTRY_SCHEMA = (
    "location string, is_folder boolean, modified_at timestamp, size_bytes bigint"
)


def find_files(spark: SparkSession, location: str, suffix: str = "") -> DataFrame:
    """Recursively list files ending in ``suffix``. If ``location`` is a file, list only that file.

    Returns ``filepath``, ``location`` (the same value), ``modified_at`` and ``size_bytes``.
    """
    root = Location(spark, location)
    if not root.exists():
        raise FileNotFoundError(location)
    entries = spark.range(1, numPartitions=1).select(
        F.lit(root.qualified()).alias("location"),
        F.lit(root.is_folder()).alias("is_folder"),
        F.timestamp_millis(F.lit(root.modified_millis())).alias("modified_at"),
        F.lit(None if root.is_folder() else root.size_bytes())
        .cast("long")
        .alias("size_bytes"),
    )
    files = entries.filter("NOT is_folder")
    folders = entries
    n_folders = int(root.is_folder())
    while n_folders:
        listing = map_rows(folders, partial(_walk, suffix=suffix), _ENTRY_SCHEMA)
        entries, metrics = checkpoint_with_metrics(
            listing, folders=F.count_if("is_folder")
        )
        files = files.union(entries.filter("NOT is_folder"))
        folders = spread(entries.filter("is_folder"), "location")
        n_folders = metrics["folders"]
    return files.selectExpr(
        "location AS filepath", "location", "modified_at", "size_bytes"
    )


def _walk(folders: Iterable[dict], suffix: str) -> Iterable[dict]:
    for row in folders:
        pending, n_listed = [row["location"]], 0
        while pending and n_listed < FOLDERS_PER_PASS:
            folder, n_listed = pending.pop(), n_listed + 1
            for entry in list_folder(folder):
                location = f"{folder.rstrip('/')}/{entry.base_name}"
                if entry.type == FileType.Directory:
                    pending.append(location)
                elif entry.is_file and location.endswith(suffix):
                    metadata = {"modified_at": entry.mtime, "size_bytes": entry.size}
                    yield {"location": location, "is_folder": False, **metadata}
        yield from ({"location": folder, "is_folder": True} for folder in pending)


def find_workbooks(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``*.xlsx`` files under a folder or in a Parquet table of files."""
    if is_parquet_table(location):
        return filter_workbooks(
            read_parquet_with_schema(spark, location, "workbook_files")
        )
    if not Location(spark, location).is_folder():
        raise NotADirectoryError(location)
    return find_files(spark, location, WORKBOOK_SUFFIX)


def filter_workbooks(files: DataFrame) -> DataFrame:
    return files.filter(is_workbook_name("filepath"))


def build_inventory(files: DataFrame) -> DataFrame:
    """Return metadata for each file, with ``first_copy`` as the first path with identical content.

    ``by_suffix`` is the filter that ingestion uses to select workbooks; ``by_pattern`` is a looser
    one that also matches backups such as ``a.xlsx.bak``. Contents are read once and compared by
    SHA-256 digest, so they are never shuffled.
    """
    if "file_bytes" in files.columns:
        size_expr = "bigint(octet_length(file_bytes)) AS size_bytes"
        digests = files.selectExpr(
            "filepath", size_expr, "sha2(file_bytes, 256) AS digest"
        )
    else:
        schema = "filepath string, size_bytes bigint, digest string"
        digests = map_rows(spread(files, "filepath"), _hash_files, schema)
    digests = checkpoint(digests)
    first_copies = digests.groupBy("digest").agg(F.min("filepath").alias("first_copy"))
    filename = base_name("filepath")
    return null_safe_join(digests, first_copies, ["digest"]).select(
        "filepath",
        folder_of("filepath").alias("folder"),
        filename.alias("base_name"),
        stem_of("filepath").alias("stem"),
        "size_bytes",
        is_workbook_name(filename).alias("by_suffix"),
        filename.like("_%xlsx%").alias("by_pattern"),
        "first_copy",
    )


def _hash_files(files: Iterable[dict]) -> Iterable[dict]:
    for row in files:
        digest = hashlib.file_digest(open_file(row["location"]), "sha256")
        yield row | {"digest": digest.hexdigest()}


register_pickle_by_value(__name__)
