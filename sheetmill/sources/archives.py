"""Read zip archives of workbooks from disk or from rows of ``archive_path`` and ``file_bytes``.

Extraction returns ``filepath`` (``<archive path>/<member name>``) and ``file_bytes``. An unreadable
archive or member produces an error row with ``problem`` and ``message`` instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sheetmill.functions.paths import is_workbook_name
from sheetmill.operators.partitioning import spread
from sheetmill.sources import unzip
from sheetmill.sources.files import find_files
from sheetmill.sources.tables import is_parquet_table, read_parquet_with_schema
from sheetmill.sources.task_rows import map_rows

# Archives up to this size are read by one task. Larger ones are split across tasks by member.
WHOLE_ARCHIVE_BYTES = 64 << 20

_WORKBOOK_SCHEMA = """
    archive_path string, member_name string, filepath string, file_bytes binary,
    problem string, message string
"""
_WORKBOOK_LISTING_SCHEMA = _WORKBOOK_SCHEMA.replace(
    "file_bytes binary", "size_bytes bigint"
)
_ENTRY_SCHEMA = "archive_path string, member_no int, member_name string, size_bytes bigint, superseded boolean"


def list_members(archives: DataFrame) -> DataFrame:
    """List all archive entries. An entry is ``superseded`` if a later one has the same name."""
    entries = map_rows(
        archives.select("archive_path", "file_bytes"), unzip.list_entries, _ENTRY_SCHEMA
    )
    return entries.select(
        "archive_path",
        "member_no",
        "member_name",
        "size_bytes",
        is_workbook_name("member_name").alias("is_workbook"),
        "superseded",
    )


def find_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return the archives at ``location``: a zip, a folder tree of zips or a Parquet table."""
    if is_parquet_table(location):
        return read_parquet_with_schema(spark, location, "zip_archives")
    return find_files(spark, location, ".zip").withColumnRenamed(
        "filepath", "archive_path"
    )


def list_workbooks(archives: DataFrame) -> DataFrame:
    """Return each workbook's ``archive_path`` and ``filepath``, or the archive's ``problem``."""
    return _extract_from_archives(archives, names_only=True).select(
        "archive_path", "filepath", "problem"
    )


def unpack_archives(archives: DataFrame, tidy_names: bool = False) -> DataFrame:
    """Extract ``*.xlsx`` members at any depth, keeping the last of any duplicate names.

    With ``tidy_names``, names are duplicates if they would extract to the same file.
    """
    if "file_bytes" in archives.columns:
        return _extract_from_archives(archives, tidy_names=tidy_names)
    is_small = archives["size_bytes"] <= WHOLE_ARCHIVE_BYTES
    members = _extract_from_archives(
        archives.filter(~is_small), names_only=True, tidy_names=tidy_names
    )
    partitioned = spread(members, "archive_path", "member_name").sortWithinPartitions(
        "archive_path"
    )
    fetched = map_rows(partitioned, unzip.fetch_workbooks, _WORKBOOK_SCHEMA)
    return _extract_from_archives(
        archives.filter(is_small), tidy_names=tidy_names
    ).union(fetched)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return the workbooks in a zip, a folder tree of zips or a Parquet table of archives.

    Workbooks from on-disk archives have ``size_bytes`` instead of ``file_bytes``. They are
    extracted lazily by the task that reads them, so their contents are never shuffled.
    """
    archives = find_archives(spark, location)
    if "file_bytes" in archives.columns:
        return unpack_archives(archives)
    return _extract_from_archives(archives, names_only=True)


def _extract_from_archives(archives: DataFrame, **options: bool) -> DataFrame:
    if "file_bytes" in archives.columns:
        archives = archives.select("archive_path", "file_bytes")
    else:
        archives = spread(archives.select("archive_path"), "archive_path")
    schema = _WORKBOOK_LISTING_SCHEMA if options.get("names_only") else _WORKBOOK_SCHEMA
    return map_rows(archives, partial(unzip.extract_workbooks, **options), schema)
