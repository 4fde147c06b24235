"""Read JSON Lines rosters as rows of ``line_id``, ``source_file`` and ``line_text``."""

import io
import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import json_objects
from sheetmill.functions.paths import base_name
from sheetmill.operators.partitioning import with_column_evaluated_once, spread
from sheetmill.operators.ranking import number_rows_by_group
from sheetmill.sources.files import find_files
from sheetmill.sources.tables import is_parquet_table, read_parquet_with_schema
from sheetmill.sources.task_rows import map_rows
from sheetmill.storage.filesystem import Location
from sheetmill.storage.scratch import checkpoint
from sheetmill.storage.task_files import open_file, register_pickle_by_value

SPLIT_BYTES = 64 << 20

_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

# The schema of a roster line: each JSON key and the parser for its only accepted type.
LINE_FIELDS = {
    "first_name": json_objects.as_string,
    "last_name": json_objects.as_string,
    "dob": json_objects.as_date,
    "wage": json_objects.as_number,
    "emp_start": json_objects.as_date,
    "days_employed": json_objects.as_integer,
}


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from a text file, a directory (recursively) or a Parquet table of lines.

    For text files, ``source_file`` is the path relative to the directory. ``line_id`` is a hash of
    that path, the line's text and its occurrence number among duplicates, so it depends neither on
    how the file is split nor on the other lines.
    """
    if is_parquet_table(location):
        return read_parquet_with_schema(spark, location, "roster_lines")
    source = Location(spark, location)
    root = (
        source.qualified()
        if source.is_folder()
        else source.qualified().rpartition("/")[0]
    )
    # Skip the checksum files that Hadoop writes next to each file on a local disk.
    files = find_files(spark, location).filter(~base_name("filepath").like(".%.crc"))
    start = F.explode(
        F.sequence(F.lit(0).cast("long"), "size_bytes", F.lit(SPLIT_BYTES))
    )
    splits = files.select(
        "location",
        F.substr("filepath", F.lit(len(root) + 2)).alias("name"),
        start.alias("start"),
    )
    schema = "source_file string, line_text string"
    lines = map_rows(spread(splits, "location", "start"), _read_splits, schema)
    return number_rows_by_group(lines, lines.columns, [], "repeat_no").selectExpr(
        "xxhash64(source_file, line_text, repeat_no) AS line_id", *lines.columns
    )


def _read_splits(splits: Iterable[dict]) -> Iterable[dict]:
    """Yield the lines that start in each split. The first split reads a compressed file in full."""
    for split in splits:
        stream = open_file(split["location"])
        position = split["start"]
        end = position + SPLIT_BYTES
        if codec := _CODECS.get(split["name"].rpartition(".")[2]):
            stream = io.BufferedReader(pa.CompressedInputStream(stream, codec))
            end = 0 if position else math.inf
        elif position:
            position = stream.seek(position - 1) + len(stream.readline())
        while position < end and (line := stream.readline()):
            text = line.decode("utf-8" if position else "utf-8-sig", errors="replace")
            yield {"source_file": split["name"], "line_text": text.rstrip("\r\n")}
            position += len(line)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as JSON, adding ``is_object``, ``members`` and the ``LINE_FIELDS`` columns.

    A field that is missing or does not match its declared type is null.
    """
    parsed = with_column_evaluated_once(
        lines, "members", json_objects.parse_object_members("line_text")
    )
    raw_fields = {key: json_objects.member_value("members", key) for key in LINE_FIELDS}
    typed_fields = {key: parse(F.col(key)) for key, parse in LINE_FIELDS.items()}
    return parsed.withColumns(
        {"is_object": F.isnotnull("members"), **raw_fields}
    ).withColumns(typed_fields)


def split_malformed_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into JSON objects (without ``line_text``) and unchanged malformed lines."""
    malformed_text = F.expr("if(is_object, NULL, line_text)")
    lines = checkpoint(parsed.drop("members").withColumn("line_text", malformed_text))
    valid_lines = lines.filter("is_object").drop("is_object", "line_text")
    return valid_lines, lines.filter("NOT is_object").select(
        "line_id", "source_file", "line_text"
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return each top-level key with its value counts per JSON type and the inferred common type."""
    inferred_type_sql = """
        CASE n_lines - n_null
            WHEN 0 THEN 'string'
            WHEN n_integer THEN 'bigint'
            WHEN n_integer + n_fraction THEN 'double'
            WHEN n_boolean THEN 'boolean'
            WHEN n_array THEN 'array'
            WHEN n_object THEN 'object'
            ELSE 'string'
        END
    """
    type_counts = [
        F.expr(f"count_if(kind = '{kind}') AS n_{kind}")
        for kind in json_objects.JSON_VALUE_TYPES
    ]
    return (
        parse_lines(lines)
        .select(F.inline(json_objects.member_types("members")))
        .groupBy("json_key")
        .agg(F.count("*").alias("n_lines"), *type_counts)
        .withColumn("inferred_type", F.expr(inferred_type_sql))
    )


register_pickle_by_value(__name__)
