"""Read the named Parquet tables in a data directory with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sheetmill.schemas import TABLE_SCHEMAS
from sheetmill.storage.filesystem import Location

BATCH_BYTES_PER_CORE = 512 << 20

_PARQUET_SUFFIX = ".parquet"


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}{_PARQUET_SUFFIX}"


def is_parquet_table(location: str) -> bool:
    """Return whether a location refers to a Parquet table rather than raw files."""
    return str(location).rstrip("/").endswith(_PARQUET_SUFFIX)


def read_parquet_with_schema(
    spark: SparkSession, location: str, table_name: str
) -> DataFrame:
    """Read the Parquet files at a location using the schema of the named table."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(str(location))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream that processes each of its Parquet files once."""
    path = table_path(data_dir, table_name)
    if not Location(spark, path).is_folder():
        # A file stream source needs a directory or a glob, so express a single file as a glob.
        path = path.removesuffix("t") + "[t]"
    return create_stream_reader(spark, TABLE_SCHEMAS[table_name]).parquet(path)


def create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in size-limited micro-batches.

    Unlike Spark's default, it also picks up files that are weeks older than the newest one seen.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
