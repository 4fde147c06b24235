"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key, treating null keys as equal."""
    return keep_top_n(df, keys, order_by, 1)


def keep_top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Keep the first ``n`` rows per key.

    Spark applies the window limit both before and after the shuffle, so even a heavily skewed key
    shuffles at most ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}").drop("place")
