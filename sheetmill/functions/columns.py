"""General-purpose helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs; null if none matches."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result


def switch(key: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in ``mapping``; null if it is missing."""
    key = as_column(key)
    return first_match(
        (key == candidate, value) for candidate, value in mapping.items()
    )


def row_hash(seed: int, *cols: ColumnOrName) -> Column:
    """Compute a deterministic 64-bit hash of the columns. Different seeds give independent hashes.

    Spark's hash skips nulls, which would make ``(null, 'x')`` collide with ``('x', null)``, so a
    null flag for each column is hashed too.
    """
    return F.xxhash64(F.lit(seed), *cols, *map(F.isnull, cols))


def group_digest(*cols: ColumnOrName) -> Column:
    """Aggregate a group's rows into an order-independent checksum. Duplicate rows affect the result.

    Summing two independent hashes of every row allows partial aggregation within each task. With
    128 bits, an accidental collision is far less likely than a hardware fault.
    """
    hash_sums = [F.sum(row_hash(seed, *cols).cast("decimal(20, 0)")) for seed in (1, 2)]
    return F.concat_ws(":", *hash_sums)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the names whose condition is true, separated by commas."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def count_distinct(*cols: ColumnOrName) -> Column:
    """Count distinct value combinations, including those that contain nulls."""
    return F.count_distinct(F.struct(*cols))
