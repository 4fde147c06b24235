"""Skew-resistant joins and running aggregates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName, as_column
from sheetmill.storage.scratch import checkpoint_with_metrics

# Long sheets are split into buckets of this many row numbers, which are distributed across tasks.
BAND_ROWS = 16_384
MAX_SALTS = 65_536
# Approximate number of matches per row within a single task of a many-to-many join.
LANE_ROWS = 256
BROADCAST_BYTES = 32 << 20
# Input size that justifies an additional partition before an expensive step.
REPARTITION_MIN_BYTES = 512 << 10

# Maps each output column name to an aggregate function (F.sum, F.min or F.max) and its input.
AggSpecs = Mapping[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]]


def position_bucket(position_col: str = "row_num") -> Column:
    """Return the bucket number of a position. Bucket numbers are non-decreasing in the position."""
    return F.expr(f"{position_col} div {BAND_ROWS}")


def choose_partition_count(df: DataFrame) -> int:
    """Return one partition per core, or more for large inputs, up to the shuffle partition count."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if shuffle_partitions <= num_cores:
        return num_cores
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return max(
        num_cores, min(shuffle_partitions, estimated_bytes // REPARTITION_MIN_BYTES)
    )


def spread(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size."""
    return df.repartition(choose_partition_count(df), *keys)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it."""
    return df.withColumn(name, F.explode(F.array(value)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns.

    Also use this to join an aggregate back to its source rows. A null-safe join reshuffles both
    sides, which adaptive query execution requires to split a skewed key across tasks.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def measure_join_side(df: DataFrame) -> tuple[DataFrame, int, bool]:
    """Checkpoint a join input and return it with its row count and whether it can be broadcast."""
    size_bytes = F.expr("sum(octet_length(to_json(struct(*))))")
    df, metrics = checkpoint_with_metrics(df, size=size_bytes, n_rows=F.count("*"))
    return df, metrics["n_rows"], (metrics["size"] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a join input and broadcast it only if its measured size is small enough.

    Without a hint, Spark would either shuffle the other side before learning the size of this one,
    or broadcast a large input whose size it underestimates from highly compressed source files.
    """
    df, _, is_small = measure_join_side(df)
    return df.hint("broadcast" if is_small else "merge")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with salting to distribute the output of hot keys across tasks.

    Adaptive query execution detects skew from the input, which may be tiny while the output is
    huge. So a hot key's right rows are salted, and its left rows are replicated for each salt.
    """
    hot_keys = (
        right.groupBy(*keys)
        .agg(F.expr(f"int(ceil(count(*) / {LANE_ROWS})) AS lanes"))
        .filter("lanes > 1")
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    num_partitions = choose_partition_count(right)

    def partition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = null_safe_join(df, hot_keys, keys, "left").withColumn("lane", salt)
        return salted.drop("lanes").repartition(num_partitions, *keys, "lane")

    replicated_left = partition_by_salt(
        left, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_right = partition_by_salt(right, F.pmod(F.hash(*right.columns), num_salts))
    return replicated_left.join(salted_right, [*keys, "lane"]).drop("lane")


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    aggs: AggSpecs,
    position_col: str = "row_num",
) -> DataFrame:
    """Add group-level aggregates to every row without sorting a group or moving it to one task.

    The join is salted by the bucket of ``position_col``. A group's totals are replicated only for
    the salts it contains: once for a typical sheet, many times for a huge one. Keys must not be null.
    """
    salted = df.withColumn(
        "salt", F.pmod(position_bucket(position_col), F.lit(MAX_SALTS))
    )
    group_window = Window.partitionBy(*group_cols)
    totals = (
        salted.groupBy(*group_cols, "salt")
        .agg(*[agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()])
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggs.items()
            }
        )
    )
    return salted.join(totals.hint("shuffle_hash"), [*group_cols, "salt"]).select(
        *df.columns, *aggs
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    aggs: AggSpecs,
    band: Column | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates within each group without moving a whole group to one task.

    ``band`` assigns rows to buckets and must be non-decreasing in ``order_col``. By default,
    ``order_col`` is an integer that is split into equal-width buckets. Each bucket is aggregated
    independently, seeded with a carry row holding the aggregate of the group's preceding buckets.
    """
    values = {name: as_column(value) for name, (_, value) in aggs.items()}
    bucketed = df.withColumns(
        {**values, "band": position_bucket(order_col) if band is None else band}
    )

    carry_window = (
        Window.partitionBy(*group_cols)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        bucketed.groupBy(*group_cols, "band")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()])
        .withColumns(
            {
                name: agg_fn(name).over(carry_window)
                for name, (agg_fn, _) in aggs.items()
            }
        )
        .dropna(how="all", subset=list(aggs))
        .withColumn("is_carry", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*group_cols, "band")
        .orderBy(F.asc_nulls_last("is_carry"), order_col)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        bucketed.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in aggs.items()
            }
        )
        .filter("is_carry IS NULL")
        .drop("band", "is_carry")
    )
