"""Distributed row numbers, ranks and medians that avoid sorting a large group in a single task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.partitioning import (
    null_safe_join,
    with_running_aggregates,
    choose_partition_count,
)
from sheetmill.storage.scratch import checkpoint
from sheetmill.storage.task_files import register_pickle_by_value

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1

_BOUNDARY_SCHEMA = (
    "range_no int, first_key string, last_key string, last_start bigint, size bigint"
)


def number_rows(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Sort ascending with nulls last and add 1-based row numbers. The result stays sorted.

    The sorted partitions are checkpointed so their bounds and order are stable across retries.
    Each partition's starting offset is then computed from the per-partition row counts.
    """
    sorted_df = _range_partition_and_sort(df, order_cols)
    partition_sizes = dict(
        sorted_df.select(F.spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    )
    counts = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    partition_starts = ", ".join(f"{start}L" for start in accumulate(counts, initial=1))
    row_offset = f"(monotonically_increasing_id() & {_PARTITION_OFFSET_MASK})"
    return sorted_df.withColumn(
        output_col,
        F.expr(f"array({partition_starts})[spark_partition_id()] + {row_offset}"),
    )


def rank_rows(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Rank rows in the same order as :func:`number_rows`, giving ties their lowest row number."""
    numbered = _number_runs(
        _range_partition_and_sort(df, order_cols), order_cols, F.lit(1)
    )
    return numbered.selectExpr(*df.columns, f"run_start AS {output_col}")


def number_rows_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group, ascending with nulls last. The result stays sorted.

    Requires one shuffle regardless of group size. A row with a positive ``weight`` reserves that
    many consecutive numbers and is assigned the first.
    """
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_cols])
    numbered = _number_runs(
        sorted_df, group_cols, F.lit(1) if weight is None else weight
    )
    return numbered.selectExpr(*df.columns, f"run_row - run_start + 1 AS {output_col}")


def _range_partition_and_sort(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    # Break ties by source partition so that duplicate keys stay as evenly distributed as the input.
    tagged = df.withColumn("source_partition", F.spark_partition_id())
    sort_keys = [*map(F.asc_nulls_last, order_cols), "source_partition"]
    sorted_df = tagged.repartitionByRange(
        choose_partition_count(df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return checkpoint(sorted_df.drop("source_partition"))


def _number_runs(
    sorted_df: DataFrame, key_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add the global row number, ``run_row``, and the first row number of its key, ``run_start``.

    A first pass collects a small boundary summary for each partition. These summaries determine
    each partition's starting row number and which run of equal keys it continues.
    """
    keyed_df = sorted_df.withColumns(
        {
            "range_no": F.spark_partition_id(),
            "run_key": F.to_json(
                F.struct(*(F.col(name).cast("string") for name in key_cols))
            ),
            "run_weight": weight.cast("bigint"),
        }
    )
    bounds = keyed_df.select("range_no", "run_key", "run_weight").mapInArrow(
        _summarise_partition_bounds, _BOUNDARY_SCHEMA
    )
    initial_states = {}
    run_row = 1
    run_key = None
    run_start = 1
    for partition_id, first_key, last_key, last_start, size in sorted(bounds.collect()):
        initial_states[partition_id] = (run_row, run_key, run_start)
        if last_start or first_key != run_key:
            run_start = run_row + last_start
        run_row, run_key = run_row + size, last_key

    def number_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for first_batch in batches:
            yield from _number_batches(
                chain([first_batch], batches),
                *initial_states[first_batch["range_no"][0].as_py()],
            )

    placeholder_cols = dict.fromkeys(
        ["run_row", "run_start"], F.lit(None).cast("bigint")
    )
    return keyed_df.mapInArrow(
        number_partition, keyed_df.withColumns(placeholder_cols).schema
    )


def _number_batches(
    batches: Iterable[pa.RecordBatch], run_row: int, run_key: str | None, run_start: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["run_key"]
        weights = batch["run_weight"].to_numpy()
        row_numbers = run_row + np.cumsum(weights) - weights
        is_new_run = np.append(
            keys[0].as_py() != run_key, pc.not_equal(keys[1:], keys[:-1])
        )
        run_starts = np.maximum.accumulate(np.where(is_new_run, row_numbers, run_start))
        run_row = row_numbers[-1] + weights[-1]
        run_key = keys[-1].as_py()
        run_start = run_starts[-1]
        numbered = batch.append_column("run_row", pa.array(row_numbers))
        yield numbered.append_column("run_start", pa.array(run_starts))


def _summarise_partition_bounds(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_row = last_row = None
    for batch in _number_batches(batches, 0, None, 0):
        first_row = first_row or batch[:1]
        last_row = batch[-1:]
    if last_row:
        size = pc.add(last_row["run_row"], last_row["run_weight"])
        bounds = [
            last_row["range_no"],
            first_row["run_key"],
            last_row["run_key"],
            last_row["run_start"],
            size,
        ]
        yield pa.record_batch(
            bounds, ["range_no", "first_key", "last_key", "last_start", "size"]
        )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two for even counts.

    Spark's built-in median collects a group's values in a single task. This instead counts and
    sorts the distinct values across the cluster, then locates the median with a cumulative count.
    """
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count(value_col).alias("n"))
        .filter("n > 0")
    )
    partitioned = checkpoint(
        value_counts.repartitionByRange(*group_cols, value_col).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    group_sizes = partitioned.groupBy(*group_cols).agg(F.sum("n").alias("size"))
    cumulative = with_running_aggregates(
        partitioned,
        group_cols,
        value_col,
        {"up_to": (F.sum, "n")},
        band=partitioned["range_no"],
    )
    return (
        null_safe_join(cumulative, group_sizes, group_cols)
        .filter("size BETWEEN 2 * (up_to - n) AND 2 * up_to")
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(output_col))
    )


register_pickle_by_value(__name__)
