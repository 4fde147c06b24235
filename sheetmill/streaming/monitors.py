"""Streaming aggregations that stay exact despite duplicate and late rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetmill.functions.periods import period_slice
from sheetmill.jobs.updates import slice_by_delivery
from sheetmill.operators.merges import new_rows
from sheetmill.operators.totals import (
    merge_attendance,
    build_attendance,
    total_attendance,
)
from sheetmill.schemas import DELIVERED_SHEET_KEY, PERIOD_KEY, PERSON_KEY, SHEET_KEY
from sheetmill.storage.scratch import checkpoint
from sheetmill.storage.store import Change, PartitionSpec
from sheetmill.streaming.runner import start_update_stream

SEEN_ROWS_TABLE = "seen_rows"
DELIVERIES_TABLE = "deliveries"
DAILY_INTAKE_TABLE = "daily_intake"
ATTENDANCE_TABLE = "attendance"
FORTNIGHT_TOTALS_TABLE = "fortnight_totals"

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 24 * 60 * 60


def monitor_intake(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain delivery counts, row counts and delay metrics per UTC send date.

    A row is late if it arrives more than a day after it was sent. To deduplicate rows, the store
    tracks those already seen in one bitmask per 64-row bucket (``band``) of a delivered sheet.
    """
    rows = feed.selectExpr(
        *DELIVERED_SHEET_KEY,
        "shiftright(row_num, 6) AS band",
        "shiftleft(1L, int(row_num & 63)) AS bits",
        f"date_from_unix_date(int(floor(unix_seconds(sent_at) / {_SECONDS_PER_DAY}))) AS sent_day",
        "unix_micros(received_at) - unix_micros(sent_at) AS delay",
    )
    bucket_key = [*DELIVERED_SHEET_KEY, "band"]
    max_delay_sql = (
        f"bigint(floor(cast(max(delay) AS decimal(20, 0)) / {_MICROS_PER_SECOND}))"
    )

    def aggregate_bitmasks(df: DataFrame) -> DataFrame:
        return df.groupBy(*bucket_key).agg(F.bit_or("bits").alias("bits"))

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        seen_df, _ = change.merge(
            SEEN_ROWS_TABLE,
            aggregate_bitmasks(batch_df),
            slice_by_delivery(*SHEET_KEY, "band"),
            lambda existing_df, new_df: aggregate_bitmasks(
                existing_df.unionByName(new_df)
            ),
        )
        delivery_stats_df = checkpoint(
            batch_df.dropDuplicates([*bucket_key, "bits"])
            .join(seen_df.withColumnRenamed("bits", "seen"), bucket_key, "left")
            .filter("nvl(seen, 0) & bits = 0")
            .groupBy("sent_day", "delivery_id")
            .agg(
                F.count("*").alias("n_rows"),
                F.expr(
                    f"count_if(delay > {_SECONDS_PER_DAY * _MICROS_PER_SECOND}) AS late_rows"
                ),
                F.expr(f"{max_delay_sql} AS max_delay_seconds"),
            )
        )
        delivery_keys_df = delivery_stats_df.select("sent_day", "delivery_id")
        new_deliveries_df = change.extend(
            DELIVERIES_TABLE, delivery_keys_df, slice_by_delivery("sent_day"), new_rows
        )
        deltas_df = delivery_stats_df.unionByName(
            new_deliveries_df.withColumn("n_deliveries", F.lit(1)), True
        )
        agg_exprs = _sum_columns(["n_deliveries", "n_rows", "late_rows"])
        agg_exprs.append(F.max("max_delay_seconds").alias("max_delay_seconds"))
        _upsert_totals(
            change,
            DAILY_INTAKE_TABLE,
            deltas_df.drop("delivery_id"),
            ["sent_day"],
            agg_exprs,
        )

    return start_update_stream(rows, output, process_batch, interval)


def monitor_fortnights(
    rows: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of rows, distinct person-days and people per fortnight.

    The state is one row per person and fortnight with a bitmask of days, not one per input row.
    Totals are updated incrementally from the before/after delta of the people in each batch.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        merge_result = change.merge(
            ATTENDANCE_TABLE,
            build_attendance(batch_df),
            PartitionSpec(
                period_slice(F.col("pay_year"), F.col("fortnight")),
                [*PERIOD_KEY, *PERSON_KEY],
            ),
            lambda existing_df, new_df: merge_attendance(
                existing_df.unionByName(new_df)
            ),
        )
        before_df, after_df = map(total_attendance, merge_result)
        metric_columns = after_df.drop(*PERIOD_KEY).columns
        deltas_df = after_df.unionByName(
            before_df.withColumns({name: -F.col(name) for name in metric_columns})
        )
        _upsert_totals(
            change,
            FORTNIGHT_TOTALS_TABLE,
            deltas_df,
            PERIOD_KEY,
            _sum_columns(metric_columns),
        )

    return start_update_stream(rows, output, process_batch, interval)


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _upsert_totals(
    change: Change,
    table: str,
    deltas_df: DataFrame,
    group_key: Sequence[str],
    agg_exprs: Sequence[Column],
) -> None:
    """Aggregate a batch's deltas into the totals table, which stays small with one row per period."""
    if change.has(table):
        deltas_df = change.read(table).unionByName(deltas_df)
    change.replace(table, deltas_df.groupBy(*group_key).agg(*agg_exprs))
