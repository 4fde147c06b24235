"""Row-level streams of redelivered sheets, whose rows may be duplicated, late or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sheetmill.jobs.updates import slice_by_delivery, upsert_ledger, refresh_sheets
from sheetmill.operators.dedupe import keep_first
from sheetmill.operators.headers import header_layout
from sheetmill.operators.partitioning import broadcast_if_small, null_safe_join
from sheetmill.operators.records import convert_dates, find_records, is_candidate_record
from sheetmill.schemas import DELIVERED_SHEET_KEY, ROW_KEY
from sheetmill.storage.store import Change, materialize_with_partitions
from sheetmill.streaming.runner import start_update_stream

RECEIVED_ROWS_TABLE = "received_rows"
RECORDS_TABLE = "records"

_FEED_ROW_KEY = [*DELIVERED_SHEET_KEY, "row_num"]


def extract_records(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each typed record exactly once, as soon as both its row and its header have arrived."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        change.append(
            RECORDS_TABLE, convert_dates(_process_feed_batch(change, batch_df))
        )

    return start_update_stream(feed, output, process_batch, interval)


def maintain_ledger(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert corrections into the ledger, keeping the latest delivery regardless of arrival order."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        upsert_ledger(change, _process_feed_batch(change, batch_df))

    return start_update_stream(feed, output, process_batch, interval)


def maintain_sheets(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a grid table with the rows of each sheet's latest version."""
    return start_update_stream(feed, output, refresh_sheets, interval)


def _process_feed_batch(change: Change, batch_df: DataFrame) -> DataFrame:
    """Save the batch's header and data rows to the state table, and return only the new records.

    These come from the batch's own rows and from buffered rows whose header arrived in this batch.
    """
    candidates_df = batch_df.filter(
        is_candidate_record() | header_layout(batch_df).isNotNull()
    )
    deduplicated_df = keep_first(
        candidates_df.drop("sent_at", "received_at"), _FEED_ROW_KEY, ["row_num"]
    )
    spec = slice_by_delivery(*ROW_KEY)
    if not change.has(RECEIVED_ROWS_TABLE):
        return _extract_records(
            change.append(RECEIVED_ROWS_TABLE, deduplicated_df, spec)
        )

    deduplicated_df, partitions, _ = materialize_with_partitions(
        deduplicated_df, spec.by
    )
    sheet_keys_df = broadcast_if_small(
        deduplicated_df.select(*DELIVERED_SHEET_KEY).distinct()
    )
    existing_df = null_safe_join(
        change.read(RECEIVED_ROWS_TABLE, partitions),
        sheet_keys_df,
        DELIVERED_SHEET_KEY,
        "left_semi",
    )
    new_rows_df = deduplicated_df.join(
        existing_df.hint("merge"), _FEED_ROW_KEY, "left_anti"
    )
    all_records_df = _extract_records(
        existing_df.unionByName(change.append(RECEIVED_ROWS_TABLE, new_rows_df, spec))
    )
    return all_records_df.join(
        _extract_records(existing_df).hint("merge"),
        [*_FEED_ROW_KEY, "layout"],
        "left_anti",
    )


def _extract_records(df: DataFrame) -> DataFrame:
    return find_records(df, sheet_key=DELIVERED_SHEET_KEY)
