"""Run a streaming query against a table store, applying each micro-batch exactly once.

These streams must not drop late rows, so a watermark could never evict their state. The state is
therefore kept in the store's partitioned Parquet tables, where it uses no executor memory and is
committed atomically with the results and the batch ID.
"""

import json
import threading
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sheetmill.storage.filesystem import Location
from sheetmill.storage.store import Change, TableStore

# Superseded files are retained for this many commits so that in-flight readers can finish.
RETAINED_COMMITS = 10

# PySpark initializes its callbacks when the first stream starts, which is not thread-safe.
_QUERY_START_LOCK = threading.Lock()


class StaleFileCleaner:
    """Limits the disk usage of a long-running job by deleting superseded files that it wrote.

    Files written by earlier runs are never deleted.
    """

    def __init__(self):
        self._made: set[str] = set()
        self._replaced: set[str] = set()
        self._versions: deque[set[str]] = deque()

    def after(self, change: Change) -> None:
        """Record a commit from this run, and delete paths that no retained commit references."""
        commit_paths = {
            change.commit_file,
            *map(change.retired, change.replaced & self._replaced),
        }
        self._made.update(change.made, commit_paths)
        self._replaced |= change.replaced
        referenced_dirs = {"/".join(part.split("/")[:3]) for part in change.parts()}
        self._versions.append(referenced_dirs | commit_paths)
        if len(self._versions) > RETAINED_COMMITS:
            self._versions.popleft()
        for path in self._made.difference(*self._versions):
            Location(change.spark, f"{change.location}/{path}").delete()
            self._made.remove(path)


def start_update_stream(
    stream_df: DataFrame,
    output: str,
    update_fn: Callable[[Change, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``update_fn`` to each batch, resuming from the store's checkpoint.

    With an ``interval`` such as '1 minute', the query runs until stopped. Without one, it processes
    all available data and terminates. If the checkpoint was lost, batch IDs no longer identify what
    the store has already committed, so the query fails.
    """
    checkpoint_dir = f"{output}/_stream"
    cleaner = StaleFileCleaner()

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, output)
        stream_id = json.loads(
            Location(store.spark, f"{checkpoint_dir}/metadata").read_text()
        )["id"]
        last_stream_id, last_batch_id = store.last_batch
        if last_stream_id not in (None, stream_id) or batch_id < (last_batch_id or 0):
            raise RuntimeError(
                f"the stream's checkpoint does not belong to the store at {output}"
            )
        # A batch committed just before the query stopped is replayed on restart, so skip it.
        if batch_id != last_batch_id:
            with store.begin((stream_id, batch_id)) as change:
                update_fn(change, batch_df)
            cleaner.after(change)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )
    with _QUERY_START_LOCK:
        return writer.foreachBatch(apply_batch).start()
