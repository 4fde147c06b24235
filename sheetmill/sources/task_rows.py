"""Running a Python generator over a partition whose rows are whole files or large parts of them."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmill.storage.task_files import register_pickle_by_value

# Rows are converted from and to Arrow about this many bytes at a time.
BATCH_BYTES = 1 << 20


def _estimate_size(value: object) -> int:
    if isinstance(value, dict):
        return sum(map(_estimate_size, value.values()))
    if isinstance(value, list):
        return sum(map(_estimate_size, value))
    return len(value) if isinstance(value, str | bytes) else 8


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        step = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from batch.slice(start, step).to_pylist()


def map_rows(
    rows: DataFrame, transform: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's rows, exchanged as Arrow batches of bounded size.

    Columns that a result row leaves out are null.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for row in transform(_iter_rows(batches)):
            pending.append(row)
            size += _estimate_size(row)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, size = [], 0
        if pending:
            yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return rows.mapInArrow(run, result_type)


register_pickle_by_value(__name__)
