"""Write rows of ``filepath`` and ``file_bytes`` as individual files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from sheetmill.sources.task_rows import map_rows
from sheetmill.storage.filesystem import Location
from sheetmill.storage.task_files import create_file, sanitize_path

# Approximate size of each Arrow batch of files passed to a task.
ARROW_BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_files(files: DataFrame, folder: str) -> int:
    """Write the files under ``folder``, which must not exist yet, and return the file count.

    Empty, ``.`` and ``..`` path segments are dropped to prevent path traversal.
    """
    target = Location(files.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.create_folder()
    root = target.qualified()

    def write_rows(rows: Iterable[dict]) -> Iterable[dict]:
        for row in rows:
            with create_file(f"{root}/{sanitize_path(row['filepath'])}") as stream:
                stream.write(row["file_bytes"])
            yield {"filepath": row["filepath"]}

    conf = files.sparkSession.conf
    original_batch_bytes = conf.get(_ARROW_BATCH_BYTES_CONF)
    conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    try:
        return map_rows(
            files.select("filepath", "file_bytes"), write_rows, "filepath string"
        ).count()
    finally:
        conf.set(_ARROW_BATCH_BYTES_CONF, original_batch_bytes)
