"""Tests for writing DataFrame rows as individual files."""

import pyarrow as pa

from sheetmill.sinks import files
from sheetmill.sources.task_rows import map_rows


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    def map_rows_with_size_check(df, transform, schema):
        def check_batch_sizes(batches: list[pa.RecordBatch]):
            for batch in batches:
                if batch.nbytes > 4 << 20:
                    raise MemoryError(batch.nbytes)
                yield batch

        return map_rows(df.mapInArrow(check_batch_sizes, df.schema), transform, schema)

    monkeypatch.setattr(files, "map_rows", map_rows_with_size_check)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    files_df = spark.range(100, numPartitions=1).selectExpr(
        "string(id) AS filepath", "binary(repeat('x', 100000)) AS file_bytes"
    )
    assert files.write_files(files_df, str(tmp_path / "files")) == 100
    assert [file.stat().st_size for file in (tmp_path / "files").iterdir()] == [
        100_000
    ] * 100
    assert spark.conf.get(conf_key) == original_value
