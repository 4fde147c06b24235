"""Tests that Python task memory stays bounded regardless of partition size."""

import gc
import tracemalloc

from sheetmill.sources import unzip
from tests.support.workbooks import make_sheet_xml, make_inline_rows_xml, make_workbook


def test_chunked_sheets_are_freed_without_garbage_collection():
    content = make_workbook(
        {"s": make_sheet_xml(make_inline_rows_xml([["x" * 1000]] * 100))}
    )
    files = (
        {"filepath": "a", "file_bytes": content, "share": 0, "shares": 1}
        for _ in range(100)
    )
    gc.disable()
    tracemalloc.start()
    try:
        assert sum(1 for _ in unzip.cut_workbooks(files, 256 << 10, 1 << 20)) == 100
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert peak_bytes < 4 << 20
