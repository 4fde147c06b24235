"""Tests that a round trip through archives keeps shuffle volume low."""

import json

from sheetmill.jobs import exports
from sheetmill.operators.categories import build_standard_codes
from sheetmill.plans import AS_OF
from sheetmill.sources.tables import table_path
from sheetmill.storage.store import TableStore
from tests.support.comparing import assert_same_rows
from tests.support.tables import write_tables
from tests.support.traffic import shuffled


def test_round_trip_shuffle_volume_is_bounded(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr("sheetmill.jobs.payroll.SHUFFLED_WHOLE_ROWS", 0)
    spell = {"last_name": "Lee", "emp_start": "2023-01-13", "days_employed": 199}
    # Synthetic employees; the first one appears on two lines.
    texts = [
        json.dumps({"first_name": f"P{n % 19}", "wage": n, **spell}) for n in range(20)
    ]
    lines = [
        {"line_id": n, "source_file": "s", "line_text": text}
        for n, text in enumerate(texts)
    ]
    lines_path = table_path(write_tables(tmp_path, roster_lines=lines), "roster_lines")
    with shuffled(spark) as shuffle_metrics:
        outcomes_df = exports.check_round_trip(
            spark, lines_path, build_standard_codes(spark), output, AS_OF
        )
    assert 0 < shuffle_metrics["rows"] < 4 * 4000
    assert_same_rows(
        outcomes_df.groupBy("outcome").count(), [("same", 3800), ("changed", 200)]
    )
    assert TableStore(spark, output).read(exports.UNEXPECTED_ROWS).isEmpty()
