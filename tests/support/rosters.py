"""Reference implementation of roster line parsing, using the standard library's JSON parser."""

import json
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, timedelta

from sheetmill.plans import AS_OF
from tests.support.tables import read_rows


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is no JSON")


def iter_json_objects(data_dir: str) -> Iterator[tuple[dict, dict]]:
    """Yield (line, parsed object) for each roster line that is a valid JSON object."""
    for line in read_rows(data_dir, "roster_lines"):
        with suppress(ValueError):
            value = json.loads(line["line_text"], parse_constant=_reject_json_constant)
            if isinstance(value, dict):
                yield line, value


def _parse_date(value) -> date | None:
    with suppress(ValueError, TypeError):
        return date.fromisoformat(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value)[0])


def _parse_integer(value) -> int | None:
    if type(value) in (int, str) and re.fullmatch("-?[0-9]+", str(value)):
        return int(value) if -(2**31) <= int(value) < 2**31 else None
    return None


def iter_typed_lines(data_dir: str) -> Iterator[tuple]:
    """Yield (line_id, source_file, first_name, last_name, dob, wage, emp_start, days_employed)."""
    for line, record in iter_json_objects(data_dir):
        names = [record.get("first_name"), record.get("last_name")]
        yield (
            line["line_id"],
            line["source_file"],
            *[name if isinstance(name, str) else None for name in names],
            _parse_date(record.get("dob")),
            float(record["wage"]) if type(record.get("wage")) in (int, float) else None,
            _parse_date(record.get("emp_start")),
            _parse_integer(record.get("days_employed")),
        )


def iter_daily_rows(data_dir: str) -> Iterator[tuple[str, tuple]]:
    """Expand each roster line into one (source file, daily row) pair per day of employment."""
    for line_id, source_file, *person, wage, start, days_employed in iter_typed_lines(
        data_dir
    ):
        hourly_rate = None if wage is None else wage / 52 / 5 / 8
        day = start
        while (
            day
            and day <= AS_OF
            and (days_employed is None or (day - start).days <= days_employed)
        ):
            yield source_file, (
                line_id,
                day,
                *person,
                hourly_rate,
                day.year,
                day.timetuple().tm_yday // 14,
            )
            day += timedelta(1)
