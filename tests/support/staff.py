"""Builders for sheets and ledgers with many synthetic employees."""

from collections.abc import Iterable
from datetime import date

from sheetmill.layouts import LAYOUTS
from tests.support.tables import make_sheet_rows


def make_staff_sheet(
    person_ids: Iterable[int], filepath: str, rate: str = "9", **columns
) -> list[dict]:
    rows = [
        ["1", f"P{n} Lee", "30000", "45123", "CLERK", rate, "1", "CASUAL"]
        for n in person_ids
    ]
    return make_sheet_rows([LAYOUTS[1].headers, *rows], filepath, **columns)


def make_staff_ledger(person_ids: Iterable[int]) -> list[dict]:
    defaults = {
        "last_name": "Lee",
        "dob": date(1982, 2, 18),
        "work_date": date(2023, 7, 16),
    }
    return [
        {"filepath": "a", "sheet": "s", "first_name": f"P{n}", **defaults}
        for n in person_ids
    ]
