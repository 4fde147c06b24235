"""Small synthetic test tables that consist almost entirely of edge cases.

Values are drawn from small pools, so nulls, ties, duplicate keys and near matches often coincide.
"""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from sheetmill.layouts import LAYOUTS, printed_name
from sheetmill.schemas import CELL_COLUMNS
from tests.support.awkward_files import ARCHIVES, JSON_LINES, WORKBOOKS
from tests.support.tables import write_tables

_PATHS = [
    "data/a/payroll_2023.xlsx",
    "data/a/payroll_2023_extra.xlsx",
    "data/a/PAY 2024.xlsx",
    "data/a/PAY 2024 (copy).xlsx",
    "data/_b:%+/../PAYROLL-2023.xlsx",
    "data/é/PAYROLL-2023_extra.xlsx",
    "PAY 2023.xlsx",
    "data/a/payroll_23.xlsx",
]
_SHEETS = ["period_0", "period_05", "period_26", "period_27"]
_SHEETS += ["fortnight-5", "fn 5", "fn 7 (2)", "007"]
_FULL_NAMES = ["De Vries, Anna", "Lee,Ann", " Ann  Lee ", "Ann", "a, b, c", "", None]
_TEXT_VALUES = {
    "row_id": ["1", "2", "10", "010", "1e1", " 3", "x", "", None],
    "first_name": ["Ann", "Ann", "Ann", "ann", "Bo", "𝒜<&>\x01_x0041_", "￮", "", None],
    "last_name": ["Lee", "Lee", "Lee", "Lee ", "Léé", None],
    "last_comma_first": ["Lee, Ann"] * 7 + _FULL_NAMES,
    "first_last": ["Ann Lee"] * 7 + _FULL_NAMES,
    "dob": ["30000"] * 8
    + ["30000.0", "29999.5", "0", "-1", "2958466", "1982-02-18", "", None],
    "emp_start": [
        "44000",
        "44000",
        "4.4e4",
        "+44000.49",
        "1d",
        ".5",
        "NaN",
        "44000\n",
        None,
    ],
    "work_date": [
        "45000",
        "45001",
        "45002",
        "45291",
        "45657",
        " 45000 ",
        "045000.5",
        "n/a",
        None,
    ],
    "emp_type": [
        "CASUAL",
        "CASUAL",
        "CASUAL",
        "FULL_TIME",
        "TEMPORARY",
        "casual",
        None,
    ],
    "hourly_rate": [
        "30",
        "30",
        "30.0",
        "31.25",
        "3000",
        "-30",
        "0",
        "5.9",
        "1e100",
        "many",
        None,
    ],
    "job_position": ["HR_CLERK", "HR_CLERK", "CONTRACT", "two\nlines", None],
}
_CATEGORIES = {
    "department": ["SALES", "FINANCE", "sales", "", None],
    "unit": ["SYDNEY", "SYDNEY", "BRISBANE", "MELBOURNE", "Sydney", None],
    "emp_type": ["CASUAL", "FULL_TIME", "casual", None],
    "job_position": ["HR_CLERK", 'the "boss"\r\n', None],
}
_BIRTH_DATES = [date(1982, 2, day) for day in (18, 18, 18, 18, 18, 19, 21)] + [
    date(1890, 1, 1),
    None,
]
_TEMPLATES = {
    **{layout.number: layout.fields for layout in LAYOUTS},
    4: ("work_date", "first_last", None, "emp_type", "dob", "dob"),
    5: LAYOUTS[0].fields,
}
_BASE_TIMESTAMP = datetime(2023, 6, 27, 23, 30, tzinfo=UTC)


def _generate_header(rng: Random, fields: tuple) -> list[str | None]:
    names = [field and printed_name(field) for field in fields]
    variants = [
        [name and name.replace("_", " ") for name in names],
        [name and f" {name.title()}" for name in names],
        [None, *names],
        [*names, "note"],
        [names[0], "any\ntext", names[-1]],
    ]
    return rng.choice([names] * 8 + variants)


def _generate_sheet_cells(rng: Random) -> list[list[str | None]]:
    """Generate tables from random templates, some headerless, mixed with junk and blank rows."""
    rows = []
    for _ in range(rng.randint(1, 4)):
        fields = rng.choice(list(_TEMPLATES.values()))
        if rng.random() < 0.85:
            rows.append(_generate_header(rng, fields))
        for _ in range(rng.choice([0, 1, 4, 12])):
            rows.append([field and rng.choice(_TEXT_VALUES[field]) for field in fields])
        rows += rng.sample([[], [""], ["7", "c0ffee"], [None] * 9 + ["CASUAL"]], 2)
    return rows


def _generate_numbered_rows(rng: Random, rows: list[list], **sheet_key) -> list[dict]:
    row_nums = sorted(rng.sample(range(1, len(rows) + 4), len(rows)))
    return [
        {
            **sheet_key,
            "row_num": row_num,
            "cells": cells,
            **dict(zip(CELL_COLUMNS, cells)),
        }
        for row_num, cells in zip(row_nums, rows)
    ]


def _generate_grid(rng: Random) -> list[dict]:
    rows, previous_sheets = [], []
    for filepath in _PATHS:
        for sheet in rng.sample(_SHEETS, 6):
            if previous_sheets and rng.random() < 0.4:
                cells = [
                    row for row in rng.choice(previous_sheets) if rng.random() < 0.96
                ]
            else:
                cells = _generate_sheet_cells(rng)
            previous_sheets.append(cells)
            rows += _generate_numbered_rows(rng, cells, filepath=filepath, sheet=sheet)
    rng.shuffle(rows)
    return rows


def _generate_dumps(rng: Random) -> list[dict]:
    widths = [0, 30, 30, 30, 30, 55]
    noise = [rng.choices(["x", "", None], k=rng.choice(widths)) for _ in range(25)]
    return [
        *_generate_grid(rng),
        *_generate_numbered_rows(rng, noise, filepath="noise.xlsx", sheet="007"),
        *_generate_numbered_rows(rng, [[], []], filepath="noise.xlsx", sheet="7"),
    ]


def _generate_feed(rng: Random) -> list[dict]:
    rows = []
    for filepath in [*rng.sample(_PATHS, 4), "new.xlsx"]:
        for sheet in rng.sample(_SHEETS, 2):
            cells = _generate_sheet_cells(rng)
            for delivery_id in rng.sample([-1, 1, 2, 3, 2500], rng.randint(1, 4)):
                edited = [row for row in cells if rng.random() < 0.8]
                version = rng.choice(
                    [edited, edited, cells[:1], _generate_sheet_cells(rng)]
                )
                sheet_key = {
                    "delivery_id": delivery_id,
                    "filepath": filepath,
                    "sheet": sheet,
                }
                rows += _generate_numbered_rows(rng, version, **sheet_key)
    for row in rows:
        row["sent_at"] = _BASE_TIMESTAMP + timedelta(
            hours=rng.choice([0, 1, 900, -500_000])
        )
        delay = (
            rng.choice([0, 86_400, 86_400.5])
            if row["sent_at"] >= _BASE_TIMESTAMP
            else -0.5
        )
        row["received_at"] = row["sent_at"] + timedelta(seconds=delay)
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _generate_ledger(rng: Random) -> list[dict]:
    days = [date(2023, 3, 15), date(2023, 3, 16), None]
    days += [date(2023, 12, 10) + timedelta(offset) for offset in range(40)]
    pools = {
        **_TEXT_VALUES,
        "filepath": _PATHS,
        "sheet": _SHEETS[:3],
        "dob": _BIRTH_DATES,
        "emp_start": [date(2020, 6, 18), None],
        "work_date": days,
        "emp_type": ["CASUAL"] * 5 + ["casual"],
    }
    rows = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(400)
    ]
    for row in rng.sample(rows, 60):
        changed_column = rng.choice(
            ["row_id", "emp_start", "hourly_rate", "job_position"]
        )
        rows.append({**row, changed_column: rng.choice(pools[changed_column])})
    # Add a chain of workbooks, each sharing a person-day with the next.
    person = {**rows[0], "first_name": "Cy", "last_name": "Ng", "dob": _BIRTH_DATES[0]}
    for n in range(24):
        rows.append(
            {**person, "filepath": f"chain/{n // 2}", "work_date": days[(n + 1) // 2]}
        )
    return rows


def _generate_roster(rng: Random) -> list[dict]:
    start_dates = [
        date(2023, 3, 15),
        date(2022, 12, 25),
        date(2023, 12, 31),
        date(2024, 1, 1),
    ]
    pools = {
        **_CATEGORIES,
        "office": ["north", "north", "../_up: 100%", ""],
        "first_name": _TEXT_VALUES["first_name"]
        + ["Anna", " ANN", "Hanna", "An", "Nan", "B𝒜"],
        "last_name": _TEXT_VALUES["last_name"],
        "dob": _BIRTH_DATES,
        "wage": [52000.0, 61234.56, 0.0, -100.0, 1e9, None],
        "emp_start": [
            *start_dates,
            date(2024, 12, 17),
            date(2024, 12, 31),
            date(2025, 1, 1),
            None,
        ],
        "days_employed": [0, 0, 1, 6, 13, 14, 14, 70, -1, -(2**31), 2**31 - 1, None],
    }
    rows = [{name: rng.choice(pool) for name, pool in pools.items()} for _ in range(90)]
    for wage in (float("nan"), float("inf")):
        overrides = {
            "wage": wage,
            "unit": str(wage),
            "emp_start": start_dates[2],
            "days_employed": 3,
        }
        rows.append({**rows[0], **overrides})
    return [
        {**row, "spell_id": n} for n, row in zip(rng.sample(range(-5, 500), 92), rows)
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all edge-case tables to the folder and return its path."""
    rng = Random(seed)

    def make_file_rows(contents: dict[str, bytes], path_column: str) -> list[dict]:
        return [
            {
                path_column: path,
                "modified_at": _BASE_TIMESTAMP + timedelta(days),
                "file_bytes": content,
            }
            for days, (path, content) in enumerate(contents.items())
        ]

    return write_tables(
        folder,
        sheet_rows=_generate_grid(rng),
        sheet_dumps=_generate_dumps(rng),
        resent_rows=_generate_feed(rng),
        pay_ledger=_generate_ledger(rng),
        roster=_generate_roster(rng),
        row_labels=[],
        workbook_files=make_file_rows(WORKBOOKS, "filepath"),
        zip_archives=make_file_rows(ARCHIVES, "archive_path"),
        roster_lines=[
            {"line_id": n, "source_file": f"site/{n % 2}.ndjson", "line_text": text}
            for n, text in enumerate(JSON_LINES + JSON_LINES[:2])
        ],
        sheet_layouts=[
            {
                "layout": layout,
                "column_no": n,
                "header_text": printed_name(field),
                "field_name": field,
            }
            for layout, fields in _TEMPLATES.items()
            for n, field in enumerate(fields, 1)
            if field
        ],
        code_labels=[
            {"category": category, "code_no": n, "code_label": label}
            for category, labels in _CATEGORIES.items()
            for n, label in enumerate(labels, 1)
            if label and label.isupper()
        ],
    )
