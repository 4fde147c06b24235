"""Write payroll rows as workbooks: one per folder, unit and year, with a sheet per fortnight.

Rows are numbered, rendered and compressed in parallel. Only the compressed fragments, a fraction
of the XML's size, are shuffled to the task that writes a file, and the format bounds their size.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmill.functions import sheet_xml
from sheetmill.functions.addresses import MAX_SHEET_ROWS, column_number_to_letters
from sheetmill.functions.columns import switch
from sheetmill.functions.paths import sheet_name, workbook_path
from sheetmill.functions.periods import period_columns
from sheetmill.layouts import LAYOUTS, Layout, printed_name
from sheetmill.operators.partitioning import spread
from sheetmill.operators.printing import map_to_layout_columns, format_field
from sheetmill.operators.ranking import number_rows_by_group
from sheetmill.operators.spans import expand_days
from sheetmill.schemas import DATE_FIELDS, PERIOD_KEY, PERSON_KEY, EMPLOYMENT_TERMS
from sheetmill.sinks import zipping
from sheetmill.sources.task_rows import map_rows

OUTPUT_SHEET_KEY = ("folder", "unit", *PERIOD_KEY)

# Maximum data rows per sheet, excluding the header.
ROWS_PER_SHEET = MAX_SHEET_ROWS - 1

_OUTPUT_ROW_KEY = (*OUTPUT_SHEET_KEY, "part", "row_id")
_DAILY_FIELDS = ("row_id", "work_date")
_FRAGMENT_SCHEMA = """
    folder string, unit string, pay_year int, fortnight int, part bigint, row_id bigint,
    deflated binary, size bigint, crc bigint
"""
_MANIFEST_SCHEMA = """
    folder string, filepath string, first_filepath string, part bigint, file string,
    sheets array<struct<sheet: string, n_rows: bigint>>, size_bytes bigint
"""


def write_workbooks(
    spans: DataFrame, root: str, order_by: Sequence[str], all_periods: bool = False
) -> DataFrame:
    """Return a workbook manifest. Evaluating it writes each ``file`` under ``root``.

    ``spans`` has ``folder``, ``unit``, the person key, the employment terms, and a ``first_day``
    and ``last_day`` within one fortnight; each day becomes a row. Spans are numbered and shuffled
    before being exploded into days. Within a sheet they are sorted by ``order_by``, which should
    have no ties. With ``all_periods``, every combination of a folder's units, years and fortnights
    gets a sheet.

    A sheet that exceeds the format's row limit continues in a workbook of the same name in the
    subfolder ``continued-2``, and so on. Each ``part`` references the first via ``first_filepath``.
    """
    columns = dict.fromkeys(
        [
            *OUTPUT_SHEET_KEY,
            *PERSON_KEY,
            *EMPLOYMENT_TERMS,
            "first_day",
            "last_day",
            *order_by,
        ]
    )
    spans = spans.withColumns(period_columns("first_day")).select(*columns)
    n_days = F.datediff("last_day", "first_day") + 1
    numbered = number_rows_by_group(
        spans, OUTPUT_SHEET_KEY, order_by, "first_row", n_days
    )
    row_offset = "(first_row - 1 + datediff(work_date, first_day))"
    rows = expand_days(_render_span_cells(numbered)).withColumns(
        {
            "part": F.expr(f"{row_offset} div {ROWS_PER_SHEET} + 1"),
            "row_id": F.expr(f"{row_offset} % {ROWS_PER_SHEET} + 1"),
        }
    )
    schema = StructType.fromDDL(_FRAGMENT_SCHEMA)
    compress = partial(zipping.compress_rows, schema=to_arrow_schema(schema))
    fragments = _render_rows(rows).mapInArrow(compress, schema)
    if all_periods:
        fragments = fragments.unionByName(
            _build_empty_fragments(spans), allowMissingColumns=True
        )

    part_folder = F.expr("if(part = 1, folder, concat(folder, '/continued-', part))")
    fragments = fragments.withColumn(
        "filepath", workbook_path(part_folder, "unit", "pay_year")
    )
    metadata_columns = {
        "first_filepath": workbook_path("folder", "unit", "pay_year"),
        "sheet": sheet_name("unit", "fortnight"),
        "header_xml": switch(
            "unit", {layout.unit: _render_header_xml(layout) for layout in LAYOUTS}
        ),
        "last_column": switch(
            "unit",
            {
                layout.unit: column_number_to_letters(len(layout.fields))
                for layout in LAYOUTS
            },
        ),
    }
    partitioned = spread(fragments, "filepath").sortWithinPartitions(
        "filepath", "fortnight", "row_id"
    )
    assemble = partial(zipping.assemble_workbooks, root=root)
    return map_rows(
        partitioned.withColumns(metadata_columns), assemble, _MANIFEST_SCHEMA
    )


def pack_archives(manifest: DataFrame, root: str) -> DataFrame:
    """Return a manifest with one zip per folder. Evaluating it writes the zips under ``root``."""
    files = manifest.selectExpr("folder || '.zip' AS archive_path", "* EXCEPT (sheets)")
    return map_rows(
        spread(files, "archive_path").sortWithinPartitions("archive_path", "filepath"),
        partial(zipping.pack_files, root=root),
        "archive_path string, file string, n_members int",
    )


def _build_empty_fragments(spans: DataFrame) -> DataFrame:
    """Return an empty fragment for every combination of a folder's units, years and fortnights.

    The collected sets stay small because the layouts and the calendar bound them.
    """
    distinct_values = [F.collect_set(name).alias(name) for name in OUTPUT_SHEET_KEY[1:]]
    sheets = spans.groupBy("folder").agg(*distinct_values)
    for name in OUTPUT_SHEET_KEY[1:]:
        sheets = sheets.withColumn(name, F.explode(name))
    return sheets.withColumns({"part": F.lit(1), "row_id": F.lit(0)})


def _render_header_xml(layout: Layout) -> str:
    cells = "".join(
        f'<c r="{cell.upper()}1" t="inlineStr"><is><t>{printed_name(field)}</t></is></c>'
        for field, cell in layout.cells.items()
    )
    return f'<row r="1">{cells}</row>'


def _render_cell_content(field: str) -> Column:
    text = format_field(field)
    if field in DATE_FIELDS:
        return sheet_xml.number_content(text, sheet_xml.DATE_STYLE)
    renderers = {
        "row_id": sheet_xml.number_content,
        "hourly_rate": sheet_xml.value_content,
    }
    return renderers.get(field, sheet_xml.text_content)(text)


def _render_span_cells(spans: DataFrame) -> DataFrame:
    """Add cell XML columns for the fields that are constant across a span."""
    spans = spans.withColumn("hourly_rate", format_field("hourly_rate"))
    text_columns = [
        "first_name",
        "last_name",
        "emp_type",
        "hourly_rate",
        "job_position",
    ]
    has_special_chars = sheet_xml.needs_escaping(F.concat_ws("", *text_columns))
    escaped = spans.withColumn(
        "escaped",
        F.when(
            has_special_chars, F.transform(F.array(*text_columns), sheet_xml.escape)
        ),
    ).withColumns(
        {
            name: F.expr(f"coalesce(escaped[{i}], {name})")
            for i, name in enumerate(text_columns)
        }
    )

    fields = dict.fromkeys(field for layout in LAYOUTS for field in layout.fields)
    return escaped.withColumns(
        {f"{f}_xml": _render_cell_content(f) for f in fields if f not in _DAILY_FIELDS}
    )


def _render_rows(rows: DataFrame) -> DataFrame:
    """Return each row's output key and its ``xml``, rendered in its unit's layout."""
    daily_cells = {
        f"{field}_xml": _render_cell_content(field) for field in _DAILY_FIELDS
    }
    cells = map_to_layout_columns(lambda field: F.col(f"{field}_xml")).values()
    return (
        rows.withColumns({**daily_cells, "sheet_row": F.expr("string(row_id + 1)")})
        .withColumn("xml", sheet_xml.row_xml(F.col("sheet_row"), cells))
        .select(*_OUTPUT_ROW_KEY, "xml")
    )
