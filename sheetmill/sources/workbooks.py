"""Read workbooks with Spark.

Python tasks only unzip the files and split their XML into packs (batches of chunks) of about a
megabyte; Spark does the parsing. A large workbook is sharded by sheet across several tasks and its
packs are repartitioned, so even a single huge sheet uses all executors. Packs of a small workbook
stay in their original partition. Each chunk carries its row range and generates its own blank rows,
so individual rows and cells are never shuffled. Joins are needed only for sheets that do not
declare their range and for shared string tables too large to embed in the packs.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.addresses import (
    address_column,
    parse_range_bounds,
    sheet_column_letters,
)
from sheetmill.functions.cells import count_non_null
from sheetmill.operators.dedupe import keep_first
from sheetmill.operators.partitioning import (
    broadcast_if_small,
    with_column_evaluated_once,
    spread,
)
from sheetmill.schemas import CELL_COLUMNS, OVERFLOW_COLUMN, ROW_KEY
from sheetmill.sources import sheet_lines, unzip
from sheetmill.sources.sheet_lines import (
    COLUMN_REF_TERMINATOR,
    TOKEN_DELIMITER,
    ROW_DELIMITER,
)
from sheetmill.sources.task_rows import map_rows
from sheetmill.storage.scratch import checkpoint_with_metrics

CHUNK_BYTES = 256 << 10
PACK_BYTES = 1 << 20
# A workbook gets one shard per SHARE_BYTES, up to MAX_SHARDS. The lower MAX_COPIES limit applies if
# it cannot be opened directly from storage, because each task then needs its own copy.
SHARE_BYTES = 4 << 20
MAX_SHARDS = 32
MAX_COPIES = 5
# Shards are smaller by this factor when the same task both unzips and parses them.
PARSE_COST_FACTOR = 16

_PACK_SCHEMA = """
    filepath string, share int, shares int, part_no bigint,
    strings_apart boolean, strings_xml string,
    chunks array<struct<
        sheet_no: int, sheet: string, dimension: string, start: bigint, stop: bigint, xml: string
    >>,
    problem string, message string, bad_sheet string, sheets_kept int
"""
_SHEET_KEY = ["filepath", "sheet_no"]
_CHUNK_KEY = [*_SHEET_KEY, "start"]


class ParsedWorkbooks:
    """Unzip and parse workbooks once, and expose the tables derived from them.

    ``files`` has ``filepath`` and either ``file_bytes``, or ``size_bytes`` and a file reference:
    a ``location``, or an ``archive_path`` and a ``member_name``.

    An unreadable file yields no rows, and a workbook is truncated at its first unreadable sheet;
    both cases are logged by the tasks and reported by ``problems``. With ``only_ranges``, only the
    content that ``sheets`` needs is parsed.
    """

    def __init__(self, files: DataFrame, only_ranges: bool = False):
        # A nondeterministic column blocks filter pushdown, so both branches reuse the same shuffle.
        shards = _shard_workbooks(files).withColumn("task", F.spark_partition_id())
        packs = (
            _split_into_packs(shards.filter(condition))
            for condition in ("shares = 1", "shares > 1")
        )
        small, large = (
            map(_drop_content_with_known_range, packs) if only_ranges else packs
        )
        self._parts, self._needs = checkpoint_with_metrics(
            _parse_packs(small.union(spread(large, "filepath", "share", "part_no"))),
            measuring=F.expr("bool_or(lines IS NOT NULL AND edges IS NULL)"),
            overflow=F.expr(
                f"bool_or(nvl(edges.last_column > {len(CELL_COLUMNS)}, lines IS NOT NULL))"
            ),
            strings=F.bool_or("strings_apart"),
            stopping=F.expr("max(shares) > 1 AND count(problem) > 0"),
        )
        self._chunks = self._parts.filter("lines IS NOT NULL").select(
            *_CHUNK_KEY, "stop", "sheet", "strings_apart", "edges", "lines"
        )
        if self._needs["stopping"]:
            # A task cannot see unreadable sheets in other shards, so drop the later sheets here.
            is_after_cutoff = F.expr("filepath = item_path AND sheet_no > sheets_kept")
            cutoffs = broadcast_if_small(
                self.problems().select("item_path", "sheets_kept")
            )
            self._chunks = self._chunks.join(cutoffs, is_after_cutoff, "left_anti")

    @staticmethod
    def check(files: DataFrame) -> DataFrame:
        """Validate the files and return their ``problems`` without persisting their content."""
        return _extract_problems(_split_into_packs(_shard_workbooks(files)))

    def problems(self) -> DataFrame:
        """Return one row per skipped or truncated item, with the number of sheets kept."""
        return _extract_problems(self._parts)

    def sheets(self) -> DataFrame:
        """Return each sheet's position and used range, including hidden and empty sheets."""
        sheets = self._with_ranges(self._chunks.filter("stop IS NULL"))
        corners = [
            F.concat(sheet_column_letters(column), sheets[row].cast("string"))
            for column, row in (
                ("first_column", "first_row"),
                ("last_column", "last_row"),
            )
        ]
        return sheets.select(
            *_SHEET_KEY,
            "sheet",
            F.concat(corners[0], F.lit(":"), corners[1]).alias("used_range"),
            F.expr("coalesce(last_row - first_row + 1, 0) AS n_rows"),
            F.expr("coalesce(last_column - first_column + 1, 0) AS n_columns"),
        )

    def grid(self) -> DataFrame:
        """Return the raw grid: all rows, blanks included, numbered from the top of each used range."""
        rows = self._rows()
        if self._needs["overflow"]:
            rows = _add_overflow_column(rows)
        else:
            rows = rows.withColumn(OVERFLOW_COLUMN, F.lit(None).cast("array<string>"))
        return _to_grid(rows).drop("sheet_no")

    def cells(self) -> DataFrame:
        """Return one row per non-empty cell in a used range, regardless of sheet width."""
        return (
            _explode_cells(self._rows())
            .filter(
                "cell_text != '' AND column_no BETWEEN first_column AND last_column"
            )
            .withColumn("cell_ref", F.expr("concat(letters, sheet_row)"))
            .select(
                "filepath", "sheet", "cell_ref", "row_num", "column_no", "cell_text"
            )
        )

    def _with_ranges(self, chunks: DataFrame) -> DataFrame:
        """Add each sheet's declared used range, falling back to the bounding box of its cells."""
        if self._needs["measuring"]:
            bounding_box_sql = """struct(
                min(sheet_row) AS first_row, max(sheet_row) AS last_row,
                min(column_no) AS first_column, max(column_no) AS last_column
            ) AS edges"""
            cells = _explode_cells(_split_rows(self._chunks.filter("edges IS NULL")))
            bounds = cells.groupBy(*_SHEET_KEY).agg(F.expr(bounding_box_sql))
            undeclared = (
                chunks.filter("edges IS NULL")
                .drop("edges")
                .join(bounds, _SHEET_KEY, "left")
            )
            chunks = chunks.filter("edges IS NOT NULL").unionByName(undeclared)
        return chunks.selectExpr("* EXCEPT (edges)", "edges.*")

    def _with_distant_strings(self, chunks: DataFrame) -> DataFrame:
        """Resolve non-embedded shared strings, joining each chunk to only the strings it uses."""
        strings = self._parts.select(
            "filepath", "part_no", F.posexplode("strings")
        ).selectExpr("filepath", "int(part_no + pos) AS string_no", "col AS text")
        unresolved = chunks.filter("strings_apart")
        string_no = F.explode(sheet_lines.extract_shared_string_indexes("lines"))
        chunk_strings = (
            unresolved.select(*_CHUNK_KEY, string_no.alias("string_no"))
            .join(strings, ["filepath", "string_no"])
            .groupBy(*_CHUNK_KEY)
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(string_no, text))) AS used"
                )
            )
        )
        lines = sheet_lines.resolve_shared_strings(
            "lines", lambda index: F.try_element_at("used", index)
        )
        resolved = (
            unresolved.join(chunk_strings, _CHUNK_KEY, "left")
            .withColumn("lines", lines)
            .drop("used")
        )
        return chunks.filter("NOT strings_apart").unionByName(resolved)

    def _rows(self) -> DataFrame:
        chunks = self._chunks
        if self._needs["strings"]:
            chunks = self._with_distant_strings(chunks)
        return _expand_used_ranges(self._with_ranges(chunks))


def read_self_contained_workbooks(files: DataFrame) -> DataFrame:
    """Read the raw grid, with ``sheet_no``, from workbooks like those this library writes.

    Every sheet must declare its range, and the shared string table must be small enough to embed.
    The task that unzips a sheet can then also parse its rows, so no content is shuffled or
    checkpointed. A workbook that is corrupt or does not meet these requirements fails the job.
    """
    lacks_range = F.exists(
        "chunks.dimension", lambda dimension: parse_range_bounds(dimension).isNull()
    )
    error_message = (
        F.when(F.isnotnull("problem"), F.concat_ws(": ", "problem", "message"))
        .when(F.col("strings_apart"), "the string table is too large")
        .when(lacks_range, "a sheet declares no range")
    )
    failure = F.raise_error(F.concat_ws(": ", "filepath", error_message))
    is_valid = F.when(error_message.isNull(), True).otherwise(failure)
    packs = _split_into_packs(_shard_workbooks(files, PARSE_COST_FACTOR)).filter(
        is_valid
    )
    chunks = _parse_packs(packs).selectExpr("* EXCEPT (edges)", "edges.*")
    return _to_grid(_add_overflow_column(_expand_used_ranges(chunks)))


def count_wide_cells(grid: DataFrame) -> DataFrame:
    """Replace the overflow column with ``wide_cells``, the count of non-empty cells past column J."""
    return grid.select(
        *ROW_KEY, *CELL_COLUMNS, count_non_null(OVERFLOW_COLUMN).alias("wide_cells")
    )


def _shard_workbooks(files: DataFrame, cost_factor: int = 1) -> DataFrame:
    """Return one row per workbook shard (``share``), repartitioned across tasks."""
    passthrough_columns = ("filepath", "file_bytes", "location", "problem", "message")
    if "file_bytes" not in files.columns:
        passthrough_columns += ("archive_path", "member_name")
    size_sql = (
        "size_bytes" if "size_bytes" in files.columns else "octet_length(file_bytes)"
    )
    max_shards = MAX_SHARDS if "location" in files.columns else MAX_COPIES
    shards = files.selectExpr(
        *[name for name in passthrough_columns if name in files.columns],
        f"int(least({cost_factor}L * nvl({size_sql}, 0) div {SHARE_BYTES} + 1, {max_shards})) AS shares",
    ).withColumn("share", F.expr("explode(sequence(0, shares - 1))"))
    return spread(shards, "filepath", "share")


def _split_into_packs(shards: DataFrame) -> DataFrame:
    split_fn = unzip.cut_workbooks
    if "member_name" in shards.columns:
        shards = shards.sortWithinPartitions("archive_path")
        split_fn = unzip.cut_members
    return map_rows(
        shards,
        partial(split_fn, chunk_bytes=CHUNK_BYTES, pack_bytes=PACK_BYTES),
        _PACK_SCHEMA,
    )


def _drop_content_with_known_range(packs: DataFrame) -> DataFrame:
    """Drop the shared strings, and the XML of sheets that declare their range."""

    def clear_unneeded_xml(chunk: Column) -> Column:
        is_needed = parse_range_bounds(chunk["dimension"]).isNull()
        return chunk.withField("xml", F.when(is_needed, chunk["xml"]).otherwise(""))

    null_string = F.lit(None).cast("string")
    return packs.withColumns(
        {
            "chunks": F.transform("chunks", clear_unneeded_xml),
            "strings_xml": null_string,
        }
    )


def _parse_packs(packs: DataFrame) -> DataFrame:
    """Return one row per chunk of ``lines``, chunk of non-embedded ``strings`` or ``problem``."""
    packs = packs.withColumn("strings", sheet_lines.parse_shared_strings("strings_xml"))
    chunks = packs.selectExpr("* EXCEPT (chunks, strings_xml)", "inline_outer(chunks)")
    resolved_lines = sheet_lines.resolve_shared_strings(
        "lines", lambda index: F.get("strings", index)
    )
    return (
        sheet_lines.parse_sheet_xml(chunks)
        .withColumn(
            "lines",
            F.when(F.isnull("strings"), F.col("lines")).otherwise(resolved_lines),
        )
        .withColumn("strings", F.expr("if(lines IS NULL, strings, NULL)"))
        .withColumn("edges", parse_range_bounds("dimension"))
    )


def _extract_problems(parts: DataFrame) -> DataFrame:
    problems = parts.filter("problem IS NOT NULL").selectExpr(
        "filepath AS item_path",
        "problem",
        "bad_sheet AS sheet",
        "coalesce(sheets_kept, 0) AS sheets_kept",
        "message",
    )
    return keep_first(problems, ["item_path"], ["sheets_kept", "sheet"])


def _expand_used_ranges(chunks: DataFrame) -> DataFrame:
    """Return every row of each used range, adding blank rows as lines with only a row number."""
    first = "greatest(start, first_row)"
    last = "least(stop - 1, last_row)"
    row_nos_sql = (
        f"cast(if({first} <= {last}, sequence({first}, {last}), NULL) AS array<string>)"
    )
    blank_rows_sql = f"array_except({row_nos_sql}, regexp_extract_all(lines, '{ROW_DELIMITER}0*([0-9]+)'))"
    lines = F.concat_ws(
        ROW_DELIMITER, sheet_lines.mask_empty_cells("lines"), F.expr(blank_rows_sql)
    )
    return (
        _split_rows(chunks.withColumn("lines", lines))
        .filter("sheet_row BETWEEN first_row AND last_row")
        .withColumn("row_num", F.expr("sheet_row - first_row + 1"))
    )


def _to_grid(rows: DataFrame) -> DataFrame:
    cell_exprs = [
        _build_cell_text_sql(
            column_no, "pieces", f"'{name.upper()}{COLUMN_REF_TERMINATOR}'"
        )
        + f" AS {name}"
        for column_no, name in enumerate(CELL_COLUMNS, 1)
    ]
    return rows.selectExpr(*ROW_KEY, "sheet_no", *cell_exprs, OVERFLOW_COLUMN)


def _split_rows(chunks: DataFrame) -> DataFrame:
    """Return one row per ``sheet_row``, with its raw (``pieces``) and unescaped (``texts``) tokens."""
    rows = chunks.selectExpr(
        "* EXCEPT (lines)",
        f"posexplode_outer(split(lines, '{ROW_DELIMITER}')) AS (line_no, line)",
    )
    row_no = F.substring_index("line", TOKEN_DELIMITER, 1)
    tokens = F.split(F.substr("line", F.length(row_no) + 2), TOKEN_DELIMITER)
    unescaped = F.when(
        rows["line"].contains("_x"), F.transform(tokens, sheet_lines.unescape)
    )
    return (
        with_column_evaluated_once(
            rows.filter("line_no > 0").withColumn("texts", unescaped), "pieces", tokens
        )
        .withColumn("texts", F.coalesce("texts", "pieces"))
        .withColumn("sheet_row", row_no.try_cast("bigint"))
    )


def _build_cell_text_sql(column_no: int | str, keys: str, key: str) -> str:
    """Build SQL for the text after the token matching ``key``, or null outside the used range."""
    # Cell texts are at odd indexes. Setting the lowest bit leaves a missing key's -1 unchanged.
    text_sql = f"get(texts, (int(array_position({keys}, {key})) - 1) | 1)"
    return f"CASE WHEN {column_no} BETWEEN first_column AND last_column THEN {text_sql} END"


def _add_overflow_column(rows: DataFrame) -> DataFrame:
    column_nos = F.transform(
        "pieces", lambda token, i: F.when(i % 2 == 0, address_column(token))
    )
    width = "least(coalesce(array_max(column_nos), 0), last_column)"
    text = f"nullif({_build_cell_text_sql('n', 'column_nos', 'n')}, '')"
    texts = f"transform(sequence({len(CELL_COLUMNS) + 1}, {width}), n -> {text})"
    numbered = rows.withColumn(
        "column_nos", F.when(rows["last_column"] > len(CELL_COLUMNS), column_nos)
    )
    return numbered.withColumn(
        OVERFLOW_COLUMN, F.expr(f"if({width} > {len(CELL_COLUMNS)}, {texts}, NULL)")
    )


def _explode_cells(rows: DataFrame) -> DataFrame:
    """Return one row per cell, even if empty, with ``letters``, ``column_no`` and ``cell_text``."""
    return (
        rows.selectExpr("*", "posexplode_outer(texts) AS (piece_no, cell_text)")
        .filter("piece_no % 2 = 1")
        .withColumn(
            "letters",
            sheet_lines.extract_column_letters(F.expr("get(pieces, piece_no - 1)")),
        )
        .withColumn("column_no", address_column("letters"))
    )
