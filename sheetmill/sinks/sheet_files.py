"""Write ragged sheets as Parquet, each with only its own columns, named by column letter.

One file per sheet would produce billions of small files. Instead, sheets of equal width share
files, sorted by sheet, and an index maps each sheet to its files.
"""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.addresses import column_number_to_letters
from sheetmill.operators.partitioning import position_bucket, with_group_aggregates
from sheetmill.schemas import ROW_KEY, SHEET_KEY
from sheetmill.storage.task_files import create_file

CELLS_PER_FILE = 5_000_000
ROWS_PER_ROW_GROUP = 50_000


def write_sheet_files(dumps: DataFrame, root: str) -> DataFrame:
    """Return an index of each sheet's ``file`` names. Evaluating it writes them under ``root``."""
    width = F.size("cells")
    sheets = dumps.groupBy(*SHEET_KEY).agg(
        F.max(width).alias("width"), F.count("*").alias("n_rows")
    )
    rows_by_width = dict(sheets.groupBy("width").sum("n_rows").collect())
    widths = range(max(rows_by_width, default=0) + 1)
    file_counts = [
        rows_by_width.get(w, 0) * (w + len(ROW_KEY)) // CELLS_PER_FILE + 1
        for w in widths
    ]
    letters = [column_number_to_letters(number) for number in widths[1:]]

    def write_file(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        n_columns, file_no = (scalar.as_py() for scalar in key)
        rows = rows.sort_by([(name, "ascending") for name in ROW_KEY])
        columns = {name: rows[name] for name in ROW_KEY}
        for i, letter in enumerate(letters[:n_columns]):
            cell = pc.list_slice(rows["cells"], i, i + 1, return_fixed_size_list=True)
            columns[letter] = pc.list_flatten(cell)
        filename = f"width-{n_columns}-{file_no}.parquet"
        with create_file(f"{root}/{filename}") as stream:
            pq.write_table(pa.table(columns), stream, row_group_size=ROWS_PER_ROW_GROUP)
        index = rows.group_by(list(SHEET_KEY)).aggregate([])
        return index.append_column("file", pa.repeat(filename, len(index)))

    file_no = F.pmod(
        F.xxhash64(*SHEET_KEY, position_bucket()), F.get(F.lit(file_counts), "width")
    )
    return (
        with_group_aggregates(dumps, SHEET_KEY, {"width": (F.max, width)})
        .withColumn("file_no", file_no)
        .groupBy("width", "file_no")
        .applyInArrow(write_file, "filepath string, sheet string, file string")
    )
