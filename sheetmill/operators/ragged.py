"""Structural analysis of sheets stored as one variable-length ``cells`` array per row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.addresses import column_letters
from sheetmill.operators.components import with_component
from sheetmill.operators.partitioning import position_bucket
from sheetmill.schemas import ROW_KEY, SHEET_KEY
from sheetmill.storage.scratch import checkpoint


def profile_column_usage(ragged_df: DataFrame) -> DataFrame:
    """Count, per column letter, the sheets spanning it, its non-null cells and distinct values."""
    sheet_columns = (
        ragged_df.groupBy(*SHEET_KEY)
        .agg(F.max(F.size("cells")).alias("width"))
        .filter("width > 0")
        .selectExpr("explode(sequence(1, width)) AS column_no", "NULL AS n_cells")
    )
    value_counts = (
        ragged_df.select(F.posexplode("cells"))
        .filter("col IS NOT NULL")
        .groupBy("pos", "col")
        .count()
        .selectExpr("pos + 1 AS column_no", "count AS n_cells")
    )
    return (
        sheet_columns.unionByName(value_counts)
        .groupBy("column_no")
        .agg(
            column_letters("column_no").alias("column_letter"),
            F.expr("count_if(n_cells IS NULL) AS n_sheets"),
            F.expr("coalesce(sum(n_cells), 0) AS n_filled"),
            F.expr("count(n_cells) AS n_distinct"),
        )
    )


def find_blocks(ragged_df: DataFrame) -> DataFrame:
    """Find the 4-connected blocks of non-null cells, with their bounding boxes and cell counts.

    Cells are first merged into rectangles, which serve as the graph nodes; a regular table has
    very few of them. ``anchor_column`` is the leftmost column in a block's top row.
    """
    rectangles = checkpoint(
        _build_rectangles(ragged_df).withColumn("node", F.monotonically_increasing_id())
    )
    explode_columns = "explode(sequence(left_column, right_column)) AS column_no"
    cells_below = rectangles.selectExpr(
        *SHEET_KEY, "bottom_row + 1 AS row_num", explode_columns, "node"
    )
    top_cells = rectangles.selectExpr(
        *SHEET_KEY, "top_row AS row_num", explode_columns, "node AS other"
    )
    edges = cells_below.join(top_cells, [*ROW_KEY, "column_no"]).select("node", "other")
    return (
        with_component(rectangles, "node", edges)
        .groupBy(*SHEET_KEY, "component")
        .agg(
            F.min("top_row").alias("top_row"),
            F.expr("min(struct(top_row, left_column)).left_column AS anchor_column"),
            F.max("bottom_row").alias("bottom_row"),
            F.min("left_column").alias("left_column"),
            F.max("right_column").alias("right_column"),
            F.expr(
                "sum((bottom_row - top_row + 1) * (right_column - left_column + 1)) AS n_cells"
            ),
        )
        .drop("component")
    )


def _build_rectangles(ragged_df: DataFrame) -> DataFrame:
    """Merge runs of non-null cells that span the same columns in consecutive rows of a bucket."""
    # Zero-based column indices at which a row changes from null to non-null or vice versa.
    transitions_sql = """
        filter(
            sequence(0, size(cells)), n -> isnull(get(cells, n - 1)) != isnull(get(cells, n))
        ) AS turns
    """
    runs = (
        ragged_df.selectExpr(*ROW_KEY, transitions_sql)
        .selectExpr("*", "posexplode_outer(turns)")
        .filter("pos % 2 = 0")
        .selectExpr(
            *ROW_KEY, "col + 1 AS left_column", "turns[pos + 1] AS right_column"
        )
        .withColumn("band", position_bucket())
    )
    group_cols = [*SHEET_KEY, "band", "left_column", "right_column"]
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy("row_num"))
    return (
        runs.withColumn("rows_skipped", runs["row_num"] - row_number)
        .groupBy(*group_cols, "rows_skipped")
        .agg(F.min("row_num").alias("top_row"), F.max("row_num").alias("bottom_row"))
        .drop("band", "rows_skipped")
    )
