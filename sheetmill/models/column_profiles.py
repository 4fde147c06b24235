"""Profile the values in each column of a ragged sheet.

Statistics use only data rows, i.e. rows that contain an employment type. Header and junk rows are
excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.cells import is_employment_type
from sheetmill.functions.columns import first_match
from sheetmill.functions.numbers import to_number
from sheetmill.layouts import EMPLOYMENT_TYPES
from sheetmill.operators.templates import parse_header_names
from sheetmill.schemas import ROW_KEY, SHEET_KEY

# Date serials for the years 1927 to 2118. Other numbers are rarely dates in payroll data.
DATE_SERIAL_RANGE = (10_000, 80_000)

# Value kinds in order of precedence; the first match applies.
VALUE_KINDS = (
    "date",
    "integer",
    "decimal",
    "employment_type",
    "code",
    "words_with_comma",
    "words",
    "word",
    "text",
)


def _value_kind_index(text: Column, number: Column) -> Column:
    word_pattern = r"[\p{Lu}\p{Lo}][^ ,_0123456789]*+"
    conditions = [
        number.between(*DATE_SERIAL_RANGE),
        number % 1 == 0,
        number.isNotNull(),
        is_employment_type(text),
        text.rlike(r"\A[A-Z]++(?:_[A-Z]++)++\z"),
        text.rlike(rf"\A(?:{word_pattern} )*+{word_pattern}, "),
        text.rlike(rf"\A{word_pattern}(?: {word_pattern})++\z"),
        text.rlike(rf"\A{word_pattern}\z"),
        text.isNotNull(),
    ]
    return first_match(
        (condition, kind_no) for kind_no, condition in enumerate(conditions)
    )


def profile_columns(dumps: DataFrame) -> DataFrame:
    """Return one profile row per sheet and ``column_no`` with at least one non-null cell.

    ``kind`` is the column's most frequent value kind, or null if it has no values. ``kind_place``
    ranks the columns of the same kind from left to right or, for dates, latest first.
    ``header_name`` is the column's name in the sheet's first header row, if it ``has_header``.
    """
    rows = dumps.withColumn("names", parse_header_names())
    is_data = rows["names"].isNull() & F.arrays_overlap(
        "cells", F.lit(list(EMPLOYMENT_TYPES))
    )
    kind_counts = [
        F.expr(f"count_if(kind_no = {kind_no})") for kind_no in range(len(VALUE_KINDS))
    ]
    column_stats = (
        rows.select(*ROW_KEY, "cells", is_data.alias("is_data"))
        .select(*ROW_KEY, "is_data", F.posexplode("cells"))
        .filter("col IS NOT NULL")
        .withColumn("text", F.expr("if(is_data, col, NULL)"))
        .withColumn("number", to_number("text"))
        .withColumn("kind_no", _value_kind_index(F.col("text"), F.col("number")))
        .groupBy(*SHEET_KEY, F.expr("pos + 1").alias("column_no"))
        .agg(
            F.count("text").alias("n_values"),
            F.array(*kind_counts).alias("kind_counts"),
            F.expr("avg(length(text)) AS mean_length"),
            F.expr("avg(log1p(abs(number))) AS magnitude"),
            F.expr("stddev_pop(number) AS spread"),
            F.expr("stddev_pop(number - row_num) AS drift"),
        )
    )
    top_kind_index = F.expr(
        "int(array_position(kind_counts, array_max(kind_counts))) - 1"
    )
    profiles = column_stats.withColumn(
        "kind",
        F.when(
            column_stats["n_values"] > 0,
            F.get(F.lit(list(VALUE_KINDS)), top_kind_index),
        ),
    )
    kind_window = Window.partitionBy(*SHEET_KEY, "kind")
    recency = F.expr("if(kind = 'date', round(magnitude, 9), NULL)")
    headers = (
        rows.filter("names IS NOT NULL")
        .groupBy(*SHEET_KEY)
        .agg(F.expr("min_by(names, row_num) names"))
    )
    return (
        profiles.withColumn(
            "n_data_rows", F.max("n_values").over(Window.partitionBy(*SHEET_KEY))
        )
        .withColumn(
            "kind_place",
            F.row_number().over(kind_window.orderBy(-recency, "column_no")),
        )
        .withColumn("kind_columns", F.count("*").over(kind_window))
        .join(headers, list(SHEET_KEY), "left")
        .withColumn("has_header", F.isnotnull("names"))
        .withColumn("header_name", F.expr("get(names, column_no - 1)"))
        .drop("names")
    )
