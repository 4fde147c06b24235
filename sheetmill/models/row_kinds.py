"""Classify rows as header, data, junk or blank using layout-independent features."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.layouts import EMPLOYMENT_TYPES
from sheetmill.models.trees import Classifier, train_and_save
from sheetmill.schemas import CELL_COLUMNS, ROW_KEY
from sheetmill.storage.scratch import checkpoint
from sheetmill.storage.store import TableStore

TREE_DEPTH = 5

# Classes of a cell's first character: digits (numbers), uppercase (names, codes), a-f (hex noise).
_FIRST_CHAR_CLASSES = (string.digits, string.ascii_uppercase, "abcdef")


def with_features(grid: DataFrame) -> DataFrame:
    """Add ``features``: cheap counts over a row's cells that do not depend on their order."""
    cells = F.array(*CELL_COLUMNS)
    first_chars = F.col("initials")
    n_non_empty = F.length(first_chars)
    char_class_counts = [
        n_non_empty - F.length(F.translate(first_chars, chars, ""))
        for chars in _FIRST_CHAR_CLASSES
    ]
    n_serial_like = F.expr(
        " + ".join(f"int(octet_length({cell}) <=> 5)" for cell in CELL_COLUMNS)
    )
    has_emp_type = (
        F.arrays_overlap(cells, F.lit(list(EMPLOYMENT_TYPES)))
        .eqNullSafe(True)
        .cast("int")
    )
    return grid.withColumn(
        "initials", F.concat_ws("", *[F.substring(cell, 1, 1) for cell in CELL_COLUMNS])
    ).withColumn(
        "features",
        F.array(n_non_empty, *char_class_counts, n_serial_like, has_emp_type),
    )


def classify_row_kinds(grid: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Train a classifier on the labelled rows, save it, and predict the kind of every row."""
    labelled = with_features(grid.join(labels, list(ROW_KEY)))
    examples = checkpoint(
        labelled.selectExpr("features", "row_kind AS label", "held_out")
    )
    with TableStore(grid.sparkSession, output).begin() as txn:
        return predict_row_kinds(grid, train_and_save(txn, examples, TREE_DEPTH))


def predict_row_kinds(grid: DataFrame, model: Classifier) -> DataFrame:
    """Return the ``predicted_kind`` and the model's ``confidence`` for every row of a grid."""
    scored = model.predict(with_features(grid))
    return scored.selectExpr(*ROW_KEY, "predicted AS predicted_kind", "confidence")
