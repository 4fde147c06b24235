"""Map the columns of headerless sheets to fields, using a model trained on sheets with headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.layouts import HEADER_NAMES
from sheetmill.models.column_profiles import VALUE_KINDS, profile_columns
from sheetmill.models.trees import train_and_save
from sheetmill.schemas import SHEET_KEY
from sheetmill.storage.scratch import checkpoint
from sheetmill.storage.store import TableStore

TREE_DEPTH = 8
OTHER_LABEL = "other"
# Sheets whose names end with one of these suffixes are held out for testing.
HELD_OUT_SUFFIXES = ("0", "5")


def column_features() -> Column:
    """Discretize a column's profile into an integer feature array; -1 marks a missing value."""
    features = [
        *[
            f"try_divide(4 * kind_counts[{kind}], n_values)"
            for kind in range(len(VALUE_KINDS))
        ],
        "try_divide(4 * n_values, n_data_rows)",
        "least(kind_place, 4)",
        "least(kind_columns, 4)",
        "log2(1 + mean_length)",
        "2 * magnitude",
        "log10(1 + spread)",
        "int(drift < spread / 2)",
    ]
    return F.array(
        *[F.expr(f"coalesce(try_cast(round({f}) AS int), -1)") for f in features]
    )


def infer_column_fields(dumps: DataFrame, output: str) -> DataFrame:
    """Train and save a column classifier, then predict a header name or 'other' for each column."""
    header_name = F.col("header_name")
    examples = checkpoint(
        profile_columns(dumps).select(
            *SHEET_KEY,
            "column_no",
            "has_header",
            column_features().alias("features"),
            F.when(header_name.isin(*HEADER_NAMES), header_name)
            .otherwise(OTHER_LABEL)
            .alias("label"),
            F.right("sheet", F.lit(1)).isin(*HELD_OUT_SUFFIXES).alias("held_out"),
        )
    )
    with TableStore(dumps.sparkSession, output).begin() as txn:
        model = train_and_save(txn, examples.filter("has_header"), TREE_DEPTH)
    predicted_field = F.coalesce("predicted", F.lit(OTHER_LABEL)).alias(
        "predicted_field"
    )
    return model.predict(examples).select(
        *SHEET_KEY, "column_no", predicted_field, "held_out"
    )
