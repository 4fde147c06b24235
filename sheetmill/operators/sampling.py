"""Reproducible random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.columns import row_hash
from sheetmill.operators.dedupe import keep_top_n
from sheetmill.schemas import LEDGER_COLUMNS


def sample_workbooks(
    ledger: DataFrame, sample_size: int = 25, seed: int = 42
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per workbook, weighted by the rows each represents.

    Selects the rows with the smallest hashes, independent of input order and partitioning.
    """
    distinct_rows = ledger.select(*LEDGER_COLUMNS).distinct()
    population_sizes = distinct_rows.groupBy("filepath").agg(
        F.count("*").alias("n_population")
    )
    return (
        keep_top_n(
            distinct_rows,
            ["filepath"],
            [row_hash(seed, *LEDGER_COLUMNS), *LEDGER_COLUMNS],
            sample_size,
        )
        .join(population_sizes, "filepath")
        .withColumn(
            "sample_weight",
            F.expr(f"n_population / least(n_population, {sample_size})"),
        )
    )
