"""Column expressions shared by the corpus operators. None of them uses a Python UDF."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def row_seed(seed: int) -> Column:
    """Return a seeded 64-bit hash of a row's ``doc_id``, or of its text if the id is null."""
    return F.xxhash64(F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often or wherever it is referenced.

    Spark otherwise re-evaluates an expression inside an array function's lambda for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a cumulative sum.

    Uses the Hillis-Steele algorithm, which doubles the stride in each round. Appending to the
    result one element at a time would be quadratic.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        rounds = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(
            F.transform(rounds, lambda n: F.pow(2, n).cast("int")), items, scan_step
        )

    return let(values, scan)
