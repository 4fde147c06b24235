"""Roster categories and their code lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.columns import concat_matching_names, row_hash
from sheetmill.functions.json_objects import set_members
from sheetmill.layouts import printed_name
from sheetmill.schemas import CATEGORIES, TABLE_SCHEMAS

DEFAULT_SEED = 42

# Labels for each category, ordered by code. Codes start at 1.
STANDARD_LABELS = {
    "department": ("ENGINEERING", "SALES", "MARKETING", "FINANCE", "HUMAN_RESOURCES"),
    "unit": ("BRISBANE", "SYDNEY", "MELBOURNE"),
    "emp_type": ("FULL_TIME", "PART_TIME", "CASUAL", "CONTRACT", "TEMPORARY"),
    "job_position": (
        "SOFTWARE_ENGINEER",
        "SALES_REPRESENTATIVE",
        "MARKETING_SPECIALIST",
        "FINANCIAL_ANALYST",
        "HR_COORDINATOR",
        "PRODUCT_MANAGER",
        "DATA_SCIENTIST",
        "CUSTOMER_SUPPORT",
        "OPERATIONS_MANAGER",
        "SENIOR_DEVELOPER",
    ),
}


def build_standard_codes(spark: SparkSession) -> DataFrame:
    """Build the default code lookup table for sites that do not provide their own."""
    rows = [
        (category, code_no, label)
        for category, labels in STANDARD_LABELS.items()
        for code_no, label in enumerate(labels, 1)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["code_labels"])


def look_up_codes(roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Look up each spell's codes, listing categories with no match in ``unknown_fields``."""
    by_label = (
        codes.groupBy("code_label").pivot("category", list(CATEGORIES)).min("code_no")
    )
    joined = roster.select("spell_id", *CATEGORIES)
    for name in CATEGORIES:
        lookup = by_label.select("code_label", name).toDF(name, f"{name}_code")
        joined = joined.join(lookup, name, "left")
    unknown = {
        name: F.expr(f"{name} IS NOT NULL AND {name}_code IS NULL")
        for name in CATEGORIES
    }
    return joined.select(
        "spell_id",
        *[f"{name}_code" for name in CATEGORIES],
        concat_matching_names(unknown).alias("unknown_fields"),
    )


def assign_random_categories(
    lines: DataFrame, codes: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each parsed roster line a random label per category, also set in ``enriched_line``.

    Labels are sampled by hashing the seed, category and line id, so sampling is uniform over the
    codes and deterministic across runs and task retries.
    """
    labels_by_category = codes.agg(
        F.struct(
            *[
                F.expr(
                    f"collect_set(struct(code_no, code_label)) FILTER (WHERE category = '{c}')"
                )
                .transform(F.sort_array)["code_label"]
                .alias(c)
                for c in CATEGORIES
            ]
        )
    )
    sampled_labels = {}
    for name in CATEGORIES:
        labels = F.col("labels")[name]
        index = F.pmod(
            row_hash(seed, F.lit(name), "line_id"), F.nullifzero(F.size(labels))
        )
        sampled_labels[name] = F.get(labels, index.cast("int"))
    json_members = {printed_name(name): F.col(name) for name in CATEGORIES}
    return (
        lines.withColumn("labels", labels_by_category.scalar())
        .withColumns(sampled_labels)
        .withColumn("enriched_line", set_members("line_text", "members", json_members))
        .drop("labels")
    )
