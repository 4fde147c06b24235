"""Infer the templates of unrecognized sheets as candidates for the layout registry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.columns import switch
from sheetmill.layouts import FIRST_LAST, LAST_COMMA_FIRST, printed_name
from sheetmill.models.column_profiles import profile_columns
from sheetmill.operators.partitioning import null_safe_join
from sheetmill.operators.ranking import number_rows
from sheetmill.operators.templates import TEMPLATE_FIELDS, get_registered_headers
from sheetmill.schemas import FIELDS, SHEET_KEY
from sheetmill.storage.scratch import checkpoint

# Predicates that infer a column's field from its values alone. The leftmost match is used.
_VALUE_CONDITIONS = {
    "row_id": "kind = 'integer' AND drift <= spread / 2",
    "first_name": "kind = 'word' AND kind_place = 1 AND kind_columns > 1",
    "last_name": "kind = 'word' AND kind_place = 2",
    "dob": "kind = 'date' AND kind_place = kind_columns AND kind_place > 1",
    "emp_start": "kind = 'date' AND kind_place = 2 AND kind_columns > 2",
    "work_date": "kind = 'date' AND kind_place = 1",
    "emp_type": "kind = 'employment_type'",
    "hourly_rate": "kind = 'decimal' AND magnitude > log1p(10)",
    "job_position": "kind = 'code'",
    LAST_COMMA_FIRST: "kind = 'words_with_comma'",
    FIRST_LAST: "kind = 'words'",
}
_HEADER_CONDITIONS = {
    field: f"header_name = '{printed_name(field)}'" for field in TEMPLATE_FIELDS
}
_HEADER_CONDITIONS[LAST_COMMA_FIRST] += " AND kind = 'words_with_comma'"
_HEADER_CONDITIONS[FIRST_LAST] += " AND NOT kind <=> 'words_with_comma'"
# A template must have these fields to yield usable records.
_REQUIRED_FIELDS = ("work_date", "emp_type")


def discover_layouts(
    dumps: DataFrame, registry: DataFrame, min_sheets: int = 3
) -> DataFrame:
    """Cluster sheets by their field-to-column mapping and return each cluster as registry rows.

    The mapping comes from a sheet's header, or is inferred from its values if it has none. A
    cluster's ``status`` is 'registered' if a template has exactly the same mapping. It is
    'proposed' if it has at least ``min_sheets`` sheets, all required fields, and no column whose
    values contradict all of its headers; otherwise it is 'unclear'. Proposals get the next
    available ``layout`` numbers, largest cluster first. ``header_agreement`` is the fraction of the
    cluster's headers that agree with the field inferred from the column's values.
    """
    clusters = _cluster_sheets(_infer_last_name_columns(profile_columns(dumps)))
    registered_layouts = (
        get_registered_headers(registry)
        .groupBy("places")
        .agg(F.min("layout").alias("layout"))
    )
    is_usable = F.expr(
        " AND ".join(
            f"places[{TEMPLATE_FIELDS.index(f)}] > 0" for f in _REQUIRED_FIELDS
        )
    )
    is_usable &= F.expr(
        "n_headers = 0 OR array_min(zip_with(places, agreeing, (at, n) -> at IS NULL OR n > 0))"
    )
    status = (
        F.when(F.isnotnull("layout"), "registered")
        .when(is_usable & (clusters["n_sheets"] >= min_sheets), "proposed")
        .otherwise("unclear")
    )
    classified = null_safe_join(
        clusters, registered_layouts, ["places"], "left"
    ).withColumns({"status": status, "smallness": -clusters["n_sheets"]})
    # Proposals sort first, so their cluster numbers serve as offsets from the highest layout number.
    numbered = number_rows(
        checkpoint(classified), ["status", "smallness", "places"], "cluster_no"
    )
    max_layout = registry.agg(F.coalesce(F.max("layout"), F.lit(0))).scalar()
    new_layout = F.when(F.col("status") == "proposed", max_layout + F.col("cluster_no"))
    field = F.get(F.lit(list(TEMPLATE_FIELDS)), "pos")
    return (
        numbered.selectExpr("*", "posexplode(places) AS (pos, column_no)")
        .filter("column_no IS NOT NULL")
        .select(
            "cluster_no",
            "status",
            F.coalesce("layout", new_layout.cast("int")).alias("layout"),
            "column_no",
            switch(field, {f: printed_name(f) for f in TEMPLATE_FIELDS}).alias(
                "header_text"
            ),
            field.alias("field_name"),
            "n_sheets",
            "n_data_rows",
            F.expr("try_divide(agreeing[pos], n_headers) AS header_agreement"),
            *[F.col(f"example.{name}").alias(f"example_{name}") for name in SHEET_KEY],
        )
    )


def _infer_last_name_columns(profiles: DataFrame) -> DataFrame:
    """Treat a multi-word column directly after the first single-word column as last names."""
    sheet_window = Window.partitionBy(*SHEET_KEY)
    first_word_column = F.min(F.expr("if(kind = 'word', column_no, NULL)")).over(
        sheet_window
    )
    is_last_name = (F.col("kind") == "words") & (
        F.col("column_no") == first_word_column + 1
    )
    kind_window = Window.partitionBy(*SHEET_KEY, "kind")
    is_word = F.col("kind") == "word"
    kind_rank = F.row_number().over(kind_window.orderBy("column_no"))
    return (
        profiles.withColumn(
            "kind", F.when(is_last_name, "word").otherwise(F.col("kind"))
        )
        .withColumn(
            "kind_place", F.when(is_word, kind_rank).otherwise(F.col("kind_place"))
        )
        .withColumn("kind_columns", F.count("*").over(kind_window))
    )


def _cluster_sheets(profiles: DataFrame) -> DataFrame:
    """Group sheets by ``places``, the array holding each field's column number."""

    def find_field_positions(conditions: dict[str, str]) -> Column:
        position_exprs = (
            f"min(if({conditions[field]}, column_no, NULL))"
            for field in TEMPLATE_FIELDS
        )
        return F.array(*map(F.expr, position_exprs))

    sheets = (
        profiles.groupBy(*SHEET_KEY, "has_header", "n_data_rows")
        .agg(
            find_field_positions(_VALUE_CONDITIONS).alias("guessed"),
            find_field_positions(_HEADER_CONDITIONS).alias("named"),
        )
        .filter("n_data_rows > 0")
        .withColumn("places", F.expr("if(has_header, named, guessed)"))
    )

    def header_matches_values(field_index: int) -> Column:
        # First and last names cannot be distinguished by their values, so accept either.
        name_indices = [FIELDS.index("first_name"), FIELDS.index("last_name")]
        inferred_positions = (
            sheets["guessed"][i]
            for i in (name_indices if field_index in name_indices else [field_index])
        )
        return sheets["named"][field_index].isin(*inferred_positions)

    return sheets.groupBy("places").agg(
        F.count("*").alias("n_sheets"),
        F.sum("n_data_rows").alias("n_data_rows"),
        F.count_if("has_header").alias("n_headers"),
        F.array(
            *[F.count_if(header_matches_values(i)) for i in range(len(TEMPLATE_FIELDS))]
        ).alias("agreeing"),
        F.min(F.struct(*SHEET_KEY)).alias("example"),
    )
