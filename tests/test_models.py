"""Tests for the ML models, evaluated on held-out data."""

import math
from collections import Counter
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel

from sheetmill.layouts import LAYOUTS, HEADER_NAMES, printed_name
from sheetmill.models.column_fields import infer_column_fields
from sheetmill.models.layout_discovery import discover_layouts
from sheetmill.models.row_kinds import classify_row_kinds
from sheetmill.models.trees import ACCURACY, MODEL
from sheetmill.models.wages import impute_wages
from sheetmill.operators.templates import normalise_by_registry
from sheetmill.plans import learning
from sheetmill.schemas import CELL_COLUMNS
from sheetmill.sources.tables import read_table
from sheetmill.storage.store import TableStore
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.tables import make_df, read_rows, get_sample_dir, make_sheet_rows


@pytest.fixture(scope="module")
def training_dir() -> str:
    """Return the directory of a sample dataset large enough for training."""
    return get_sample_dir("sf0.01")


def test_row_classifier_is_accurate_without_label_leakage(spark, training_dir, output):
    result = to_tuples(learning.row_kind_classifier(spark, training_dir))
    predictions = {row[:3]: row[3] for row in result}
    assert len(result) == len(predictions) == len(read_rows(training_dir, "sheet_rows"))
    assert all(0 <= row[4] <= 1 for row in result)

    labels = read_rows(training_dir, "row_labels")
    holdout_pairs = [
        (kind, predictions.get(tuple(row_key)))
        for *row_key, kind, held_out in map(dict.values, labels)
        if held_out
    ]
    for kind in ("header", "data", "junk"):
        assert (
            mean(
                prediction == kind
                for label, prediction in holdout_pairs
                if prediction and label == kind
            )
            > 0.9
        )

    corrupted_labels = [
        row | {"row_kind": "spoiled"} if row["held_out"] else row for row in labels
    ]
    grid_df = read_table(spark, training_dir, "sheet_rows").repartition(5)
    assert_same_rows(
        classify_row_kinds(
            grid_df, make_df(spark, "row_labels", corrupted_labels), output
        ),
        result,
    )
    accuracy_df = TableStore(spark, output).read(ACCURACY)
    assert to_tuples(accuracy_df.select("label", "accuracy")) == [("spoiled", 0)]


@pytest.mark.parametrize(
    ("n_labels", "expected"), [(0, (None, None)), (1, ("junk", 1.0))]
)
def test_row_classifier_handles_zero_or_one_training_row(
    spark, output, n_labels, expected
):
    rows = make_sheet_rows([["1", "c0ffee"], []])
    labels = [row | {"row_kind": "junk", "held_out": False} for row in rows[:n_labels]]
    grid, labels = make_df(spark, "sheet_rows", rows), make_df(
        spark, "row_labels", labels
    )
    assert [row[3:] for row in to_tuples(classify_row_kinds(grid, labels, output))] == [
        expected
    ] * 2


def test_infers_column_fields_without_held_out_headers(spark, training_dir, output):
    dumps = sorted(
        read_rows(training_dir, "sheet_dumps"), key=lambda row: row["row_num"]
    )
    non_empty_columns, labels, rows_without_headers = set(), {}, []
    for row in dumps:
        filepath, sheet, _, cells = row.values()
        cells_by_column = {
            (filepath, sheet, n): c for n, c in enumerate(cells, 1) if c is not None
        }
        non_empty_columns |= cells_by_column.keys()
        normalised_cells = {
            column: text.strip().lower().replace(" ", "_")
            for column, text in cells_by_column.items()
        }
        if {"date", "emp_type"} <= set(normalised_cells.values()) and sheet[-1] in "05":
            labels = normalised_cells | labels
        else:
            rows_without_headers.append(row)

    result = to_tuples(learning.column_field_inference(spark, training_dir))
    assert_same_rows([row[:3] for row in result], non_empty_columns)
    assert all(held_out == (sheet[-1] in "05") for _, sheet, _, _, held_out in result)
    headerless_result = to_tuples(
        infer_column_fields(make_df(spark, "sheet_dumps", rows_without_headers), output)
    )
    assert set(headerless_result) <= set(result)
    is_correct = [
        row[3] == labels[row[:3]]
        for row in headerless_result
        if labels.get(row[:3]) in HEADER_NAMES
    ]
    assert len(is_correct) >= 50 and mean(is_correct) > 0.9


def test_wage_model_beats_median_baseline_without_label_leakage(
    spark, training_dir, output
):
    roster = read_rows(training_dir, "roster")
    wages = {row["spell_id"]: row["wage"] for row in roster if (row["wage"] or 0) > 0}
    result = to_tuples(learning.wage_imputation(spark, training_dir))
    predictions = {row[0]: row[3] for row in result}

    median_wage = median(wage for spell_id, wage in wages.items() if spell_id % 5)
    holdout_pairs = [
        (wage, predictions[spell_id])
        for spell_id, wage in wages.items()
        if spell_id % 5 == 0
    ]
    baseline_mape = mean(abs(median_wage - wage) / wage for wage, _ in holdout_pairs)
    assert (
        mean(abs(prediction - wage) / wage for wage, prediction in holdout_pairs)
        < baseline_mape / 2.5
    )

    corrupted_roster = [
        row if row["spell_id"] % 5 else row | {"wage": 1.0} for row in roster
    ]
    rerun_df = impute_wages(
        make_df(spark, "roster", corrupted_roster).repartition(5), output
    )
    assert_same_rows(rerun_df.select("spell_id", "predicted_wage"), predictions.items())
    assert PipelineModel.load(
        f"{TableStore(spark, output).folder(MODEL)}/pipeline"
    ).stages


def test_imputes_all_missing_or_invalid_wages(spark, awkward_dir):
    wages = {row["spell_id"]: row["wage"] for row in read_rows(awkward_dir, "roster")}
    result = to_tuples(learning.wage_imputation(spark, awkward_dir))
    assert len(result) == len(wages)
    for spell_id, held_out, imputed, predicted_wage, filled_wage in result:
        assert held_out == (spell_id % 5 == 0) and 0 < predicted_wage < math.inf
        assert imputed != (0 < (wages[spell_id] or 0) < math.inf)
        assert filled_wage == (predicted_wage if imputed else wages[spell_id])


def test_single_training_wage_is_predicted_for_all_rows(spark, output):
    roster_df = make_df(
        spark, "roster", [{"spell_id": 1, "wage": 50_000.0}, {"spell_id": 2}]
    )
    assert_same_rows(
        impute_wages(roster_df, output).select("filled_wage"), [(50_000.0,)] * 2
    )


def test_wage_model_uses_rare_category_of_high_cardinality_feature(spark, output):
    common_spells = [
        {"job_position": f"JOB_{n % 600}", "wage": 50_000.0} for n in range(1_800)
    ]
    spells = [
        *common_spells,
        {"job_position": "CHIEF", "wage": 400_000.0},
        {"job_position": "CHIEF"},
    ]
    roster_df = make_df(
        spark, "roster", [{"spell_id": 5 * n + 1} | s for n, s in enumerate(spells)]
    )
    ((filled_wage,),) = to_tuples(
        impute_wages(roster_df, output).filter("imputed").select("filled_wage")
    )
    assert filled_wage == pytest.approx(400_000, rel=0.1)


def test_two_word_surnames_do_not_create_new_layout(spark, sample_dir):
    cell_rows = [
        [
            "Anna",
            "De Vries",
            "30000",
            f"{n}",
            "44000",
            f"4500{n}",
            "HR_CLERK",
            "CASUAL",
            "31.25",
        ]
        for n in range(1, 9)
    ]
    rows = [
        row
        for n in range(6)
        for row in make_sheet_rows([LAYOUTS[2].headers] * (n % 2) + cell_rows, f"{n}")
    ]
    dumps_df = make_df(
        spark,
        "sheet_dumps",
        [row | {"cells": [*map(row.get, CELL_COLUMNS)]} for row in rows],
    )
    layouts_df = discover_layouts(
        dumps_df, read_table(spark, sample_dir, "sheet_layouts")
    )
    assert (
        to_tuples(layouts_df.select("status", "layout", "n_sheets"))
        == [("registered", 3, 6)] * 9
    )


def test_proposed_layout_can_normalise_its_sheets(spark, sample_dir):
    unregistered_fields = (
        "emp_type",
        "last_name",
        "first_name",
        "work_date",
        "hourly_rate",
        "dob",
    )
    templates = (
        [LAYOUTS[0].fields] * 2
        + [unregistered_fields] * 3
        + [("first_last", "emp_type")]
    )
    rows = []
    for sheet_index, fields in enumerate(templates):
        cell_rows = [[printed_name(field) for field in fields]] if sheet_index else []
        for n in range(1, 9):
            values = {
                "row_id": n,
                "first_name": "Ann",
                "last_name": "Lee",
                "first_last": "Ann Lee",
                "last_comma_first": "Lee, Ann",
                "dob": 30000,
                "emp_start": 44000,
                "work_date": 45000 + n,
                "emp_type": "CASUAL",
                "hourly_rate": 31.25,
                "job_position": "HR_CLERK",
            }
            cell_rows.append([str(values[field]) for field in fields])
        rows += make_sheet_rows(cell_rows, f"{sheet_index}.xlsx")
    dumps_df = make_df(
        spark,
        "sheet_dumps",
        [row | {"cells": [*map(row.get, CELL_COLUMNS)]} for row in rows],
    )

    layouts_df = discover_layouts(
        dumps_df, read_table(spark, sample_dir, "sheet_layouts")
    )
    assert Counter(
        to_tuples(layouts_df.select("status", "layout", "n_sheets", "header_agreement"))
    ) == {
        ("registered", 1, 2, 1.0): 8,
        ("proposed", 6, 3, 1.0): 6,
        ("unclear", None, 1, None): 2,
    }
    proposed_df = layouts_df.filter("status = 'proposed'")
    records_df = normalise_by_registry(make_df(spark, "sheet_rows", rows), proposed_df)
    assert (
        to_tuples(records_df.select("first_name", "last_name")) == [("Ann", "Lee")] * 24
    )


@pytest.mark.parametrize(
    "query", [learning.column_field_inference, learning.layout_discovery]
)
def test_results_are_deterministic_on_edge_case_sheets(spark, awkward_dir, query):
    first_run = to_tuples(query(spark, awkward_dir))
    assert first_run
    assert_same_rows(query(spark, awkward_dir), first_run)
