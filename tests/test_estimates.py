"""Tests for approximate aggregates and sampling against exact results and error bounds."""

import math
from collections import Counter

import pytest

from sheetmill.operators.sampling import sample_workbooks
from sheetmill.plans import audits, ledger
from sheetmill.plans.shared_sql import (
    HAS_STANDARD_NAME,
    LAYOUTS,
    PERSON_KEY,
    number,
    period_columns,
)
from sheetmill.schemas import CELL_COLUMNS, LEDGER_COLUMNS
from sheetmill.sources.tables import read_table
from tests.support.comparing import assert_same_rows, to_tuples, run_duckdb_query
from tests.support.tables import read_rows, write_tables


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def ledger_dir(request, awkward_dir, tmp_path_factory):
    """Return the edge-case ledger, or one with groups too large for the sketches to be exact."""
    if request.param == "awkward":
        return awkward_dir
    template = next(
        row for row in read_rows(awkward_dir, "pay_ledger") if row["work_date"]
    )
    rows = [
        {
            **template,
            "filepath": f"{n % 40}.xlsx",
            "last_name": str(n),
            "hourly_rate": str(n * n),
        }
        for n in range(40_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), pay_ledger=rows + rows[:500]
    )


def test_approx_distinct_people_is_within_five_percent(spark, ledger_dir):
    sql = f"""
        SELECT unit, pay_year, fortnight, count(*), count(DISTINCT ({PERSON_KEY}))
        FROM (SELECT *, {period_columns()} FROM pay_ledger) LEFT JOIN {LAYOUTS} ON {HAS_STANDARD_NAME}
        WHERE work_date IS NOT NULL GROUP BY unit, pay_year, ROLLUP (fortnight)
    """
    exact_counts = {
        row[:-1]: row[-1] for row in to_tuples(run_duckdb_query(ledger_dir, sql))
    }
    estimates = to_tuples(ledger.approx_people_per_period(spark, ledger_dir))
    assert_same_rows([row[:-1] for row in estimates], exact_counts)
    for row in estimates:
        assert row[-1] == pytest.approx(exact_counts[row[:-1]], rel=0.05)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, ledger_dir):
    sql = f"""
        SELECT job_position, emp_type, count(*), list(rate)
        FROM (SELECT *, {number("hourly_rate")} AS rate FROM pay_ledger)
        WHERE rate IS NOT NULL GROUP BY ALL
    """
    rates_by_group = {
        row[:3]: row[3] for row in to_tuples(run_duckdb_query(ledger_dir, sql))
    }
    estimates = to_tuples(ledger.approx_rate_quantiles(spark, ledger_dir))
    assert_same_rows([row[:3] for row in estimates], rates_by_group)
    for row in estimates:
        rates = rates_by_group[row[:3]]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            assert estimate in rates
            assert (
                sum(rate < estimate for rate in rates)
                <= (quantile + 0.005) * len(rates) + 1
            )
            assert (
                sum(rate <= estimate for rate in rates)
                >= (quantile - 0.005) * len(rates) - 1
            )


@pytest.mark.parametrize("batch_rows", [7, 900, 10_000])
def test_finds_frequent_values_for_any_batch_size(spark, data_dir, batch_rows):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, batch_rows)
    try:
        result = to_tuples(audits.frequent_cell_values(spark, data_dir))
    finally:
        spark.conf.unset(conf_key)

    grid_rows = read_rows(data_dir, "sheet_rows")
    for column in CELL_COLUMNS:
        exact_counts = Counter(
            row[column] for row in grid_rows if row[column] is not None
        )
        max_error = exact_counts.total() / 400
        estimates = {value: counts for name, value, *counts in result if name == column}
        assert estimates.keys() >= {
            value for value, count in exact_counts.items() if count > 2 * max_error
        }
        for value, (count, n_filled) in estimates.items():
            assert n_filled == exact_counts.total()
            assert (
                exact_counts[value] >= max_error
                and 0 <= exact_counts[value] - count <= max_error
            )


def test_stratified_sample_is_complete_weighted_and_unbiased(spark, ledger_dir):
    population = {tuple(row.values()) for row in read_rows(ledger_dir, "pay_ledger")}
    stratum_sizes = Counter(row[0] for row in population)
    sample_sizes = {path: min(size, 25) for path, size in stratum_sizes.items()}
    sample = to_tuples(ledger.audit_sample(spark, ledger_dir))

    assert len({row[:-2] for row in sample} & population) == len(sample)
    assert Counter(row[0] for row in sample) == sample_sizes
    assert all(
        row[-2:]
        == (stratum_sizes[row[0]], stratum_sizes[row[0]] / sample_sizes[row[0]])
        for row in sample
    )

    name_index = LEDGER_COLUMNS.index("last_name")
    subgroup = {
        row
        for row in population
        if str(row[name_index]) < "2" or row[name_index] == "Lee"
    }
    expected = sum(sample_sizes[row[0]] / stratum_sizes[row[0]] for row in subgroup)
    assert abs(sum(row[:-2] in subgroup for row in sample) - expected) < 2 * math.sqrt(
        len(sample)
    )


def test_sample_depends_on_seed_not_partitioning_or_duplicates(spark, awkward_dir):
    ledger_df = read_table(spark, awkward_dir, "pay_ledger")
    sample = to_tuples(sample_workbooks(ledger_df))
    assert_same_rows(
        sample_workbooks(ledger_df.union(ledger_df).repartition(7)), sample
    )
    assert set(to_tuples(sample_workbooks(ledger_df, seed=1))) != set(sample)
