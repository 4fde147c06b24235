"""Tests for invariants shared by all named queries."""

import pytest

from sheetmill.plans.catalog import get_named_queries
from sheetmill.plans.payroll import payroll_row_count
from sheetmill.schemas import TABLE_SCHEMAS
from tests.support.comparing import to_tuples
from tests.support.prefetch import prefetch_queries
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
    yield from prefetch_queries(spark, empty_dir, get_named_queries().values())


@pytest.mark.parametrize("query", get_named_queries().values())
def test_empty_input_returns_empty_result(result_of, query):
    assert to_tuples(result_of(query)) == ([(0,)] if query is payroll_row_count else [])
