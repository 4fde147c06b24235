"""Tests that skewed keys are spread across partitions and query plans avoid unnecessary work."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.operators import partitioning, ranking
from sheetmill.operators.records import normalise
from sheetmill.plans import audits, ledger, payroll, roster
from sheetmill.sources.tables import read_table
from tests.support.comparing import to_tuples

pytestmark = pytest.mark.usefixtures("at_scale")

N_ROWS = 600


@pytest.fixture
def one_sheet(spark):
    return spark.range(1, N_ROWS + 1, numPartitions=6).selectExpr(
        "string(sign(id)) AS sheet", "id AS row_num"
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def assert_partitions_balanced(df: DataFrame) -> None:
    partition_ids = [
        row[-1] for row in to_tuples(df.withColumn("task", F.spark_partition_id()))
    ]
    assert max(map(partition_ids.count, set(partition_ids))) <= 0.6 * len(partition_ids)


def test_group_aggregates_handle_skewed_key(one_sheet):
    df = partitioning.with_group_aggregates(
        one_sheet, ["sheet"], {"last": (F.max, "row_num")}
    )
    assert_partitions_balanced(df)
    assert to_tuples(df.groupBy("last").count()) == [(N_ROWS, N_ROWS)]


def test_running_aggregates_handle_skewed_key(one_sheet):
    df = partitioning.with_running_aggregates(
        one_sheet, ["sheet"], "row_num", {"total": (F.sum, "row_num")}
    )
    assert_partitions_balanced(df)
    assert df.filter("total = row_num * (row_num + 1) / 2").count() == N_ROWS


def test_row_numbering_handles_skewed_key(one_sheet):
    df = ranking.number_rows_by_group(one_sheet, ["sheet"], ["row_num"], "number")
    assert_partitions_balanced(df)
    assert df.filter("number = row_num").count() == N_ROWS


def test_ranking_handles_all_rows_tied(one_sheet):
    df = ranking.rank_rows(one_sheet, ["sheet"], "rank")
    assert_partitions_balanced(df)
    assert df.filter("rank = 1").count() == N_ROWS


def test_ties_and_weights_carry_across_partition_boundaries(one_sheet):
    df = one_sheet.withColumn("tie", F.expr("nullif((row_num - 1) div 250, 2)"))
    ranked_df = ranking.rank_rows(df, ["tie"], "rank")
    assert sorted(to_tuples(ranked_df.groupBy("rank").count())) == [
        (1, 250),
        (251, 250),
        (501, 100),
    ]
    numbered_df = ranking.number_rows_by_group(
        df, ["tie"], ["row_num"], "number", weight=F.lit(3)
    )
    assert numbered_df.filter("number = (row_num - 1) % 250 * 3 + 1").count() == N_ROWS


@pytest.mark.parametrize("query", [audits.sheet_row_accounting, audits.rule_set_diff])
def test_audits_classify_grid_once(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count("FileScan") == 2


def test_many_to_many_join_handles_skewed_key(one_sheet):
    left_df = one_sheet.filter("row_num <= 5").withColumnRenamed("row_num", "left_num")
    joined_df = partitioning.join_many_to_many(left_df, one_sheet, ["sheet"])
    assert_partitions_balanced(joined_df)
    assert joined_df.count() == joined_df.distinct().count() == 5 * N_ROWS


def test_partition_count_scales_with_input_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    assert (
        partitioning.choose_partition_count(session.range(10))
        == spark.sparkContext.defaultParallelism
    )
    assert partitioning.choose_partition_count(session.range(10**12)) == 2000


def test_normalise_avoids_python_udfs_and_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(normalise(read_table(spark, sample_dir, "sheet_rows")))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert not re.search("Python|Arrow|SinglePartition|Broadcast|Cartesian", plan)


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (payroll.header_detect, 0),
        (audits.file_name_parse, 1),
        (audits.missing_sheets, 2),
        (ledger.ledger_keep_first, 1),
        (ledger.rate_history, 2),
        (roster.spells_to_days, 1),
        (roster.wage_cost_rollup, 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_joins(
    spark, sample_dir, plan_of, query, n_shuffles
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("Exchange") == n_shuffles and "Join" not in plan


def test_unused_columns_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(audits.file_name_parse(spark, sample_dir))
    assert "ReadSchema: struct<filepath:string,sheet:string>" in plan
