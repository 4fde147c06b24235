"""Tests for the quality rule ledger, filter policies and rule ablation."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetmill.llm import rules
from sheetmill.llm.queries import quality_rules
from sheetmill.llm.queries_sql import RULE_LEDGER_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_extra_columns,
    generate_text,
    uses_python_udf,
    words,
)
from tests.support.comparing import assert_same_rows


def reference_text_metrics(text: str) -> tuple:
    all_words = words(text)
    windows = [tuple(all_words[i : i + 8]) for i in range(len(all_words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + n
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for n in range(8)
    }
    lines = [line for line in text.split("\n") if words(line)]
    return (
        len(all_words),
        sum(map(len, all_words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(all_words) < 20 or 100 * len(repeated_positions) > 30 * len(all_words),
    )


def test_text_metrics_match_brute_force(corpus):
    rng = random.Random(3)
    fragments = ["a ", "a\n", "<é😀> ", "b\r\n", " \n"]
    texts = [
        "".join(rng.choices(fragments, k=n)) for n in range(0, 200, 2)
    ] + EDGE_CASE_TEXTS
    texts += [
        "x " * 8,
        "x " * 9,
        "same\n" * 30_000,
        generate_text(1, 30_000) + generate_text(1, 50),
    ]
    corpus.documents(texts)
    actual = {row.doc_id: row[1:7] for row in corpus.run(quality_rules)}
    assert actual == {
        doc_id: reference_text_metrics(text or "") for doc_id, text in enumerate(texts)
    }


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(RULE_LEDGER_SQL).to_arrow_table()
    assert_same_rows(quality_rules(spark, sample_dir), expected)


def test_each_rule_violation_sets_its_own_bit(corpus):
    clean_text = generate_text(1, 60)
    expected = {
        clean_text: [],
        generate_text(1, 19): ["too_short"],
        None: ["too_short"],
        f"{clean_text} {clean_text}".replace("\n", " "): ["repetitive"],
        clean_text.replace(" ", "# "): ["symbol_heavy"],
        clean_text.replace(" ", "wordwordwordword "): ["odd_words"],
        clean_text + "\nMore" * 8: ["repeated_lines"],
        clean_text.upper(): ["shouting"],
        " ".join(map(str, range(100, 160))): ["few_letters"],
    }
    docs = corpus.documents([*expected, clean_text]).withColumn(
        "n_words", F.lit("stale")
    )
    policy_columns = {
        "old": rules.BASE_POLICY.keeps(),
        "new": rules.CURRENT_POLICY.keeps(),
    }
    ledger = rules.with_rule_ledger(docs).withColumns(policy_columns)
    rows = ledger.collect()
    assert (
        len(rows) == len(expected) + 1
        and preserves_extra_columns(rows)
        and not uses_python_udf(ledger)
    )
    for row in rows:
        failed = [rule.name for rule in rules.RULES if row.failed_rules >> rule.bit & 1]
        assert failed == expected[row.text]
        assert (row.old, row.new) == (
            failed not in (["too_short"], ["repetitive"]),
            not failed,
        )


def test_ablation_requires_only_stored_ledger(corpus):
    ledger = corpus.table(
        "ledger",
        failed_rules=pa.array([0b000, 0b001, 0b011, 0b110, 0b110]),
        n_words=pa.array([100, 5, 10, 40, 50]),
    )
    extended_policy = rules.Policy(7, rules.RULES[:4])
    assert sorted(
        map(
            tuple,
            rules.ablate_rules(ledger, [rules.BASE_POLICY, extended_policy]).collect(),
        )
    ) == [
        (1, "repetitive", 3, 2, 90, 0, 0b001),
        (1, "too_short", 2, 1, 5, 0, 0b010),
        (7, "odd_words", 0, 0, 0, None, None),
        (7, "repetitive", 3, 0, 0, 0, 0b101),
        (7, "symbol_heavy", 2, 0, 0, 0b010, 0b010),
        (7, "too_short", 2, 1, 5, 0, 0b010),
    ]
    with pytest.raises(ValueError, match="bit of its own"):
        rules.with_rule_ledger(
            ledger, [rules.TOO_SHORT, rules.Rule(0, "other", "true")]
        )
