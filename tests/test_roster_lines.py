"""Tests for parsing and enriching JSON lines, using Python's json module as the reference."""

import codecs
import gzip
import json
import math
from collections import Counter, defaultdict

import pytest

from sheetmill.jobs.payroll import QUARANTINE
from sheetmill.jobs.rosters import ENRICHED_LINES, enrich_roster, load_roster
from sheetmill.operators.categories import (
    STANDARD_LABELS,
    assign_random_categories,
    build_standard_codes,
)
from sheetmill.plans import roster_lines
from sheetmill.schemas import CATEGORIES
from sheetmill.sources.rosters import parse_lines, read_lines
from sheetmill.sources.tables import read_table, table_path
from sheetmill.storage.store import TableStore
from tests.support.awkward_files import JSON_LINES
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.rosters import iter_json_objects, iter_daily_rows, iter_typed_lines
from tests.support.tables import read_rows, write_tables


def test_parses_typed_fields(spark, data_dir):
    assert_same_rows(
        roster_lines.roster_json_read(spark, data_dir), iter_typed_lines(data_dir)
    )


def test_single_character_mutations_match_reference_parser(spark, tmp_path):
    # The lines are corrupted on purpose for this test.
    mutated_texts = {
        text[:pos] + inserted + text[pos + n_deleted :]
        for text in (JSON_LINES[1], JSON_LINES[7])
        for pos in range(len(text) + 1)
        for inserted in ("", *'"\\,:{}[]0 ')
        for n_deleted in (0, 1)
    }
    lines = [
        {"line_id": n, "source_file": "f", "line_text": t}
        for n, t in enumerate(mutated_texts)
    ]
    input_dir = write_tables(tmp_path, roster_lines=lines)
    assert_same_rows(
        roster_lines.roster_json_read(spark, input_dir), iter_typed_lines(input_dir)
    )


def test_malformed_lines_are_quarantined_unchanged(spark, awkward_dir, output):
    load_roster(spark, table_path(awkward_dir, "roster_lines"), output)
    valid = [line for line, _ in iter_json_objects(awkward_dir)]
    malformed = [
        line.values()
        for line in read_rows(awkward_dir, "roster_lines")
        if line not in valid
    ]
    assert_same_rows(TableStore(spark, output).read(QUARANTINE), malformed)


def test_schema_inference(spark, data_dir):
    counts = defaultdict(Counter)
    for _, record in iter_json_objects(data_dir):
        for key, value in record.items():
            counts[key][type(value)] += 1
    type_rules = [
        ({int}, "bigint"),
        ({int, float}, "double"),
        ({bool}, "boolean"),
        ({list}, "array"),
    ]
    type_rules = [(set(), "string"), *type_rules, ({dict}, "object")]
    expected = []
    for key, by_type in counts.items():
        seen_types = set(by_type) - {type(None)}
        inferred = next(
            (name for types, name in type_rules if seen_types <= types), "string"
        )
        type_counts = [
            by_type[py_type]
            for py_type in (type(None), int, float, str, bool, list, dict)
        ]
        expected.append((key, by_type.total(), *type_counts, inferred))
    assert_same_rows(roster_lines.roster_schema_inference(spark, data_dir), expected)


def test_enrichment_sets_category_keys_and_preserves_other_keys(
    spark, data_dir, output
):
    lines_path = table_path(data_dir, "roster_lines")
    codes_df = read_table(spark, data_dir, "code_labels")
    enriched = {
        row.line_id: row
        for row in enrich_roster(spark, lines_path, codes_df, output).collect()
    }
    originals = {
        line["line_id"]: record for line, record in iter_json_objects(data_dir)
    }

    assert enriched.keys() == originals.keys()
    for line_id, row in enriched.items():
        assigned = {name.removeprefix("job_"): row[name] for name in CATEGORIES}
        assert json.loads(row.enriched_line) == originals[line_id] | assigned
        keys = [key for key, _ in json.loads(row.enriched_line, object_pairs_hook=list)]
        assert [key for key in keys if key in assigned] == list(assigned)
    written_df = spark.read.text(TableStore(spark, output).folder(ENRICHED_LINES))
    assert_same_rows(written_df, [(row.enriched_line,) for row in enriched.values()])


def test_random_categories_are_uniform_independent_and_deterministic(spark):
    n_lines = 6000
    codes_df = build_standard_codes(spark)
    lines_df = parse_lines(
        spark.range(n_lines).selectExpr("id AS line_id", "'{}' AS line_text")
    )
    assigned = to_tuples(
        assign_random_categories(lines_df, codes_df).select(*CATEGORIES, "line_id")
    )

    for indices in [(0,), (1,), (2,), (3,), (0, 2), (0, 3)]:
        counts = Counter(tuple(row[i] for i in indices) for row in assigned)
        assert len(counts) == math.prod(
            len(STANDARD_LABELS[CATEGORIES[i]]) for i in indices
        )
        mean = n_lines / len(counts)
        assert all(abs(count - mean) < 4 * math.sqrt(mean) for count in counts.values())

    subset_df = lines_df.filter("line_id < 100").repartition(5)
    first_hundred = {row for row in assigned if row[-1] < 100}
    assert_same_rows(
        assign_random_categories(subset_df, codes_df).select(*CATEGORIES, "line_id"),
        first_hundred,
    )
    reseeded_df = assign_random_categories(subset_df, codes_df, seed=7).select(
        *CATEGORIES, "line_id"
    )
    assert len(first_hundred & set(to_tuples(reseeded_df))) < 5


def test_text_file_line_ids_are_unique_and_stable(spark, tmp_path):
    (tmp_path / "a.ndjson").write_text('{"wage":1}\n{"wage":1}\n\n')
    before = set(to_tuples(read_lines(spark, tmp_path)))
    (tmp_path / "a.ndjson").write_text('{"wage":2}\n{"wage":1}\n\n{"wage":1}\n')
    (tmp_path / "other site").mkdir()
    (tmp_path / "other site" / "a.ndjson").write_text('{"wage":1}\n')
    after = set(to_tuples(read_lines(spark, tmp_path)))

    assert len(before) == 3 and before < after
    assert len({line_id for line_id, _, _ in after}) == 5
    assert {source for _, source, _ in after} == {"a.ndjson", "other site/a.ndjson"}


def test_exported_workbooks_contain_all_daily_rows(spark, data_dir):
    rates_by_period = defaultdict(list)
    for source, (*_, rate, year, fortnight) in iter_daily_rows(data_dir):
        rates_by_period[source, year, fortnight].append(rate)
    expected = []
    for period, rates in rates_by_period.items():
        non_null_rates = [rate for rate in rates if rate is not None]
        expected.append(
            (*period, len(rates), sum(non_null_rates) if non_null_rates else None)
        )
    assert_same_rows(roster_lines.roster_lines_to_workbooks(spark, data_dir), expected)


@pytest.mark.usefixtures("at_scale")
def test_reads_any_file_name_and_keeps_lines_intact_across_splits(spark, tmp_path):
    lines = ["é" * n for n in range(60)]
    encoded = "\r\n".join(lines).encode()
    files = {
        "_b.ndjson": encoded,
        ".c.ndjson": codecs.BOM_UTF8 + encoded,
        "d.gz": gzip.compress(encoded),
    }
    for name, content in {**files, "empty": b""}.items():
        (tmp_path / name).write_bytes(content)
    expected = [(name, line) for name in files for line in lines]
    assert_same_rows(read_lines(spark, tmp_path).drop("line_id"), expected)
