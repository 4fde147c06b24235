"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm.queries import substring_dedup
from sheetmill.llm.queries_sql import KEPT_WORDS_SQL
from sheetmill.llm.substrings import find_long_factors, remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_extra_columns,
    generate_text,
    words,
)
from tests.support.comparing import assert_same_rows


def sliding_windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def reference_deduplicate_substrings(ids, texts, width):
    min_doc_id = {}
    for doc_id, text in zip(ids, texts):
        for window in sliding_windows(words(text), width) if doc_id is not None else ():
            min_doc_id[window] = min(doc_id, min_doc_id.get(window, doc_id))
    for doc_id, text in zip(ids, texts):
        doc_windows = enumerate(
            sliding_windows(words(text), width) if doc_id is not None else ()
        )
        removed_positions = {
            i + n
            for i, window in doc_windows
            if min_doc_id[window] < doc_id
            for n in range(width)
        }
        yield [word for i, word in enumerate(words(text)) if i not in removed_positions]


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1), st.integers(1, 5)
)
def test_long_factors_cover_exactly_the_shared_windows(texts, width):
    text, *blocks = texts
    block_windows = {
        window for block in blocks for window in sliding_windows(block, width)
    }
    shared_starts = (
        i
        for i, window in enumerate(sliding_windows(text, width))
        if window in block_windows
    )
    covered = {
        i for span in find_long_factors(text, blocks, width) for i in range(*span)
    }
    assert covered == {i + n for i in shared_starts for n in range(width)}


def test_match_starting_inside_factor_is_found_at_factor_boundary():
    assert list(find_long_factors("abcdefg", ["abc", "abcde", "defx"], 3)) == [
        (0, 5),
        (3, 6),
    ]


def test_substring_dedup_matches_brute_force(corpus):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 40_000)
    texts = [
        f"{generate_text(n, 30)}\t{passage}  {generate_text(f'end {n}', 20)}"
        for n in range(40)
    ]
    texts += (
        [" ".join(words(passage)[5:end]) for end in (17, 18)]
        + EDGE_CASE_TEXTS
        + texts[:3]
    )
    texts += [long_text, long_text.replace("dra", "x", 500), "a " * 300, "a " * 13]
    ids = random.Random(4).sample(range(-500, 500), len(texts))
    corpus.documents(texts, ids)
    expected = {
        doc_id: (
            len(words(text)),
            len(words(text)) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, text, kept_words in zip(
            ids, texts, reference_deduplicate_substrings(ids, texts, 13)
        )
    }
    assert {row.doc_id: row[1:4] for row in corpus.run(substring_dedup)} == expected


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(KEPT_WORDS_SQL).to_arrow_table()
    assert_same_rows(substring_dedup(spark, sample_dir).drop("spans"), expected)


def test_matches_brute_force_with_tiny_blocks_two_shuffles_and_edge_case_ids(
    corpus, tiny_limits
):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdé", k=rng.randint(0, 70))) for _ in range(60)]
    texts += [
        texts[0],
        texts[1],
        "1 2 3 4 5",
        "Keep\tthis\n1 2 3  4 5\nlayout.\n",
        *EDGE_CASE_TEXTS,
    ]
    ids = [*(rng.getrandbits(64) - 2**63 for _ in range(60)), None, 7, 7, *range(8, 15)]
    rows = remove_repeated_substrings(
        corpus.documents(texts, ids), min_words=5
    ).collect()
    actual = [(row.doc_id, words(row.text)) for row in rows]
    assert sorted(actual, key=repr) == sorted(
        zip(ids, reference_deduplicate_substrings(ids, texts, 5)), key=repr
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert (rows_by_id[8].text, rows_by_id[8].spans) == (
        "Keep\tthis\nlayout.\n",
        [(2, 7)],
    )
    assert rows_by_id[9].text is None
    assert preserves_extra_columns(rows)
