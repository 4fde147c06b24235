"""End-to-end pipeline tests on a corpus with injected defects, plus empty-input tests for every query."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sheetmill.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, preserves_extra_columns, generate_text
from tests.llm.test_quality import corrupt_text

FOOTER = "\nSubscribe to our letter today."


def test_each_stage_consumes_previous_stage_output(corpus, monkeypatch):
    clean_texts = [generate_text(n, 8 + 3 * n) + FOOTER * (n % 2) for n in range(90)]
    corrupted_texts = [
        corrupt_text(generate_text(f"junk {n}", 80), n) for n in range(30)
    ]
    texts = [
        *clean_texts,
        *corrupted_texts,
        clean_texts[10],
        clean_texts[10].lower(),
        *EDGE_CASE_TEXTS,
    ]
    docs = corpus.documents(texts, sources=["a", "a", "b", None] * (len(texts) // 4))
    corpus.labels({n: int(not 90 <= n < 120) for n in range(len(texts))})

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, df, sf_dir):
            assert df.dtypes == docs.dtypes
            stage_inputs.append(sorted(df.collect()))
            return stage(spark, df, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = corpus.run(corpus_pipeline.run)
    _, accepted, cleaned, deduplicated, mixed = stage_inputs

    assert [row.doc_id for row in accepted] == [*range(90), *range(120, 128)]
    without_footer = [text.removesuffix(FOOTER) for text in clean_texts]
    assert [row.text for row in cleaned[:90]] == clean_texts[:2] + without_footer[2:]
    assert all(row.n_chars == len(row.text) for row in cleaned if row.text is not None)
    assert [row.doc_id for row in deduplicated] == [*range(90), 122, 125, 126, 127]
    assert set(mixed) < set(deduplicated) and 1 < max(Counter(mixed).values()) <= 3
    assert sorted(row.doc_id for row in encoded) == [row.doc_id for row in mixed]
    assert all(row.lossless for row in encoded) and preserves_extra_columns(encoded)


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, corpus):
    long_text = generate_text("long", 30_000)
    texts = [
        long_text,
        long_text,
        generate_text(1, 40),
        generate_text(1, 40),
        generate_text(2, 40),
        *EDGE_CASE_TEXTS,
    ]
    docs = corpus.documents(
        texts, [1, 1, None, None, *range(2, 9)], [None] * len(texts)
    )
    corpus.labels({1: 1, 2: 1, 3: None})
    colliding_columns = (
        "score",
        "label",
        "n_lines",
        "n_dropped",
        "fingerprint",
        "size",
        "copies",
        "col",
    )
    docs = docs.withColumns({name: F.lit(name) for name in colliding_columns})
    input_rows = Counter(docs.collect())
    accepted, cleaned, deduplicated, mixed, encoded = (
        stage(spark, docs, corpus.folder).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert Counter(accepted) == Counter(cleaned) == Counter(mixed) == input_rows
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [None, 1, 2, 3, 6, 7, 8]
    )
    assert set(deduplicated) < set(input_rows)
    assert [row.lossless for row in encoded] == [True] * len(texts)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.substring_dedup,
        queries.nearest_neighbours,
        queries.quality_rule_ablation,
        queries.html_extraction,
        queries.simhash_groups,
    ],
)
def test_empty_tables_return_empty_results(corpus, query):
    ids = pa.array([], pa.int64())
    texts = pa.array([], pa.string())
    corpus.documents([])
    corpus.labels({})
    corpus.table("pages", page_id=ids, url=texts, html=texts)
    corpus.table(
        "embeddings", vec_id=ids, embedding=pa.array([], pa.list_(pa.float32()))
    )
    assert corpus.run(query) == []
