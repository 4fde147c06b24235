"""Tests for the factorisation machine and for quality scoring on held-out documents."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetmill.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from sheetmill.llm.quality import fit_quality_model
from sheetmill.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_extra_columns,
    generate_text,
    words,
)


def corrupt_text(text: str, mode: int) -> str:
    """Corrupt text by inserting symbols, uppercasing it or repeating its first word, depending on `mode`."""
    return [text.replace(" ", "### "), text.upper(), f"{words(text)[0]} " * 80][
        mode % 3
    ]


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(
        np.ones(1), rng.normal(size=9), rng.normal(size=(3, 9))
    )
    features = np.array([0, 2, 3, 7])
    values = rng.normal(size=4)
    logit = 1 + model.weights[features] @ values
    for (i, x), (j, y) in combinations(zip(features, values), 2):
        logit += model.factors[:, i] @ model.factors[:, j] * x * y
    actual = model.probabilities(SparseRows(2, np.ones(4, int), features, values))
    assert actual == pytest.approx(1 / (1 + np.exp([-1, -logit])))


def test_factorisation_machine_learns_xor():
    rows = [(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)]
    model = FactorisationMachine.fit(rows, np.array([0, 1, 1, 0]), 4, TrainingConfig())
    batch = SparseRows(
        4, np.arange(8) // 2, np.concatenate([row[0] for row in rows]), np.ones(8)
    )
    assert model.probabilities(batch) == pytest.approx([0, 1, 1, 0], abs=0.1)


def test_classifies_held_out_documents_correctly_despite_flipped_labels(
    corpus, tiny_limits
):
    true_labels = [int(n % 4 > 0) for n in range(300)]
    texts = [
        (
            generate_text(n, 5 + n)
            if true_labels[n]
            else corrupt_text(generate_text(n, 40 + n), n)
        )
        for n in range(300)
    ]
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(300)]
    corpus.documents(
        [*texts, texts[1], generate_text("long", 50_000), *EDGE_CASE_TEXTS]
    )
    corpus.labels(
        {n: true_labels[n] ^ held_out[n] for n in range(300)} | {300: None, 999: 1}
    )

    rows = sorted(corpus.run(quality_scores))
    assert len(rows) == 308 and [row.held_out for row in rows[:300]] == held_out
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows[:300] if row.held_out]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.95
    )
    assert rows[300].score == rows[1].score and rows[301].predicted == 1


def test_model_learns_from_metadata_and_is_neutral_without_labels(corpus):
    docs = corpus.documents(
        ["same text"] * 40, [*range(38), 1, None], ["good", None] * 20
    )
    labels = docs.select("doc_id", F.isnotnull("source").alias("label"))
    model = fit_quality_model(docs, labels, ["source"], max_training_rows=20)
    untrained_model = fit_quality_model(docs, labels.limit(0))
    rows = docs.withColumns(
        {"score": model.score(), "blank": untrained_model.score()}
    ).collect()
    assert all(
        (row.score > 0.5) == (row.source == "good") and row.blank == 0.5 for row in rows
    )
    assert len(rows) == 40 and preserves_extra_columns(rows)
