"""Tests for source mixing against hand-computed targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from sheetmill.llm.mixing import mix_sources, explicit_weights, plan_mix
from sheetmill.llm.queries import SOURCE_WEIGHTS, source_mix
from tests.llm.corpus import preserves_extra_columns, uses_python_udf, words


def test_redistributes_excess_until_all_targets_are_feasible(corpus, request):
    # In code point order the weights are B 1, a 2, b 3, é 1 and null 2, with 2,000 words in total.
    # First b and é are clamped. Their excess pushes null over its cap of 600. B and a share 1,370.
    sizes = {
        "B": [10] * 140,
        "a": [3, 5, 7, 24] * 10,
        "b": [10, 0],
        "é": [0],
        None: [20] * 10,
    }
    targets = {"B": 1370 / 3, "a": 2 * 1370 / 3, "b": 30, "é": 0, None: 600}
    sources = [source for source in sizes for _ in sizes[source]]
    texts = ["wörd x\t" * size or None for source in sizes for size in sizes[source]]
    docs = corpus.documents(texts, sources=sources)

    rows = corpus.run(source_mix)
    sampled_words = Counter()
    assert len(rows) == len(texts)
    for row in rows:
        source = sources[row.doc_id]
        assert (row.size, row.source_size) == (
            len(words(texts[row.doc_id])),
            sum(sizes[source]),
        )
        assert row.target == pytest.approx(targets[source])
        assert row.copies <= 3 and row.taken == row.size * row.copies
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[name] - targets[name]) <= max(sizes[name]) / 2
        for name in sizes
    )

    request.getfixturevalue("tiny_limits")
    result = mix_sources(docs.repartition(5), SOURCE_WEIGHTS)
    mixed = result.collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        {row.doc_id: row.copies for row in rows}
    )
    assert (
        result.columns == docs.columns
        and preserves_extra_columns(mixed)
        and not uses_python_udf(result)
    )


def reference_mixing_targets(sizes: Counter) -> dict[str, Fraction]:
    """Compute targets by water-filling with exact fractions, clamping one source at a time."""
    weights = {name: 1 + i % 3 for i, name in enumerate(sorted(sizes))}
    clamped = {}
    while True:
        level = Fraction(sizes.total() - sum(clamped.values()), sum(weights.values()))
        most_constrained = min(
            weights, key=lambda name: Fraction(sizes[name], weights[name])
        )
        if level * weights[most_constrained] <= 3 * sizes[most_constrained]:
            return clamped | {name: level * weight for name, weight in weights.items()}
        clamped[most_constrained] = 3 * sizes[most_constrained]
        del weights[most_constrained]


def test_targets_match_reference_for_many_skewed_sources(corpus, tiny_limits):
    rng = random.Random(2)
    sources = [f"s{int(rng.paretovariate(0.6))}" for _ in range(3_000)]
    lengths = [rng.randint(0, 20) for _ in sources]
    sizes = Counter()
    sampled_words = Counter()
    for source, length in zip(sources, lengths):
        sizes[source] += length
    corpus.documents(["word " * length for length in lengths], sources=sources)
    targets = reference_mixing_targets(sizes)
    for row in corpus.run(source_mix):
        assert row.target == pytest.approx(float(targets[sources[row.doc_id]]))
        sampled_words[sources[row.doc_id]] += row.taken
    assert len(targets) > 100 and all(
        abs(sampled_words[name] - targets[name]) <= 10 for name in targets
    )


def test_oversized_budget_is_capped_by_max_epochs(corpus):
    texts = ["a b", "a b", "c " * 100_000, "d"]
    docs = corpus.documents(texts, [1, 1, None, 2], ["x", "x", None, "unlisted"])
    plan_df = plan_mix(
        docs, explicit_weights({"x": 1, None: 0.5}), max_epochs=2, budget=10
    )
    actual = plan_df.select("size", "target", "copies").collect()
    assert sorted(actual) == [(1, 0, 0), (2, 8, 2), (2, 8, 2), (100_000, 200_000, 2)]
