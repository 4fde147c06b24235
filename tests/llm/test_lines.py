"""Tests for line deduplication on documents with injected templates. Names and addresses are fictitious."""

import random
import re
from collections import Counter, defaultdict

from sheetmill.llm.lines import drop_template_lines
from sheetmill.llm.queries import line_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_extra_columns,
    generate_text,
    uses_python_udf,
    words,
)
from tests.support.traffic import shuffled

NAMES = "ada bo cy dee eli fay gus hal".split()
TOPICS = "food news food art tech news cars film".split()


def shape_of(line: str) -> tuple[str, ...]:
    masked = [
        "<*>" if re.search("[0-9@]|://", token) else token for token in words(line)
    ]
    return tuple(masked if any(map(str.isalpha, "".join(masked))) else words(line))


def reference_templates(shapes: list[tuple]) -> dict[tuple, set]:
    """Map each shape to its templates, as tuples whose first element is the minimum document count."""
    clusters = defaultdict(list)
    templates = {shape: {(2, shape)} for shape in shapes}
    for shape in shapes:
        suffix = shape[2:]
        for segment_index in range(4):
            segment = suffix[
                len(suffix)
                * segment_index
                // 4 : len(suffix)
                * (segment_index + 1)
                // 4
            ]
            clusters[len(shape), shape[:2], segment_index, segment].append(shape)
    for members in clusters.values():
        if len(set(members)) > 1:
            token_counts = Counter(
                indexed_token for shape in members for indexed_token in enumerate(shape)
            )
            fixed_tokens = frozenset(
                indexed_token
                for indexed_token, n in token_counts.items()
                if 2 * n > len(members)
            )
            for shape in members:
                n_matches = len(fixed_tokens.intersection(enumerate(shape)))
                for min_matches, min_documents in [(8, 2), (4, 5)]:
                    if n_matches >= max(len(shape) - 3, min_matches):
                        templates[shape].add((min_documents, len(shape), fixed_tokens))
    return templates


def reference_remove_recurring_lines(texts: list[str]) -> list[str]:
    shapes = [list(filter(None, map(shape_of, text.split("\n")))) for text in texts]
    templates = reference_templates(
        [shape for doc_shapes in shapes for shape in doc_shapes]
    )
    doc_ids = defaultdict(set)
    for doc_id, doc_shapes in enumerate(shapes):
        for template in set().union(*map(templates.get, doc_shapes)):
            doc_ids[template].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        line_templates = templates.get(shape_of(line), ())
        return all(
            len(doc_ids[t]) < t[0] or min(doc_ids[t]) == doc_id for t in line_templates
        )

    return [
        "\n".join(line for line in text.split("\n") if should_keep(line, doc_id))
        for doc_id, text in enumerate(texts)
    ]


def test_line_dedup_matches_brute_force_on_random_lines(corpus, tiny_limits):
    rng = random.Random(9)

    def generate_line() -> str:
        seed = int(rng.expovariate(1 / 15))
        tokens = words(generate_text(seed, 1 + seed % 12))
        for _ in range(rng.randint(0, 4)):
            tokens[rng.randrange(len(tokens))] = rng.choice(
                [*NAMES, "7", "é@x", "a://b", "c:"]
            )
        return rng.choice([" ", "\t "]).join(tokens)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(200)
    ]
    texts += EDGE_CASE_TEXTS[1:]
    corpus.documents(texts)
    rows = sorted(corpus.run(line_dedup))
    assert [row.text for row in rows] == reference_remove_recurring_lines(texts)
    assert (
        100
        < sum(row.n_dropped for row in rows)
        < sum(row.n_lines for row in rows) - 100
    )


def test_removes_only_recurring_template_lines(corpus):
    texts, expected = [], []
    for n, (name, topic) in enumerate(zip(NAMES, TOPICS)):
        boilerplate = [
            "All  rights reserved." if n % 2 else "All rights reserved.\r",
            f"2024-01-{n + 10} page {n} updated by {name}@mail.example",
            f"Posted by {name} in {topic} on our site",
            f"Posted by a guest and checked by {name}",
            *["Only four documents say this."] * (n < 4),
        ]
        content = [
            generate_text(n, 24_000 if n == 3 else 24),
            "",
            f"{n} {n * n} {n + 7}",
            f"It is {name} {topic} {name}s",
            " ",
            *["One document says this many times."] * (9 if n == 5 else 0),
        ]
        texts.append(
            "\n".join([*boilerplate[:2], *content[:3], *boilerplate[2:], *content[3:]])
        )
        expected.append(
            (n, "\n".join(content), len(boilerplate)) if n else (0, texts[0], 0)
        )
    expected += [(n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS, len(texts))]
    corpus.documents(texts + EDGE_CASE_TEXTS)
    rows = sorted(corpus.run(line_dedup))
    assert [(row.doc_id, row.text, row.n_dropped) for row in rows] == expected
    assert [row.n_lines for row in rows[-6:]] == [0, 1, 2, 1, 4, 1]


def test_duplicate_and_null_ids_do_not_inflate_document_count(corpus, tiny_limits):
    rows = [
        (1, "Menu\nrare"),
        (1, "Menu\nrare"),
        (1, "rare\nMenu"),
        (None, "rare\nMenu"),
    ]
    rows += [(2, "Menu\nrare"), *((n, "Menu") for n in range(3, 9))]
    docs = corpus.documents([text for _, text in rows], [doc_id for doc_id, _ in rows])
    result = drop_template_lines(docs, min_documents=3, keep_first=False)
    cleaned = result.collect()
    assert sorted(row.text for row in cleaned) == [""] * 6 + ["rare"] * 5
    assert preserves_extra_columns(cleaned) and not uses_python_udf(result)


def test_shared_line_is_kept_only_in_first_document(corpus):
    passage = generate_text("passage", 50, 50)
    template = generate_text("form", 20, 20)
    first = [
        generate_text(0, 24),
        passage,
        "Read on.",
        f"{template} ada",
        "It is a good day to swim",
    ]
    second = [
        generate_text(1, 24),
        passage,
        "Read on.",
        f"{template} bo",
        "It is a bad day to fly",
    ]
    corpus.documents(["\n".join(first), "\n".join(second)])
    rows = sorted(corpus.run(line_dedup))
    assert [row.text for row in rows] == [
        "\n".join(first),
        f"{second[0]}\n{second[-1]}",
    ]


def test_long_lines_allow_more_variable_tokens_and_fixed_phrases_form_short_templates(
    corpus,
):
    names = [first + last for first in NAMES[:4] for last in NAMES[:6]]
    texts, expected = [], []
    for n, name in enumerate(names):
        bylines = [f"Posted by {name}", f"Posted by {name} in {name}ville"]
        content = [
            f"{subject} {verb} {name}"
            for subject in ("It", "That")
            for verb in ("is", "was")
        ]
        texts.append("\n".join(bylines + content))
        expected.append("\n".join(content) if n else texts[0])
    passage = words(generate_text("passage", 93, 93))
    versions = [
        " ".join(
            "other" if i in changed_positions else word
            for i, word in enumerate(passage)
        )
        for changed_positions in ([], [10, 35, 60, 85], range(5, 93, 3))
    ]
    corpus.documents(texts + versions)
    rows = sorted(corpus.run(line_dedup))
    assert [row.text for row in rows] == [*expected, versions[0], "", versions[2]]


def test_finds_templates_in_small_clusters_without_shuffling_a_row_per_token(
    spark, corpus
):
    passages = [generate_text(n, 500, 500) for n in range(10)]
    texts = [f"{passage} {name}" for name in NAMES[:2] for passage in passages]
    docs = corpus.documents(texts)
    with shuffled(spark) as shuffle_metrics:
        rows = sorted(drop_template_lines(docs).select("doc_id", "text").collect())
    assert [row.text for row in rows] == texts[:10] + [""] * 10
    assert shuffle_metrics["rows"] < 10 * 500
