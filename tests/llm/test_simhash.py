"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from sheetmill.llm.queries import simhash_groups
from sheetmill.llm.simhash import find_close_pairs, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_extra_columns,
    generate_text,
    words,
)


def fingerprint(text: str | None) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force(corpus):
    texts = [
        generate_text(seed, size) for seed in range(3) for size in range(400, 460, 2)
    ]
    texts += [
        texts[0].upper(),
        texts[1],
        "four words that tie",
        generate_text(9, 70_000),
        *EDGE_CASE_TEXTS,
    ]
    random.Random(6).shuffle(texts)
    corpus.documents(texts)
    fingerprints, group_ids = list(map(fingerprint, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2:
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[group_id]) > 2
        for doc_id, group_id in enumerate(group_ids)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_ids[doc_id])
        for doc_id in range(len(texts))
    ]
    assert sorted(corpus.run(simhash_groups)) == expected


@pytest.mark.parametrize("max_distance, segments", [(2, 32), (1, 16), (3, 8)])
def test_grid_join_finds_all_pairs_within_max_distance(
    corpus, tiny_limits, max_distance, segments
):
    rng = random.Random(7)
    points = [0, 2**64 - 1, 2**63, 0x5A5A5A5A12345678]
    for _ in range(300):
        points.append(
            rng.choice(points) ^ 1 << rng.choice([0, 1, 2, 62, 63, rng.randrange(64)])
        )
    signed_points = sorted({point - (point >> 63 << 64) for point in points})
    points_df = corpus.table("points", fingerprint=pa.array(signed_points))
    expected = [
        pair
        for pair in combinations(signed_points, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert (
        sorted(find_close_pairs(points_df, max_distance, segments).collect())
        == expected
    )


def test_keeps_exactly_one_row_per_group(corpus, tiny_limits):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
    ]
    rows += [(9, ""), (8, None)]
    docs = corpus.documents([text for _, text in rows], [doc_id for doc_id, _ in rows])
    result = drop_near_duplicates(docs)
    deduplicated = result.collect()
    assert (
        result.columns == docs.columns
        and preserves_extra_columns(deduplicated)
        and len(deduplicated) == 4
    )
    assert {row[:2] for row in deduplicated} == {
        (3, text_a),
        (3, text_b),
        (None, text_c),
        (8, None),
    }
