"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sheetmill.llm.multi_index import Codebooks, unit
from sheetmill.llm.neighbours import build_index, search
from sheetmill.llm.queries import nearest_neighbours

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def write_embeddings_table(corpus, vectors, ids=None):
    ids = pa.array(ids or range(len(vectors)), pa.int64())
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    return corpus.table("embeddings", vec_id=ids, embedding=embeddings)


def cosine_similarity(a, b) -> float:
    return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))


def exact_nearest_neighbours(vectors, query_id: int) -> list[int]:
    candidates = (i for i in range(len(vectors)) if i != query_id)
    return sorted(
        candidates, key=lambda i: (-cosine_similarity(vectors[query_id], vectors[i]), i)
    )[:5]


def random_vectors(count: int, dimensions: int) -> list[list[float]]:
    return (
        np.random.default_rng(8)
        .normal(size=(count, dimensions))
        .astype(np.float32)
        .tolist()
    )


def test_traverse_visits_each_cell_once_in_ascending_distance():
    points = np.array(random_vectors(200, 7))
    codebooks = Codebooks.fit(points, 6, seed=1)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    distances = ((centroids - unit(points)[0]) ** 2).sum(axis=1)
    assert list(codebooks.traverse(points[0])) == np.argsort(distances).tolist()


def test_recall_is_at_least_90_percent_and_scores_are_exact(corpus):
    vectors = random_vectors(2_998, 32)
    write_embeddings_table(corpus, vectors + INVALID_VECTORS)
    rows = sorted(corpus.run(nearest_neighbours))
    ground_truth = {
        query_id: exact_nearest_neighbours(vectors, query_id)
        for query_id in range(0, 2_998, 50)
    }
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in ground_truth for rank in range(1, 6)
    ]
    assert np.mean([row.vec_id in ground_truth[row.query_id] for row in rows]) >= 0.9
    expected_scores = [
        cosine_similarity(vectors[row.query_id], vectors[row.vec_id]) for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(expected_scores, abs=1e-14)


def test_exhaustive_search_is_exact_with_many_ties(corpus, tiny_limits):
    vectors = random_vectors(600, 5)
    vectors[::3] = [vectors[0]] * 200
    embeddings_df = write_embeddings_table(corpus, vectors)
    index = build_index(embeddings_df, max_training_rows=100)
    assert index.cell_sizes.sum() == 600
    rows = sorted(
        search(index, embeddings_df.filter("vec_id < 40"), k=5, depth=600).collect()
    )
    expected = [
        vec_id
        for query_id in range(40)
        for vec_id in exact_nearest_neighbours(vectors, query_id)
    ]
    assert [row.vec_id for row in rows] == expected


def test_handles_small_input_with_short_and_duplicate_vectors(corpus):
    vectors = [[1.0, 0.0], [3.0, 4.0], [3.0, 4.0], [-2.0], [1.0, 0.0], *INVALID_VECTORS]
    write_embeddings_table(corpus, vectors, [0, 1, 1, 2, None, *range(50, 350, 50)])
    assert sorted(corpus.run(nearest_neighbours)) == [(0, 1, 1, 0.6), (0, 2, 2, -1.0)]
