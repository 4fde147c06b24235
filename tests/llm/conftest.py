"""Fixtures for small corpora and lowered thresholds that exercise the large-scale code paths."""

import pytest

from tests.llm.corpus import Corpus


@pytest.fixture
def corpus(spark, tmp_path) -> Corpus:
    return Corpus(spark, tmp_path)


@pytest.fixture
def tiny_limits(monkeypatch):
    thresholds = {
        "llm.batches.CHUNK_BYTES": 900,
        "llm.frames.LANE_ROWS": 2,
        "llm.frames.SALTED_KEYS": 3,
        "llm.html_text.LANE_PAGES": 20,
        "llm.lines.GATHERED_TOKENS": 60,
        "llm.neighbours.SHARD_ENTRIES": 50,
        "llm.neighbours.QUERIES_AT_ONCE": 5,
        "llm.simhash.TILE_POINTS": 2,
        "llm.window_index.BLOCK_WORDS": 9,
        "llm.window_index.MIN_SHARD_BITS": 4,
        "llm.window_index.BITS_PER_SHUFFLE": 2,
        "operators.partitioning.BROADCAST_BYTES": 0,
    }
    for name, value in thresholds.items():
        monkeypatch.setattr(f"sheetmill.{name}", value)
