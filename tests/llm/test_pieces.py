"""Tests for subword segmentation sampling: distribution, determinism and round-trip decoding."""

import math
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from sheetmill.llm.lattice import PieceSet, sample_segmentations
from sheetmill.llm.pieces import Vocabulary, decode_pieces, with_piece_ids
from sheetmill.llm.queries import PIECE_MODEL_FILE, piece_sampling
from tests.llm.corpus import EDGE_CASE_TEXTS, preserves_extra_columns, generate_text


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def test_segmentations_are_sampled_in_proportion_to_weight():
    pieces = [b"a", b"b", b"c", b"ab", b"ba", b"aba"]
    weights = [0.5, 0.4, 0.3, 0.3, 0.1, 0.2]

    def enumerate_segmentations(text: bytes) -> list[tuple]:
        prefix_ids = [i for i, piece in enumerate(pieces) if text.startswith(piece)]
        segmentations = [
            (i, *rest)
            for i in prefix_ids
            for rest in enumerate_segmentations(text[len(pieces[i]) :])
        ]
        return segmentations if text else [()]

    exact_weights = {
        ids: math.prod(weights[i] for i in ids)
        for ids in enumerate_segmentations(b"ababcab")
    }
    piece_set = PieceSet({piece: i for i, piece in enumerate(pieces)}, np.log(weights))
    seeds = np.random.default_rng(9).integers(-(2**63), 2**63, 40_000)
    samples = sample_segmentations(
        [b"ababcab"] * len(seeds), seeds, piece_set
    ).to_pylist()
    frequencies = {
        ids: n / len(seeds) for ids, n in Counter(map(tuple, samples)).items()
    }
    total = sum(exact_weights.values())
    assert frequencies == pytest.approx(
        {ids: exact_weights[ids] / total for ids in exact_weights}, abs=0.007
    )


def test_texts_round_trip_through_both_decoders(corpus, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "▁a ▁",
        "<s><unk><0x41>",
        "a" * 3_000,
        generate_text(1, 50_000),
    ]
    corpus.documents(texts)
    sp_processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    decoded = decode_pieces("piece_ids", Vocabulary.load(model_file))
    rows = sorted(
        piece_sampling(corpus.spark, corpus.folder)
        .withColumn("text", decoded)
        .collect()
    )
    assert [row.text for row in rows] == texts
    assert all(row.lossless for row in rows) and rows[0][1:3] == (None, 0)
    assert [sp_processor.decode(row.piece_ids) for row in rows[1:]] == texts[1:]
    assert set(filter(sp_processor.is_byte, rows[-1].piece_ids)) == {
        sp_processor["<0x0A>"]
    }


def test_sampling_depends_on_seed_and_id_but_not_batching(corpus, model_file, request):
    vocabulary = Vocabulary.load(model_file)
    docs = corpus.documents([generate_text(1, 100)] * 8, [0, 0, 1, 2, 3, 4, 5, None])

    def sample_encodings(df, seed: int) -> Counter:
        encoded = with_piece_ids(df, vocabulary, seed=seed).collect()
        assert preserves_extra_columns(encoded)
        return Counter((row.doc_id, *row.piece_ids) for row in encoded)

    baseline = sample_encodings(docs, 1)
    assert len({ids[1:] for ids in baseline}) == 7 and not baseline & sample_encodings(
        docs, 2
    )
    request.getfixturevalue("tiny_limits")
    assert sample_encodings(docs.repartition(3), 1) == baseline


def test_decode_handles_control_ids_nulls_and_invalid_utf8(spark, model_file):
    ids = F.array(*map(F.lit, [1, 3 + ord("A"), None, 3 + 0xFF, 2]))
    decoded = spark.range(1).select(decode_pieces(ids, Vocabulary.load(model_file)))
    assert decoded.collect() == [("A\ufffd",)]
