"""Encode texts as sampled SentencePiece segmentations and decode them losslessly."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName
from sheetmill.llm.batches import iter_chunk_slices, counts_to_offsets
from sheetmill.llm.expressions import row_seed
from sheetmill.llm.frames import unique_column_name
from sheetmill.llm.lattice import PieceSet, sample_segmentations
from sheetmill.operators.partitioning import with_column_evaluated_once
from sheetmill.storage.task_files import register_pickle_by_value

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Low enough that a byte fallback piece is only sampled where no regular piece matches.
BYTE_LOG_WEIGHT = -200.0

_ENCODED_FIELDS = ["piece_ids", "lossless"]


@dataclass(frozen=True)
class Vocabulary:
    """The surface bytes, log probability and byte fallback flag of each piece id."""

    surfaces: list[bytes]
    log_probabilities: np.ndarray
    is_byte: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model with byte fallback. Only the driver needs access to the file.

        A unigram model's scores are log probabilities. A BPE model only has integer merge ranks,
        which follow frequency, so its piece probabilities are estimated from those ranks using
        Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = list(range(model.get_piece_size()))
        scores = np.array(model.get_score(ids))
        is_byte = np.array(model.is_byte(ids))
        if is_byte.sum() != 256:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )

        def piece_to_bytes(piece_id: int) -> bytes:
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            is_special = model.is_control(piece_id) or model.is_unknown(piece_id)
            return b"" if is_special else piece.replace(SPACE_MARKER, " ").encode()

        if (scores == scores.round()).all():
            frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(frequencies / frequencies.sum())
        return cls(list(map(piece_to_bytes, ids)), scores, is_byte)

    def piece_set(self, alpha: float) -> PieceSet:
        """Return the pieces with their probabilities raised to the power ``alpha``."""
        if not 0 <= alpha < math.inf:
            raise ValueError("alpha must be a finite number that is not negative")
        ids_bytes_first = np.argsort(~self.is_byte, kind="stable").tolist()
        surface_to_id = {
            self.surfaces[i]: i for i in ids_bytes_first if self.surfaces[i]
        }
        fallback_weight = BYTE_LOG_WEIGHT * max(alpha, 1)
        return PieceSet(
            surface_to_id,
            np.where(self.is_byte, fallback_weight, alpha * self.log_probabilities),
        )


def with_piece_ids(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 42
) -> DataFrame:
    """Add ``piece_ids``, a segmentation sampled in proportion to ``probability ** alpha``.

    An ``alpha`` of 0 samples uniformly, and a large one approaches the most likely segmentation.
    Sampling depends only on ``seed``, ``doc_id`` and the text, so task retries and duplicate rows
    give the same result; use a different seed for each epoch. Texts get the standard leading space
    and are not normalised. A null text gives null, and an empty text gives an empty array.

    Also adds ``lossless``, which is true if decoding the ids reproduces the original text.
    """
    pieces = vocabulary.piece_set(alpha)
    surfaces = pa.array(vocabulary.surfaces, pa.binary())

    @F.arrow_udf("piece_ids array<int>, lossless boolean")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            for chunk in iter_chunk_slices(texts):
                yield _encode(
                    texts[chunk].cast(pa.string()), seeds[chunk], pieces, surfaces
                )

    temp_col = unique_column_name(docs, "encoded")
    encoded = with_column_evaluated_once(docs, temp_col, encode("text", row_seed(seed)))
    return encoded.withColumns(
        {field: F.col(temp_col)[field] for field in _ENCODED_FIELDS}
    ).drop(temp_col)


def decode_pieces(piece_ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. The output of :func:`with_piece_ids` round-trips exactly.

    A null array gives null. Null and special ids are skipped, invalid UTF-8 bytes are replaced with
    U+FFFD, and an out-of-vocabulary id raises an error.
    """
    surfaces = pa.array(vocabulary.surfaces, pa.binary())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from (
                _decode(id_lists[chunk], surfaces)
                for chunk in iter_chunk_slices(id_lists)
            )

    return decode(piece_ids)


def _encode(
    texts: pa.Array, seeds: pa.Array, pieces: PieceSet, surfaces: pa.Array
) -> pa.Array:
    prefixed = [
        b" " + text if text else b"" for text in texts.cast(pa.binary()).to_pylist()
    ]
    ids = sample_segmentations(prefixed, seeds.to_numpy(), pieces)
    ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())
    lossless = pc.equal(_decode(ids, surfaces), texts).fill_null(True)
    return pa.StructArray.from_arrays([ids, lossless], _ENCODED_FIELDS)


def _decode(id_lists: pa.Array, surfaces: pa.Array) -> pa.Array:
    offsets = counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    piece_bytes = surfaces.take(id_lists.flatten()).fill_null(b"")
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, piece_bytes), b""
    ).to_pylist()
    texts = [text.removeprefix(b" ").decode(errors="replace") for text in joined]
    return pc.if_else(id_lists.is_null(), None, pa.array(texts, pa.string()))


register_pickle_by_value(__name__)
