"""Document quality scoring with a factorisation machine over word, structure and metadata features.

Pairwise interactions let the model learn, for instance, that a low distinct word count is only
suspicious in a long text. It is trained on the driver from a bounded sample of labelled documents.
Scoring is a single pass over the full texts, needs no shuffle, and is linear in text length.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.llm.batches import (
    Words,
    iter_chunk_slices,
    counts_to_offsets,
    run_start_mask,
)
from sheetmill.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from sheetmill.llm.frames import bounded_sample
from sheetmill.storage.task_files import register_pickle_by_value

WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10
# The fraction of a text's bytes in each of these classes is used as a structure statistic.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&<>{}~^",
    "|",
    "\n",
)

_NUM_STATISTICS = len(CHARACTER_CLASSES) + 6
_WORD_FEATURE_OFFSET = _NUM_STATISTICS + METADATA_BUCKETS
_NUM_FEATURES = _WORD_FEATURE_OFFSET + WORD_BUCKETS
# Floor the standard deviation and clip z-scores so low-variance statistics and outliers can't dominate.
_MIN_SPREAD, _MAX_DEVIATIONS = 0.05, 6.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its standardisation parameters and metadata expressions."""

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def score(self) -> Column:
        """Return the probability that a document is high quality. Null text is scored as empty."""
        machine = self.machine
        mean = self.centre
        std = self.spread

        @F.arrow_udf("double")
        def predict(texts: pa.Array, tags: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in iter_chunk_slices(texts):
                features = extract_features(texts[chunk], tags[chunk])
                values = _standardise(features.feature, features.value, mean, std)
                scores[chunk] = machine.probabilities(features._replace(value=values))
            return pa.array(scores)

        return predict("text", _hash_metadata(self.metadata))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_training_rows: int = 10_000,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a quality classifier from ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    ``metadata`` lists SQL expressions over the documents, used as categorical features in which
    null is its own category. At most ``max_training_rows`` labelled documents, sampled by a seeded
    hash, are collected. Regardless of length, each has at most ``WORD_BUCKETS`` word features plus
    a few statistics and metadata features.

    Null labels and ids are ignored, multiple labels for an id are averaged, and documents are
    deduplicated by id. If there are no valid labels, the model scores every document 0.5.
    """
    valid_labels = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.avg(F.col("label").cast("double")).alias("label"))
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, "doc_id", max_training_rows, config.seed)
    )
    features_udf = F.arrow_udf(
        _extract_feature_lists, "feature array<short>, value array<float>"
    )
    sample = (
        docs.select(
            "doc_id",
            F.struct("text", _hash_metadata(metadata).alias("tags")).alias("document"),
        )
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("document").alias("document"))
        .select(
            "doc_id",
            "label",
            features_udf("document.text", "document.tags").alias("features"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    rows = [
        (row["feature"].values.to_numpy(), row["value"].values.to_numpy())
        for row in sample["features"]
    ]
    mean = np.zeros(_NUM_FEATURES, np.float32)
    std = np.ones(_NUM_FEATURES, np.float32)
    if rows:
        statistics = np.array([values[:_NUM_STATISTICS] for _, values in rows])
        mean[:_NUM_STATISTICS] = statistics.mean(axis=0)
        std[:_NUM_STATISTICS] = np.maximum(statistics.std(axis=0), _MIN_SPREAD)
    rows = [
        (feature_ids, _standardise(feature_ids, values, mean, std))
        for feature_ids, values in rows
    ]
    machine = FactorisationMachine.fit(
        rows, sample["label"].to_numpy(), _NUM_FEATURES, config
    )
    return QualityModel(machine, mean, std, tuple(metadata))


def extract_features(texts: pa.Array, tags: pa.Array) -> SparseRows:
    """Extract each text's structure statistics, hashed metadata and L2-normalised hashed words."""
    n_texts, words = len(texts), Words.of(texts)
    buckets = (words.hashes() % WORD_BUCKETS).astype(np.int64)
    flat_indices, term_counts = np.unique(
        words.text_of * WORD_BUCKETS + buckets, return_counts=True
    )
    row, bucket = np.divmod(flat_indices, WORD_BUCKETS)
    term_freqs = term_counts / words.counts[row]

    n_words = np.maximum(words.counts, 1)
    bigrams = (words.text_of[1:] * WORD_BUCKETS + buckets[1:]) * WORD_BUCKETS + buckets[
        :-1
    ]
    is_same_text = words.text_of[1:] == words.text_of[:-1]
    bigrams = np.sort(bigrams[is_same_text])
    adjacent_repeat_rows = words.text_of[1:][
        is_same_text & (words.codes[1:] == words.codes[:-1])
    ]
    class_counts = _count_character_classes(texts)
    n_bytes = np.maximum(class_counts.sum(axis=1), 1)
    statistics = np.column_stack(
        [
            # Smooth the denominator so one capital or full stop can't inflate a short text's ratio.
            np.sqrt(class_counts[:, 1:] / (n_bytes[:, None] + 50)),
            np.log1p(words.counts),
            np.log((n_bytes + 50) / (words.counts + 8)),
            np.bincount(row, term_counts - 1, n_texts) / n_words,
            np.sqrt(
                np.bincount(row, term_freqs * (term_counts - 1), n_texts) / n_words
            ),
            np.bincount(
                bigrams[~run_start_mask(bigrams)] // WORD_BUCKETS**2, minlength=n_texts
            )
            / n_words,
            np.bincount(adjacent_repeat_rows, minlength=n_texts) / (words.counts + 8),
        ]
    )
    statistic_row, statistic_idx = np.divmod(
        np.arange(statistics.size), _NUM_STATISTICS
    )
    tag_row = pc.list_parent_indices(tags).to_numpy()
    tag = tags.flatten().to_numpy()
    return SparseRows(
        n_texts,
        np.concatenate([statistic_row, tag_row, row]),
        np.concatenate(
            [statistic_idx, _NUM_STATISTICS + tag, _WORD_FEATURE_OFFSET + bucket]
        ),
        np.concatenate([statistics.ravel(), np.ones(len(tag)), np.sqrt(term_freqs)]),
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (F.hash(F.lit(expr), F.expr(expr).cast("string")) for expr in metadata)
    return F.array(*(F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes)).cast(
        "array<int>"
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's bytes per class: unclassified first, then each of ``CHARACTER_CLASSES``."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    n_classes = len(CHARACTER_CLASSES) + 1
    flat_indices = np.repeat(np.arange(len(texts)) * n_classes, list(map(len, encoded)))
    flat_indices += np.frombuffer(
        b"".join(encoded).translate(byte_to_class.tobytes()), np.uint8
    )
    return np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )


def _extract_feature_lists(texts: pa.Array, tags: pa.Array) -> pa.Array:
    arrays = []
    for chunk in iter_chunk_slices(texts):
        features = extract_features(texts[chunk], tags[chunk])
        order, offsets = np.argsort(features.row, kind="stable"), counts_to_offsets(
            np.bincount(features.row)
        )
        columns = [
            features.feature[order].astype(np.int16),
            features.value[order].astype(np.float32),
        ]
        columns = [pa.ListArray.from_arrays(offsets, values) for values in columns]
        arrays.append(pa.StructArray.from_arrays(columns, ["feature", "value"]))
    return pa.concat_arrays(arrays)


def _standardise(
    feature_ids: np.ndarray, values: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    return np.clip(
        (values - mean[feature_ids]) / std[feature_ids],
        -_MAX_DEVIATIONS,
        _MAX_DEVIATIONS,
    )


register_pickle_by_value(__name__)
