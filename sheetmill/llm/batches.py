"""Executor-side Arrow and NumPy helpers shared by the corpus operators."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sheetmill.storage.task_files import register_pickle_by_value

# Batches are processed in chunks of this size, as intermediate arrays are much larger than the text.
CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """The words of multiple texts, flattened and dictionary-encoded."""

    codes: np.ndarray
    vocabulary: pa.Array
    text_of: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on whitespace. Equal words share a code, which indexes ``vocabulary``."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        non_empty = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(words.indices.to_numpy(), words.dictionary, text_indices, counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across batches."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.codes
        ]


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES`` text bytes or list elements, never splitting a value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return iter_run_slices(
        np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    bounds = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a sorted partition by key, streaming each group's batches without materialising it."""
    sub_batches = (
        batch[run]
        for batch in batches
        for run in iter_run_slices(batch[key].to_numpy())
    )
    return groupby(sub_batches, lambda sub_batch: sub_batch[key][0].as_py())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit values to pseudorandom ones using SplitMix64."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_fingerprints(
    hashes: np.ndarray, group_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and 64-bit fingerprint of each sliding window of ``width`` hashes.

    Windows that cross a group boundary are excluded.
    """
    n_windows = max(len(hashes) - width + 1, 0)
    fingerprints = np.zeros(n_windows, np.uint64)
    for offset, multiplier in enumerate(
        splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    ):
        fingerprints += hashes[offset : offset + n_windows] * multiplier
    starts = np.flatnonzero(group_ids[:n_windows] == group_ids[width - 1 :])
    return starts, fingerprints[starts]


register_pickle_by_value(__name__)
