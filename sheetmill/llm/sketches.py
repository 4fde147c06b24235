"""Sketches for detecting possible duplicate fingerprints, at under two bytes each instead of eight.

Each fingerprint maps to a *slot*; a fingerprint with no slot collision is guaranteed to be unique.
A *sketch* stores the sorted slots of a bucket as Rice-coded gaps: the low bits of each gap in
binary, and the rest in unary.
"""

import struct
from collections.abc import Sequence

import numpy as np

from sheetmill.llm.batches import iter_run_slices, run_start_mask
from sheetmill.storage.task_files import register_pickle_by_value

# Consecutive slots per bucket. A bucket's sketches are compared in a single task.
BUCKET_SLOTS = 1 << 25

# The number of gaps, then the number of low bits per gap (the Rice parameter).
_HEADER_FORMAT = "<IB"


def slots_to_buckets(slots: np.ndarray) -> np.ndarray:
    return slots // BUCKET_SLOTS


def build_sketches(slots: np.ndarray) -> dict[int, bytes]:
    """Build a sketch for each non-empty bucket. A duplicated slot is stored exactly twice."""
    slots = np.sort(slots)
    slots = np.concatenate([slots[:2], slots[2:][slots[2:] != slots[:-2]]])
    buckets = slots_to_buckets(slots)
    offsets = slots % BUCKET_SLOTS
    return {
        int(buckets[run.start]): _encode(offsets[run])
        for run in iter_run_slices(buckets)
    }


def filter_shared_slots(sketches: Sequence[bytes]) -> list[bytes]:
    """Filter each of a bucket's sketches to the slots that occur more than once in the bucket."""
    decoded = [_decode(sketch) for sketch in sketches]
    all_offsets = np.sort(np.concatenate(decoded))
    is_shared = np.zeros(BUCKET_SLOTS, bool)
    is_shared[all_offsets[~run_start_mask(all_offsets)]] = True
    return [
        _encode(offsets[is_shared[offsets] & run_start_mask(offsets)])
        for offsets in decoded
    ]


def decode_slots(buckets: Sequence[int], sketches: Sequence[bytes]) -> np.ndarray:
    """Decode one or more sketches into a single array of slots."""
    return np.concatenate(
        [
            bucket * BUCKET_SLOTS + _decode(sketch)
            for bucket, sketch in zip(buckets, sketches)
        ]
    )


def _encode(sorted_offsets: np.ndarray) -> bytes:
    gaps = np.diff(sorted_offsets, prepend=0).astype(np.int32)
    width = (int(gaps.sum()) // (2 * len(gaps) + 1)).bit_length()
    low = (gaps >> np.arange(width, dtype=np.int32)[:, None]) & 1
    unary_ends = np.cumsum((gaps >> width) + 1)
    high = np.zeros(unary_ends.max(initial=0), bool)
    high[unary_ends - 1] = True
    bits = np.append(low == 1, high)
    return struct.pack(_HEADER_FORMAT, len(gaps), width) + np.packbits(bits).tobytes()


def _decode(sketch: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, sketch)
    bits = np.unpackbits(
        np.frombuffer(sketch, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
    )
    low = (1 << np.arange(width)) @ bits[: width * count].reshape(width, count)
    high = np.flatnonzero(bits[width * count :]) - np.arange(count)
    return (high << width) + np.cumsum(low)


register_pickle_by_value(__name__)
