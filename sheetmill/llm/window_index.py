"""Distributed index that links each document to the earlier text it may duplicate.

Documents are split into *reference blocks*. The index maps the fingerprint of every word window to
the first block that contains it, ordered by ``doc_id``. A document is linked only to the first
occurrence of each of its windows, so a passage shared by a million documents produces a million
links rather than all pairs.

There is one entry per word in the corpus, too many to shuffle as rows. Entries are serialized into
packets at about nine bytes each and sharded by the leading bits of their fingerprints.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.llm.batches import (
    Words,
    iter_chunk_slices,
    group_sorted_batches,
    counts_to_offsets,
    iter_run_slices,
    splitmix64,
    run_start_mask,
    window_fingerprints,
)
from sheetmill.storage.task_files import register_pickle_by_value

# A block contains the windows that start within this many consecutive words.
BLOCK_WORDS = 128
# Target input bytes per shard, so that a shard fits in one task regardless of corpus size.
SHARD_TEXT_BYTES = 4 << 20
MIN_SHARD_BITS = 8
# Each shuffle partitions by at most this many bits, since more would leave packets nearly empty.
BITS_PER_SHUFFLE = 12

_PACKET_SCHEMA = "shard long, fingerprints binary, holders binary"
_LINK_SCHEMA = "doc_id long, reference_id long, block int"


class _Entries(NamedTuple):
    fingerprint: np.ndarray
    doc_id: np.ndarray
    block: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Entries":
        return _Entries(*(values[indexer] for values in self))


def link_to_references(texts: DataFrame, width: int) -> DataFrame:
    """Link each ``doc_id`` to every earlier ``reference_id`` and ``block`` it may duplicate."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    bits = max(MIN_SHARD_BITS, math.ceil(math.log2(text_bytes / SHARD_TEXT_BYTES)))
    num_shuffles = math.ceil(bits / BITS_PER_SHUFFLE)
    stage_bits = [bits * stage // num_shuffles for stage in range(1, num_shuffles + 1)]

    # Packets depend on input order, so sort to keep the output deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    packets = sorted_texts.mapInArrow(
        partial(_index_texts, width=width, bits=stage_bits[0]), _PACKET_SCHEMA
    )
    for coarse_bits, fine_bits in pairwise(stage_bits):
        salt = F.pmod(F.hash("fingerprints"), F.lit(1 << (bits - coarse_bits)))
        packets = (
            packets.repartition("shard", salt)
            .sortWithinPartitions("shard", "fingerprints", "holders")
            .mapInArrow(
                partial(_reshard_packets, bits=fine_bits, at_once=1 << stage_bits[0]),
                _PACKET_SCHEMA,
            )
        )
    # Shards are equal in size, so round-robin assignment balances better than hash partitioning.
    num_partitions = min(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 << bits
    )
    partitioned = packets.repartitionById(num_partitions, F.col("shard").cast("int"))
    shards = partitioned.sortWithinPartitions("shard")
    return shards.mapInArrow(_link_shards, _LINK_SCHEMA).distinct()


def _index_texts(
    batches: Iterable[pa.RecordBatch], width: int, bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words = Words.of(batch["text"][chunk])
            starts, fingerprints = window_fingerprints(
                words.hashes(), words.text_of, width
            )
            if len(starts):
                text_indices = words.text_of[starts]
                blocks = (
                    starts - counts_to_offsets(words.counts)[text_indices]
                ) // BLOCK_WORDS
                doc_ids = batch["doc_id"][chunk].to_numpy()[text_indices]
                yield _pack(
                    _deduplicate_entries(
                        _Entries(fingerprints, doc_ids, blocks.astype(np.int32))
                    ),
                    bits,
                )


def _reshard_packets(
    batches: Iterable[pa.RecordBatch], bits: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    for _, packets in group_sorted_batches(batches, "shard"):
        for chunk in batched(_unpack(packets), at_once):
            yield _pack(_deduplicate_entries(_concatenate(chunk)), bits)


def _link_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, packets in group_sorted_batches(batches, "shard"):
        _, links = _find_repeats(_concatenate(_unpack(packets)))
        yield from links.to_batches()


def _find_repeats(entries: _Entries) -> tuple[np.ndarray, pa.Table]:
    """Return the indices of entries that repeat a fingerprint, and links to first occurrences."""
    order = np.argsort(entries.fingerprint)
    is_run_start = run_start_mask(entries.fingerprint[order])
    shared_idx = order[~(is_run_start & np.append(is_run_start[1:], True))]
    shared_idx = shared_idx[np.lexsort(entries.take(shared_idx)[::-1])]
    is_first = run_start_mask(entries.fingerprint[shared_idx])
    first_idx = shared_idx[is_first][np.cumsum(is_first) - 1]
    links = pa.table(
        {
            "doc_id": entries.doc_id[shared_idx],
            "reference_id": entries.doc_id[first_idx],
            "block": entries.block[first_idx],
        }
    ).filter(entries.doc_id[shared_idx] > entries.doc_id[first_idx])
    return shared_idx[~is_first], links.group_by(
        links.column_names, use_threads=False
    ).aggregate([])


def _deduplicate_entries(entries: _Entries) -> _Entries:
    """Keep one entry per fingerprint, so that a common passage cannot skew its shard.

    Each link found here is passed downstream as two entries that share a synthetic fingerprint.
    """
    repeat_idx, links = _find_repeats(entries)
    doc_id, reference_id, block = (values.to_numpy() for values in links.columns)
    link_fingerprints = np.ones(len(links), np.uint64)
    for values in (doc_id, reference_id, block):
        link_fingerprints = splitmix64(link_fingerprints + values.astype(np.uint64))
    is_first = np.ones(len(entries.block), bool)
    is_first[repeat_idx] = False
    link_entries = [
        _Entries(link_fingerprints, ids, block) for ids in (reference_id, doc_id)
    ]
    return _concatenate([entries.take(is_first), *link_entries])


def _concatenate(parts: Iterable[_Entries]) -> _Entries:
    return _Entries(*map(np.concatenate, zip(*parts)))


def _pack(entries: _Entries, bits: int) -> pa.RecordBatch:
    shards = (entries.fingerprint >> (64 - bits)).astype(np.min_scalar_type(1 << bits))
    order = np.argsort(shards, kind="stable")
    shards = shards[order]
    entries = entries.take(order)
    packets = {"shard": [], "fingerprints": [], "holders": []}
    codec = pa.Codec("zstd")
    for run in iter_run_slices(shards):
        fingerprint, doc_id, block = entries.take(run)
        payload = np.ediff1d(doc_id, to_begin=doc_id[0]).tobytes() + block.tobytes()
        packets["shard"].append(int(shards[run.start]))
        packets["fingerprints"].append(fingerprint.tobytes())
        packets["holders"].append(codec.compress(payload, asbytes=True))
    return pa.record_batch(packets)


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[_Entries]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for packet in batch.to_pylist():
            fingerprint = np.frombuffer(packet["fingerprints"], np.uint64)
            count = len(fingerprint)
            payload = codec.decompress(packet["holders"], 12 * count, asbytes=True)
            doc_id = np.cumsum(np.frombuffer(payload, np.int64, count))
            yield _Entries(
                fingerprint, doc_id, np.frombuffer(payload, np.int32, count, 8 * count)
            )


register_pickle_by_value(__name__)
