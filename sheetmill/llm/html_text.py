"""Extract the main text of web pages by removing each host's boilerplate.

The token streams (tags and words) of a host's pages are concatenated, and a suffix array finds long
substrings shared by distinct pages. Blocks covered by those substrings are boilerplate. Menus and
adverts that vary between pages never repeat, so unique blocks are also removed when the markup
places them outside the article.

Large hosts are split into *shards* of bounded size (the ``lane`` column), each with its own suffix
array. Per-shard substring counts are shuffled into *buckets* and summed. The total for a repeated
substring is sent back only to the shards that contain it, and the result is independent of the
sharding.

Most substrings occur once, and shuffling their counts would cost more than shuffling the pages.
Shards therefore compare sketches first and skip substrings that the sketches prove to be unique.
"""

from collections.abc import Callable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sheetmill.llm.batches import Words, counts_to_offsets, window_fingerprints
from sheetmill.llm.frames import checkpoint_and_release
from sheetmill.llm.html_blocks import (
    ARTICLE,
    MAIN,
    PLAIN,
    STRAY_ARTICLE,
    Page,
    parse_page,
)
from sheetmill.llm.sketches import (
    slots_to_buckets,
    filter_shared_slots,
    build_sketches,
    decode_slots,
)
from sheetmill.llm.suffix_array import count_substrings
from sheetmill.operators.partitioning import broadcast_if_small, null_safe_join
from sheetmill.storage.scratch import checkpoint
from sheetmill.storage.task_files import register_pickle_by_value

# Target shard size in pages and HTML bytes, provided enough pages remain to detect a repeat.
LANE_PAGES, LANE_BYTES = 256, 8 << 20
# Hash slots per byte of a host's HTML. At this ratio, about 3% of prose substrings collide.
SLOTS_PER_BYTE = 4

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_SHARD_KEYS = ("host", "lane")
_LIST_COLUMNS = ("substrings", "counts")
_PROSE_TAGS = tuple(f"<{tag}>" for tag in "p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_DIGEST_SCHEMA = "host long, lane int, digest long"
_SKETCH_SCHEMA = "host long, lane int, checksum long, bucket int, sketch binary"
_COUNT_SCHEMA = (
    "host long, lane int, bucket int, substrings array<long>, counts array<int>"
)
_TOTAL_SCHEMA = "host long, lane int, substrings array<long>, counts array<long>"
_TEXT_SCHEMA = (
    "page_id long, url string, text string, n_repeated_words long, n_marked_words long"
)


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 6,
    min_share: float = 0.05,
    strict_share: float = 0.8,
    min_pages: int = 3,
) -> DataFrame:
    """Extract the main ``text`` of each input row (``page_id``, ``url``, ``html``).

    Blocks are separated by a blank line. A block is boilerplate if most of its words fall in
    substrings of ``min_tokens`` tokens that occur on at least ``min_pages`` of the host's pages,
    regardless of host size. Two pages suffice if they make up ``min_share`` of the host. Pages with
    identical content count once. A mostly repeated page is treated as a near-duplicate and keeps
    its article. ``n_repeated_words`` counts the words removed as repeated boilerplate, and
    ``n_marked_words`` the additional words removed based on markup.

    Paragraphs and headings have a higher threshold in two cases. Inside a marked-up article they
    are kept, even if quoted elsewhere, unless they occur on ``strict_share`` of the pages and on at
    least four. Those shorter than ``min_tokens`` can match by chance through their surrounding
    tags, so they must occur on ``min_share`` of the pages.

    Null HTML yields empty text. Pages without a host are not compared with other pages. Duplicate
    input rows each produce an output row. Other input columns are dropped.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url", "html", _host_key().alias("host")
    )
    shard_plan = checkpoint(_plan_shards(pages, min_pages))
    shards = _parse_and_shard_pages(pages, shard_plan).groupBy(*_SHARD_KEYS)
    shared_slots = checkpoint_and_release(_find_shared_slots(shards, min_tokens))
    page_counts = _plan_page_counts(shards)

    def apply_per_shard(
        side_input: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        return shards.cogroup(side_input.groupBy(*_SHARD_KEYS)).applyInArrow(
            lambda rows, side_rows: func(_HostShard(rows, min_tokens), side_rows),
            schema,
        )

    def extract_shard_text(shard: _HostShard, side_rows: pa.Table) -> pa.Table:
        n_pages = pc.max(side_rows["n_pages"]).as_py()
        common_threshold = max(2, min_share * n_pages)
        strict_threshold = max(4, strict_share * n_pages)
        return shard.extract(
            side_rows,
            _BoilerplateThresholds(
                min(min_pages, common_threshold), common_threshold, strict_threshold
            ),
        )

    count_input = shared_slots.unionByName(page_counts, allowMissingColumns=True)
    repeats = _repeats(apply_per_shard(count_input, _HostShard.count, _COUNT_SCHEMA))
    extract_input = repeats.unionByName(page_counts, allowMissingColumns=True)
    return apply_per_shard(extract_input, extract_shard_text, _TEXT_SCHEMA)


class _BoilerplateThresholds(NamedTuple):
    """Minimum page counts for a block to be classified as boilerplate.

    ``likely`` is the default, ``common`` is for short paragraphs, ``sure`` for article paragraphs.
    """

    likely: float
    common: float
    sure: float


def _plan_page_counts(shards: GroupedData) -> DataFrame:
    """Return one row per shard with its host's distinct page count, ``n_pages``.

    ``copies`` lists the digests of duplicate pages that are counted by another shard.
    """
    digests = shards.applyInArrow(_distinct_digests, _DIGEST_SCHEMA).repartition(
        *_SHARD_KEYS
    )
    first_shards = digests.groupBy("host", "digest").agg(F.min("lane").alias("first"))
    host_sizes = first_shards.groupBy("host").agg(F.count("first").alias("n_pages"))
    duplicate_digest = F.when(F.col("lane") != F.col("first"), F.col("digest"))
    duplicates = (
        null_safe_join(digests, first_shards, ["host", "digest"])
        .groupBy(*_SHARD_KEYS)
        .agg(F.collect_list(duplicate_digest).alias("copies"))
    )
    return null_safe_join(duplicates, host_sizes, ["host"])


def _find_shared_slots(shards: GroupedData, min_tokens: int) -> DataFrame:
    """Return per-shard sketches of the substrings that may occur more than once in the host."""

    def compare_sketches(bucket: pa.Table) -> pa.Table:
        shared_slots = pa.array(
            filter_shared_slots(bucket["sketch"].to_pylist()), pa.binary()
        )
        return bucket.drop_columns("sketch").append_column("sketch", shared_slots)

    sketches = shards.applyInArrow(
        lambda rows: _HostShard(rows, min_tokens).sketches(), _SKETCH_SCHEMA
    )
    return sketches.groupBy("host", "bucket").applyInArrow(
        compare_sketches, _SKETCH_SCHEMA
    )


def _repeats(counts: DataFrame) -> DataFrame:
    """Return each shard's substrings that occur on two or more pages, with host-wide totals."""

    def sum_counts(bucket: pa.Table) -> pa.Table:
        substrings, shard_counts = (
            pc.list_flatten(bucket[name]).to_numpy() for name in _LIST_COLUMNS
        )
        lengths = pc.list_value_length(bucket["counts"]).to_numpy()
        shard_ids = np.repeat(bucket["lane"].to_numpy(), lengths)
        _, inverse = np.unique(substrings, return_inverse=True)
        totals = np.bincount(inverse, shard_counts).astype(np.int64)[inverse]
        is_repeated = totals > 1
        packed = _pack_counts(
            "lane", shard_ids[is_repeated], substrings[is_repeated], totals[is_repeated]
        )
        return _prepend_group_keys(bucket.select(["host"]), packed)

    return counts.groupBy("host", "bucket").applyInArrow(sum_counts, _TOTAL_SCHEMA)


def _pack_counts(
    name: str, keys: np.ndarray, substrings: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack substrings and counts into list columns, one row per key, to reduce shuffle cost."""
    order = np.argsort(keys)
    unique_keys, sizes = np.unique(keys, return_counts=True)
    offsets = pa.array(counts_to_offsets(sizes), pa.int32())
    list_columns = [
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (substrings, counts)
    ]
    return pa.table(
        [pa.array(unique_keys, pa.int32()), *list_columns], [name, *_LIST_COLUMNS]
    )


def _prepend_group_keys(group_keys: pa.Table, rows: pa.Table) -> pa.Table:
    keys = group_keys.take(np.zeros(len(rows), int))
    return pa.table(
        [*keys.columns, *rows.columns], [*keys.column_names, *rows.column_names]
    )


def _host_key() -> Column:
    hostname = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    return F.when(hostname.isNull(), F.xxhash64("page_id", "html")).otherwise(
        F.xxhash64(hostname)
    )


def _plan_shards(pages: DataFrame, min_pages: float) -> DataFrame:
    n_pages = F.count("*")
    n_bytes = F.sum(F.octet_length("html"))
    target_shards = F.ceil(F.greatest(n_pages / LANE_PAGES, n_bytes / LANE_BYTES))
    n_shards = F.least(
        target_shards, F.greatest(F.floor(n_pages / min_pages), F.lit(1))
    )
    return pages.groupBy("host").agg(
        n_shards.cast("int").alias("n_lanes"),
        F.greatest(n_bytes * SLOTS_PER_BYTE, F.lit(1)).alias("n_slots"),
    )


def _parse_and_shard_pages(pages: DataFrame, shard_plan: DataFrame) -> DataFrame:
    """Parse each page, compress it to a fraction of its HTML size and assign it to a shard.

    The shard hash is salted with the input partition id so that identical rows do not all land in
    one shard. It does not depend on row order, so a retried task makes the same assignment.

    ``n_slots`` is only set for hosts with multiple shards, which must all use the same value.
    """

    @F.arrow_udf("binary")
    def parse_and_compress(sources: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        parsed_pages = (parse_page(source.as_py() or "") for source in sources)
        serialised = ("\n".join([page.roles, *page.parts]) for page in parsed_pages)
        return pa.array(
            [compressor.compress(text.encode()) for text in serialised], pa.binary()
        )

    large_hosts = broadcast_if_small(shard_plan.filter("n_lanes > 1"))
    row_hash = F.hash("page_id", "url", "html", F.spark_partition_id())
    shard_id = F.coalesce(F.pmod(row_hash, "n_lanes"), F.lit(0))
    return pages.join(large_hosts, "host", "left").select(
        "host",
        shard_id.alias("lane"),
        "n_slots",
        "page_id",
        "url",
        parse_and_compress("html").alias("page"),
    )


def _deserialise_pages(rows: pa.Table) -> list[Page]:
    decompress = zstandard.ZstdDecompressor().decompress
    records = (
        decompress(compressed).decode().split("\n")
        for compressed in rows["page"].to_pylist()
    )
    return [Page(roles, parts) for roles, *parts in records]


def _select_content_blocks(page: Page) -> tuple[str, np.ndarray]:
    """Return the role of the page's candidate main text and a mask of the blocks with that role."""
    role = next(
        (role for role in (ARTICLE, MAIN, PLAIN) if role in page.roles), STRAY_ARTICLE
    )
    return role, np.array([block_role == role for block_role in page.roles], bool)


def _hash_pages(pages: list[Page]) -> np.ndarray:
    texts = (
        "\n".join(compress(page.parts[1::2], _select_content_blocks(page)[1])).encode()
        for page in pages
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64).view(np.int64)


def _distinct_digests(rows: pa.Table) -> pa.Table:
    return _prepend_group_keys(
        rows.select(_SHARD_KEYS),
        pa.table({"digest": np.unique(_hash_pages(_deserialise_pages(rows)))}),
    )


class _HostShard:
    """The concatenated token streams of one shard of a host's pages."""

    def __init__(self, rows: pa.Table, min_tokens: int):
        self.rows = rows
        self.min_tokens = min_tokens
        self.pages = _deserialise_pages(rows)
        parts = [part for page in self.pages for part in page.parts]
        self.tokens = Words.of(pa.array(parts, pa.large_string()))
        part_counts = [len(page.parts) for page in self.pages]
        self.page_of = np.repeat(np.arange(len(self.pages)), part_counts)[
            self.tokens.text_of
        ]
        self.starts, fingerprints = window_fingerprints(
            self.tokens.hashes(), self.page_of, min_tokens
        )
        self.substrings = fingerprints.view(np.int64)
        self.n_slots = (
            pc.max(rows["n_slots"]).as_py() or SLOTS_PER_BYTE * sum(map(len, parts)) + 1
        )

    def sketches(self) -> pa.Table:
        """Build one sketch of substring slots per bucket, tagged with the shard's ``checksum``."""
        by_bucket = build_sketches(self.substrings % self.n_slots)
        columns = {
            "checksum": np.full(len(by_bucket), self._checksum()),
            "bucket": pa.array(by_bucket.keys(), pa.int32()),
            "sketch": pa.array(by_bucket.values(), pa.binary()),
        }
        return _prepend_group_keys(self.rows.select(_SHARD_KEYS), pa.table(columns))

    def count(self, plan: pa.Table) -> pa.Table:
        """Count the deduplicated pages containing each candidate repeat, grouped by bucket."""
        digests, first_indices = np.unique(_hash_pages(self.pages), return_index=True)
        is_duplicate = np.isin(digests, pc.list_flatten(plan["copies"]).to_numpy())
        token_indices = np.flatnonzero(
            np.isin(self.page_of, first_indices[~is_duplicate])
        )
        starts, counts = count_substrings(
            self.tokens.codes[token_indices],
            self.page_of[token_indices],
            self.min_tokens,
        )
        fingerprint_by_start = np.zeros(len(self.page_of), np.int64)
        fingerprint_by_start[self.starts] = self.substrings
        substrings = fingerprint_by_start[token_indices[starts]]
        is_candidate = self._may_repeat(substrings, plan)
        substrings = substrings[is_candidate]
        counts = counts[is_candidate].astype(np.int32)
        packed = _pack_counts(
            "bucket", slots_to_buckets(substrings % self.n_slots), substrings, counts
        )
        return _prepend_group_keys(self.rows.select(_SHARD_KEYS), packed)

    def extract(
        self, repeats: pa.Table, thresholds: _BoilerplateThresholds
    ) -> pa.Table:
        doc_freq = self._spread(repeats)
        sizes = self.tokens.counts
        results = []
        offset = 0
        for page in self.pages:
            blocks = slice(offset + 1, offset + len(page.parts), 2)
            results.append(
                _extract_page_text(
                    page, sizes[blocks], doc_freq[blocks], thresholds, self.min_tokens
                )
            )
            offset += len(page.parts)
        field_types = {
            "text": pa.string(),
            "n_repeated_words": pa.int64(),
            "n_marked_words": pa.int64(),
        }
        columns = dict(
            zip(field_types, pa.array(results, pa.struct(field_types)).flatten())
        )
        return pa.table(
            {"page_id": self.rows["page_id"], "url": self.rows["url"], **columns}
        )

    def _checksum(self) -> int:
        return sum(map(xxhash.xxh3_64_intdigest, self.rows["page"].to_pylist())) % 2**63

    def _may_repeat(self, substrings: np.ndarray, plan: pa.Table) -> np.ndarray:
        """Return a mask of the substrings that hash to a shared slot.

        The input is re-read after sketching and may be partitioned differently. If the shard's
        pages have changed, its sketches are stale and every substring is treated as a candidate.
        """
        valid_sketches = plan.filter(pc.equal(plan["checksum"], self._checksum()))
        if not len(valid_sketches):
            return np.ones(len(substrings), bool)
        slots = decode_slots(
            valid_sketches["bucket"].to_pylist(), valid_sketches["sketch"].to_pylist()
        )
        return np.asarray(
            pc.is_in(pa.array(substrings % self.n_slots), pa.array(slots))
        )

    def _spread(self, repeats: pa.Table) -> np.ndarray:
        """Return each part's document frequency, the lower median over its tokens.

        A token's frequency is the highest page count of any substring that covers it.
        """
        substrings, totals = (pc.list_flatten(repeats[name]) for name in _LIST_COLUMNS)
        indices = (
            pc.index_in(pa.array(self.substrings), substrings).fill_null(-1).to_numpy()
        )
        starts = self.starts[indices >= 0]
        totals = totals.to_numpy()[indices[indices >= 0]]
        token_freq = np.ones(len(self.page_of), np.int64)
        for shift in range(self.min_tokens):
            token_freq[starts + shift] = np.maximum(token_freq[starts + shift], totals)
        sizes = self.tokens.counts
        sort_offsets = self.tokens.text_of * (token_freq.max(initial=0) + 1)
        sorted_freq = np.sort(sort_offsets + token_freq) - sort_offsets
        doc_freq = np.ones(len(sizes), np.int64)
        doc_freq[sizes > 0] = sorted_freq[
            (counts_to_offsets(sizes)[:-1] + (sizes - 1) // 2)[sizes > 0]
        ]
        return doc_freq


def _extract_page_text(
    page: Page,
    sizes: np.ndarray,
    doc_freq: np.ndarray,
    thresholds: _BoilerplateThresholds,
    min_tokens: int,
) -> tuple[str, int, int]:
    role, is_content = _select_content_blocks(page)
    is_prose = np.array(
        [tags.endswith(_PROSE_TAGS) for tags in page.parts[:-1:2]], bool
    )
    min_freq = np.where(
        is_prose & (sizes < min_tokens), thresholds.common, thresholds.likely
    )
    if role in (ARTICLE, STRAY_ARTICLE):
        min_freq = np.where(is_prose & is_content, thresholds.sure, min_freq)
    is_frequent = doc_freq >= min_freq
    n_content_words = sizes[is_content].sum()

    def generate_candidate_masks() -> Iterator[tuple[np.ndarray, float]]:
        """Yield boilerplate masks, each with the minimum fraction of content it must retain.

        The minimum prevents near-duplicate pages from losing their main text.
        """
        yield is_frequent, 0.25
        if n_content_words:
            # Estimate the near-duplicate count from the median word and treat them as one page.
            n_duplicates = np.median(np.repeat(doc_freq[is_content], sizes[is_content]))
            yield is_frequent & (doc_freq >= thresholds.likely * n_duplicates), 0.25
        yield is_frequent & (doc_freq >= thresholds.common), 0.25
        yield doc_freq >= thresholds.sure, 0.0 if role == PLAIN else 0.25

    valid_masks = (
        mask
        for mask, min_retained in generate_candidate_masks()
        if min_retained * n_content_words
        < sizes[is_content & ~mask].sum()
        < n_content_words
    )
    is_repeated = is_content & is_frequent
    if is_repeated.any():
        is_repeated = next(valid_masks, np.zeros_like(is_content))
    is_repeated = np.where(is_content, is_repeated, is_frequent)
    text = "\n\n".join(compress(page.parts[1::2], is_content & ~is_repeated))
    return (
        text,
        int(sizes[is_repeated].sum()),
        int(sizes[~is_content & ~is_repeated].sum()),
    )


register_pickle_by_value(__name__)
