"""Near-duplicate detection with SimHash, using a segment-popcount embedding to find candidates.

A 64-bit fingerprint is split into segments whose popcounts are its coordinates on a grid. Flipping
a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints. A range join on the grid therefore finds every
close pair, and each candidate is then verified by its exact Hamming distance.

Fingerprints are deduplicated before the join, so any number of exact copies is a single point.
"""

import math
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName
from sheetmill.llm.frames import join_salted, unique_column_name
from sheetmill.operators.components import with_component
from sheetmill.storage.scratch import checkpoint
from sheetmill.storage.task_files import register_pickle_by_value

SHINGLE_SEED = 42
# Skewed cells are split into tiles of about this many points, each compared in its own task.
TILE_POINTS = 256

_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the SimHash: a bit is set if it is set in the XXH64 of over half the shingles.

    Shingles are n-grams of ``shingle_words`` words, ASCII-lowercased and joined by a space,
    including duplicates. A shorter text is a single shingle, and a text without words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary())
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in encoded],
            pa.int64(),
        )

    return simhash_udf(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts form one group. Null ids are
    ignored, so ``component_id`` is null only if no document in the group has an id.
    """
    fingerprints = checkpoint(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    representatives = _find_group_representatives(
        fingerprints, F.col("doc_id"), max_distance, segments
    )
    grouped = join_salted(fingerprints, representatives, ["fingerprint"])
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Keep exactly one row, unchanged, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by content hash, so the result
    is deterministic.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = checkpoint(docs.select(row_key.alias("identity"), fingerprint))
    representatives = _find_group_representatives(
        fingerprints, F.col("identity"), max_distance, segments
    )

    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "place")
    other_columns = F.to_json(F.struct("*").dropFields("text"))
    return (
        docs.withColumn(rank_col, F.xxhash64(other_columns))
        .withColumn(key_col, row_key)
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(
            representatives.select(F.col("leader").alias(key_col)), key_col, "left_semi"
        )
        .drop(key_col, rank_col)
    )


def find_close_pairs(
    points: DataFrame, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Return pairs (``node`` < ``other``) of ``fingerprint`` values within ``max_distance`` bits.

    Each point is replicated to the cells within half the distance, so close points share a cell.
    More ``segments`` give fewer false candidates: with 32, about one unrelated pair in 10^10 shares
    a cell by chance. A point then expands to about 50 cells, but to over 1,000 at a distance of 3
    or 4, where 16 or 8 segments are cheaper. The result does not depend on ``segments``.
    """
    if segments not in (2, 4, 8, 16, 32):
        raise ValueError("segments must be 2, 4, 8, 16 or 32")
    point_cells = _explode_neighbour_cells(
        points, math.ceil(max_distance / 2), segments
    )
    cell_size = F.count("*").over(Window.partitionBy("cell"))
    candidates = checkpoint(
        point_cells.withColumn("crowd", cell_size).filter("crowd > 1")
    )

    num_tiles = F.ceil(F.col("crowd") / TILE_POINTS)
    assigned_tile = F.pmod(F.xxhash64("fingerprint"), num_tiles).alias("tile")
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile")
    left = candidates.select("cell", assigned_tile, F.col("fingerprint").alias("node"))
    right = candidates.select("cell", all_tiles, F.col("fingerprint").alias("other"))
    coord_pairs = zip(
        _segment_popcounts("node", segments), _segment_popcounts("other", segments)
    )
    manhattan_distance = sum(F.abs(a - b) for a, b in coord_pairs)
    hamming_distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
    return (
        left.join(right, ["cell", "tile"])
        .filter((F.col("node") < F.col("other")) & (manhattan_distance <= max_distance))
        .filter(hamming_distance <= max_distance)
        .select("node", "other")
        .distinct()
    )


def _find_group_representatives(
    fingerprints: DataFrame, rank: Column, max_distance: int, segments: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its group's minimum ``rank`` as ``leader``."""
    points = fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("leader"))
    edges = find_close_pairs(points, max_distance, segments)
    members = checkpoint(with_component(points, "fingerprint", edges))
    representatives = members.groupBy("component").agg(F.min("leader").alias("leader"))
    return join_salted(members.drop("leader"), representatives, ["component"]).drop(
        "component"
    )


def _segment_popcounts(fingerprint_col: str, segments: int) -> list[Column]:
    width = 64 // segments
    return [
        F.bit_count(
            F.shiftrightunsigned(fingerprint_col, shift).bitwiseAND((1 << width) - 1)
        )
        for shift in range(0, 64, width)
    ]


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segments: int
) -> DataFrame:
    """Pair each ``fingerprint`` with every ``cell`` within ``radius``.

    A cell id encodes its grid coordinates as one digit per axis.
    """
    base = 64 // segments + 1
    strides = [F.lit(base**axis).cast("long") for axis in range(segments)]
    origin_cell = sum(
        coord * stride
        for coord, stride in zip(_segment_popcounts("fingerprint", segments), strides)
    )
    moves = [
        (strides[0], 0),
        *((stride, step) for stride in strides for step in (-1, 1)),
    ]
    exploded_moves = F.inline(
        F.array(
            *(
                F.struct(stride.alias("stride"), F.lit(step).alias("step"))
                for stride, step in moves
            )
        )
    )
    point_cells = points.select("fingerprint", origin_cell.alias("cell"))
    for hop in range(radius):
        point_cells = (
            point_cells.select("*", exploded_moves)
            .filter(f"cell div stride % {base} + step BETWEEN 0 AND {base - 1}")
            .selectExpr("fingerprint", "cell + step * stride AS cell")
        )
        if hop:
            point_cells = point_cells.distinct()
    return point_cells


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLE_BATCH_SIZE])
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes)), "little", signed=True
    )


register_pickle_by_value(__name__)
