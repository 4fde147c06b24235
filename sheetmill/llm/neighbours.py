"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Every vector is assigned to a cell. A query probes cells, nearest first, until it has enough
candidates, which are then reranked by exact cosine similarity. The required search depth depends on
the data, so it is tuned against brute-force search on a sample of the queries.

Entries are ordered by cell and split into evenly sized *shards*, so many small cells share a task
and a skewed cell is spread across many. Queries are shuffled to the shards they probe. Neither side
is broadcast or collected, only the codebooks and the sizes of at most ``MAX_CENTROIDS ** 2`` cells.

Input DataFrames have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or if
its vector is null, zero or has a null or non-finite component. Rows are deduplicated by id, keeping
the smallest vector. Shorter vectors are zero-padded.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.llm.batches import (
    group_sorted_batches,
    counts_to_offsets,
    iter_run_slices,
    splitmix64,
    run_start_mask,
)
from sheetmill.llm.frames import bounded_sample
from sheetmill.llm.multi_index import Codebooks, unit
from sheetmill.operators.partitioning import spread
from sheetmill.storage.scratch import checkpoint, checkpoint_with_metrics
from sheetmill.storage.task_files import register_pickle_by_value

log = logging.getLogger(__name__)

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 1_024
SHARD_ENTRIES = 2_048
QUERIES_AT_ONCE = 512

_ENTRY_SCHEMA = "vec_id long, vector array<double>, cell long"
_PROBE_SCHEMA = "vec_id long, vector array<double>, shard long, cells array<int>"
_HIT_SCHEMA = "query_id long, vec_id long, cell long, score double"


@dataclass(frozen=True)
class MultiIndex:
    """The valid vectors with their assigned cells (``entries``), and the entry count per cell."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    dimensions: int


def build_index(
    vectors: DataFrame, max_training_rows: int = 20_000, seed: int = 42
) -> MultiIndex:
    """Index all vectors, with codebooks fitted on a seeded sample of ``max_training_rows``."""
    valid_vectors, metrics = checkpoint_with_metrics(
        _clean_vectors(vectors), count=F.count("*"), dimensions=F.max(F.size("vector"))
    )
    dimensions = metrics["dimensions"] or 1
    sample = bounded_sample(valid_vectors, "vec_id", max_training_rows, seed).toArrow()
    points = (
        _to_matrix(sample["vector"], dimensions)
        if len(sample)
        else np.ones((1, dimensions))
    )
    n_centroids = min(
        math.isqrt(metrics["count"] // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
    )
    codebooks = Codebooks.fit(points, n_centroids, seed)

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = codebooks.cells_of(_to_matrix(batch["vector"], dimensions))
            yield batch.append_column("cell", pa.array(cells))

    entries = checkpoint(valid_vectors.mapInArrow(assign_cells, _ENTRY_SCHEMA))
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes, dimensions)


def tune_search_depth(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    max_sample_queries: int = 256,
    seed: int = 42,
) -> int:
    """Return the minimum number of entries to scan to reach ``target_recall`` on sampled queries.

    The ground truth for the sample comes from a single brute-force scan of all entries.
    """
    sample = bounded_sample(
        _clean_vectors(queries), "vec_id", max_sample_queries, seed
    ).toArrow()
    dimensions = index.dimensions

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _Shard(pa.table(batch), dimensions, k).rank(
                sample, every_cell=True
            )

    ground_truth = _top_k_hits(
        index.entries.mapInArrow(brute_force_search, _HIT_SCHEMA), k
    ).groupBy("query_id")
    true_cells = dict(ground_truth.agg(F.collect_list("cell")).collect())
    depths = []
    for query_id, query in zip(
        sample["vec_id"].to_pylist(), _to_matrix(sample["vector"], dimensions)
    ):
        remaining_cells, n_scanned = true_cells.get(query_id, []), 0
        probe_order = index.codebooks.traverse(query)
        while remaining_cells:
            cell = next(probe_order)
            depths += [n_scanned + 1] * remaining_cells.count(cell)
            remaining_cells = [other for other in remaining_cells if other != cell]
            n_scanned += index.cell_sizes[cell]
    required_depths = np.array(depths or [1])
    depth = int(np.quantile(required_depths, target_recall, method="higher"))
    stats = np.mean(required_depths <= depth), depth, index.cell_sizes.sum()
    log.info("recall %.3f against brute force when visiting %d of %d entries", *stats)
    return depth


def search(index: MultiIndex, queries: DataFrame, k: int, depth: int) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in the cells holding its first ``depth`` entries.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (exact cosine similarity), with ties
    broken by the smaller id. The entry with the query's own id is excluded. A query gets fewer than
    ``k`` rows only if the index is too small. A query with more dimensions than the index raises an
    error.
    """
    codebooks = index.codebooks
    sizes = index.cell_sizes
    dimensions = index.dimensions
    cell_offsets = counts_to_offsets(sizes)

    @F.arrow_udf("long")
    def assign_shard(vec_ids: pa.Array, cells: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        hashes = splitmix64(vec_ids.to_numpy().view(np.uint64)) >> 1
        return pa.array(
            (cell_offsets[cells] + hashes.view(np.int64) % sizes[cells])
            // SHARD_ENTRIES
        )

    route = partial(
        _route_queries,
        codebooks=codebooks,
        sizes=sizes,
        dimensions=dimensions,
        depth=max(depth, k + 1),
    )
    hits = (
        index.entries.withColumn("shard", assign_shard("vec_id", "cell"))
        .unionByName(
            spread(_clean_vectors(queries), "vec_id").mapInArrow(route, _PROBE_SCHEMA),
            True,
        )
        .repartition("shard")
        .sortWithinPartitions("shard", F.isnull("cell"))
        .mapInArrow(partial(_rerank, dimensions=dimensions, k=k), _HIT_SCHEMA)
    )
    return _top_k_hits(hits, k).select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    df = vectors.select(F.col("vec_id").cast("long"), vector)
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = df.filter(
        df.vec_id.isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > dimensions:
        raise ValueError(f"a vector has more than the index's {dimensions} dimensions")
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    codebooks: Codebooks,
    sizes: np.ndarray,
    dimensions: int,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed shard, listing the cells to probe in that shard."""
    cell_sizes = sizes.tolist()
    cell_offsets = counts_to_offsets(sizes)
    first_shard = (cell_offsets[:-1] // SHARD_ENTRIES).tolist()
    last_shard = ((cell_offsets[1:] - 1) // SHARD_ENTRIES).tolist()
    for batch in batches:
        for query_idx, query in enumerate(_to_matrix(batch["vector"], dimensions)):
            cells_by_shard, n_candidates = {}, 0
            for cell in filter(cell_sizes.__getitem__, codebooks.traverse(query)):
                for shard in range(first_shard[cell], last_shard[cell] + 1):
                    cells_by_shard.setdefault(shard, []).append(cell)
                n_candidates += cell_sizes[cell]
                if n_candidates >= depth:
                    break
            yield (
                batch.take(np.full(len(cells_by_shard), query_idx))
                .append_column("shard", pa.array(cells_by_shard.keys(), pa.int64()))
                .append_column(
                    "cells", pa.array(cells_by_shard.values(), pa.list_(pa.int32()))
                )
            )


def _rerank(
    batches: Iterable[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each shard's entries, which sort first, then stream its queries and score them."""
    for _, shard_batches in group_sorted_batches(batches, "shard"):
        entries, shard = [], None
        for batch in shard_batches:
            n_entries = len(batch) - batch["cell"].null_count
            if n_entries:
                entries.append(batch[:n_entries])
            if entries and n_entries < len(batch):
                shard = shard or _Shard(pa.Table.from_batches(entries), dimensions, k)
                yield from shard.rank(pa.table(batch[n_entries:]))


class _Shard:
    """An in-memory subset of the index entries, sorted by cell."""

    def __init__(self, entries: pa.Table, dimensions: int, k: int):
        vectors = _to_matrix(entries["vector"], dimensions)
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        # Among duplicate vectors, only the k + 1 smallest ids can appear in any query's top k.
        group_ids = np.unique(
            vectors.view(f"V{8 * dimensions}").ravel(), return_inverse=True
        )[1]
        order = np.lexsort((ids, group_ids, cells))
        order = order[_positions_within_runs(group_ids[order]) <= k]
        self.ids = ids[order]
        self.cells = cells[order]
        self.vectors = vectors[order]
        self.k = k
        self.units = unit(self.vectors)

    def rank(
        self, queries: pa.Table, every_cell: bool = False
    ) -> Iterator[pa.RecordBatch]:
        for batch in queries.to_batches(QUERIES_AT_ONCE):
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["vector"], self.units.shape[1])
            normalised = unit(vectors)
            approx_scores = (
                normalised @ self.units.T
                if every_cell
                else self._compare(normalised, batch["cells"])
            )
            approx_scores[ids[:, None] == self.ids] = -np.inf
            # Matmul rounding varies by position, so it only selects candidates; exact scores decide ties.
            kth = -min(self.k, len(self.ids))
            threshold = np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-9
            query_idx, entry_idx = np.nonzero(approx_scores > threshold)
            a, b = vectors[query_idx], self.vectors[entry_idx]
            scores = (a * b).sum(axis=1) / (
                np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
            )
            order = np.lexsort((self.ids[entry_idx], -scores, query_idx))
            columns = [
                ids[query_idx],
                self.ids[entry_idx],
                self.cells[entry_idx],
                scores,
            ]
            hits = pa.record_batch(columns, ["query_id", "vec_id", "cell", "score"])
            yield hits.take(order[_positions_within_runs(query_idx[order]) < self.k])

    def _compare(self, queries: np.ndarray, probed_cells: pa.Array) -> np.ndarray:
        """Compute the cosine similarity between each query and the entries in its probed cells."""
        similarities = np.full((len(queries), len(self.ids)), -np.inf)
        cells = probed_cells.flatten().to_numpy()
        order = np.argsort(cells)
        cells = cells[order]
        query_idx = pc.list_parent_indices(probed_cells).to_numpy()[order]
        for run in iter_run_slices(cells):
            start, end = np.searchsorted(
                self.cells, [cells[run.start], cells[run.start] + 1]
            )
            similarities[query_idx[run], start:end] = (
                queries[query_idx[run]] @ self.units[start:end].T
            )
        return similarities


def _positions_within_runs(values: np.ndarray) -> np.ndarray:
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(np.where(run_start_mask(values), indices, 0))


register_pickle_by_value(__name__)
