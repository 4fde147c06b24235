"""Sample segmentations from a subword lattice using forward filtering and backward sampling.

The forward pass sums the weights of all paths to each position. The backward pass starts at the end
and samples each piece in proportion to its weight times the forward sum at its start, so each
segmentation is drawn with exactly its normalised weight (Kudo, "Subword regularization", 2018).

A piece cannot span a byte pair that occurs in no piece, so texts are split at those pairs into
*units* (roughly words) with independent lattices. Filtering runs once per distinct unit in a batch,
and both passes are vectorised across units.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sheetmill.llm.batches import counts_to_offsets, splitmix64
from sheetmill.storage.task_files import register_pickle_by_value


class PieceSet:
    """A vocabulary of byte pieces with a log weight per id. Every single byte must be a piece."""

    def __init__(self, ids: Mapping[bytes, int], log_weights: np.ndarray):
        self.log_weights = log_weights
        self.joinable = np.zeros((256, 256), bool)
        # Build a trie of the reversed pieces. Each arc is keyed by node * 256 + byte.
        arcs, piece_id_by_node = {}, {}
        for piece, piece_id in ids.items():
            self.joinable[list(piece[:-1]), list(piece[1:])] = True
            node = 0
            for byte in reversed(piece):
                node = arcs.setdefault(node * 256 + byte, len(arcs) + 1)
            piece_id_by_node[node] = piece_id
        self._arcs, self._targets = map(np.array, zip(*sorted(arcs.items())))
        self._piece_at = np.full(len(arcs) + 1, -1, np.int32)
        self._piece_at[list(piece_id_by_node)] = list(piece_id_by_node.values())

    def ending_at(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return offsets, ids and lengths of the pieces ending at each position, longest first."""
        active = np.arange(len(ends))
        nodes = np.zeros(len(ends), np.int64)
        counts = np.zeros(len(ends), np.int64)
        matches = []
        while len(active):
            length = len(matches) + 1
            arc_keys = nodes * 256 + data[ends[active] - length]
            arc_indices = np.searchsorted(self._arcs[:-1], arc_keys)
            has_arc = self._arcs[arc_indices] == arc_keys
            nodes = self._targets[arc_indices]
            is_piece = has_arc & (self._piece_at[nodes] >= 0)
            matches.append((active[is_piece], self._piece_at[nodes[is_piece]]))
            counts[matches[-1][0]] += 1
            can_extend = has_arc & (max_lengths[active] > length)
            active = active[can_extend]
            nodes = nodes[can_extend]

        offsets = counts_to_offsets(counts)
        ids, lengths = np.empty((2, offsets[-1]), np.int32)
        for length, (end_indices, piece_ids) in enumerate(matches, 1):
            counts[end_indices] -= 1
            output_indices = offsets[end_indices] + counts[end_indices]
            ids[output_indices], lengths[output_indices] = piece_ids, length
        return offsets, ids, lengths


class _Lattice:
    """Forward-filtered lattices for a batch of distinct units.

    A node is a position in a unit, and its incoming edges are the pieces that end there. Nodes are
    ordered by position, then by descending unit length, so each forward step is a contiguous slice.
    """

    def __init__(self, units: pa.LargeBinaryArray, pieces: PieceSet):
        unit_offsets = np.frombuffer(units.buffers()[1], np.int64, len(units) + 1)
        data = np.frombuffer(units.buffers()[2], np.uint8)
        sizes = np.diff(unit_offsets)
        longest_first = np.argsort(-sizes)
        layer_sizes = np.cumsum(np.bincount(sizes)[::-1])[::-1]
        layer_offsets = counts_to_offsets(layer_sizes)
        position = np.repeat(np.arange(len(layer_sizes)), layer_sizes)[len(units) :]
        unit_rank = np.arange(len(units), layer_offsets[-1]) - layer_offsets[position]

        ends = unit_offsets[longest_first[unit_rank]] + position
        offsets, self.piece, self.length = pieces.ending_at(data, ends, position)
        degrees = np.diff(offsets)
        self.source = layer_offsets[
            np.repeat(position, degrees) - self.length
        ] + np.repeat(unit_rank, degrees)
        self.first_edge = np.append(np.zeros(len(units), np.int64), offsets)
        self.last_node = layer_offsets[sizes] + np.argsort(longest_first)
        self.chance = self._filter_forward(
            layer_offsets, pieces.log_weights[self.piece]
        )

    def _filter_forward(
        self, layer_offsets: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Return each edge's probability, conditional on the path reaching its target node."""
        log_sums = np.zeros(layer_offsets[-1])
        probs = np.empty(len(log_weights))
        for start, end in pairwise(layer_offsets[1:]):
            offsets = self.first_edge[start : end + 1]
            edges = slice(offsets[0], offsets[-1])
            degrees = offsets[1:] - offsets[:-1]
            group_starts = offsets[:-1] - offsets[0]
            scores = log_sums[self.source[edges]] + log_weights[edges]
            max_scores = np.maximum.reduceat(scores, group_starts)
            weights = np.exp(scores - max_scores.repeat(degrees))
            totals = np.add.reduceat(weights, group_starts)
            log_sums[start:end] = max_scores + np.log(totals)
            probs[edges] = weights / totals.repeat(degrees)
        # Each node's last edge absorbs any probability mass lost to floating-point rounding.
        probs[self.first_edge[layer_offsets[1] + 1 :] - 1] = np.inf
        return probs

    def draw_edges(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        edges = self.first_edge[nodes]
        pending = np.arange(len(nodes))
        while len(pending):
            uniforms = uniforms - self.chance[edges[pending]]
            remaining = np.flatnonzero(uniforms >= 0)
            pending = pending[remaining]
            uniforms = uniforms[remaining]
            edges[pending] += 1
        return edges


def sample_segmentations(
    texts: list[bytes], seeds: np.ndarray, pieces: PieceSet
) -> pa.ListArray:
    """Sample one segmentation per text and return its piece ids.

    Each random draw hashes the text's seed and a byte position, so results are independent of
    batching.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if not len(data):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    text_offsets = counts_to_offsets(np.array([len(text) for text in texts]))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~pieces.joinable[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    unit_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(unit_offsets), pa.py_buffer(data)]
    units = pa.Array.from_buffers(
        pa.large_binary(), len(unit_offsets) - 1, buffers
    ).dictionary_encode()
    lattice = _Lattice(units.dictionary, pieces)

    salts = np.repeat(
        seeds - text_offsets[:-1], np.diff(np.searchsorted(unit_offsets, text_offsets))
    )
    nodes = lattice.last_node[units.indices.to_numpy()]
    ends = unit_offsets[1:]
    piece_ending_at = np.full(len(data) + 1, -1, np.int32)
    while len(nodes):
        uniforms = (splitmix64((salts + ends).view(np.uint64)) >> 11).view(
            np.int64
        ) / 2.0**53
        edges = lattice.draw_edges(nodes, uniforms)
        piece_ending_at[ends] = lattice.piece[edges]
        nodes = lattice.source[edges]
        ends = ends - lattice.length[edges]
        unfinished = np.flatnonzero(nodes >= len(units.dictionary))
        nodes = nodes[unfinished]
        ends = ends[unfinished]
        salts = salts[unfinished]

    ends = np.flatnonzero(piece_ending_at >= 0)
    offsets = np.searchsorted(ends, text_offsets, side="right")
    return pa.ListArray.from_arrays(offsets, piece_ending_at[ends])


register_pickle_by_value(__name__)
