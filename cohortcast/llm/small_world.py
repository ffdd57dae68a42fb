"""A hierarchical navigable small-world (HNSW) graph over one shard of vectors (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes are numbered from the highest level down, so each layer is a prefix of the nodes
and its adjacency lists form one flat array with a fixed number of slots per node. Insertions and searches are
vectorized over batches, which makes the NumPy implementation fast enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cohortcast.llm.buffers import (
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
)

NO_NODE = -1
# Vectors per batch, the memory limit for their visited flags, and the nodes expanded per query in each step.
BATCH_SIZE = 256
VISITED_BYTES = 32 << 20
EXPANSIONS = 4
# Vector components gathered per block, sized to fit in the CPU cache.
CACHED_CELLS = 1 << 15


@dataclass(frozen=True)
class GraphSettings:
    """Nodes start with `links` neighbours and keep at most twice as many. Wider beams trade speed for recall."""

    links: int = 20
    build_beam: int = 64
    search_beam: int = 128


class SmallWorldGraph:
    def __init__(
        self, vectors: np.ndarray, layer_sizes: list[int], neighbours: np.ndarray
    ):
        """`neighbours` holds the adjacency lists of all layers, top layer first, padded with `NO_NODE`."""
        self.vectors = vectors
        self.layer_sizes = layer_sizes
        self.neighbours = neighbours
        self.layers = np.split(
            neighbours.reshape(sum(layer_sizes), -1),
            lengths_to_offsets(layer_sizes)[1:-1],
        )

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> SmallWorldGraph:
        """Build the graph. `vectors` must be in random order, as each layer is the first 1/links of the one below."""
        sizes = [len(vectors)]
        while sizes[0] > settings.links:
            sizes.insert(0, sizes[0] // settings.links)
        graph = cls(
            vectors, sizes, np.full(sum(sizes) * 2 * settings.links, NO_NODE, np.int32)
        )
        for level, size in enumerate(sizes):
            n_inserted = 0
            while n_inserted < size:
                end = min(
                    n_inserted
                    + min(max(n_inserted // 4, settings.links), graph._batch()),
                    size,
                )
                graph._insert(level, np.arange(n_inserted, end), settings)
                n_inserted = end
        return graph

    def search(self, queries: np.ndarray, k: int, beam_width: int) -> np.ndarray:
        """Return the approximate `k` nearest neighbours of each query, nearest first and padded with `NO_NODE`."""
        results = []
        for start in range(0, len(queries), self._batch()):
            batch = queries[start : start + self._batch()]
            entry_points = self._descend(batch, len(self.layers) - 1)
            results.append(
                self._beam_search(
                    self.layers[-1], batch, entry_points, max(beam_width, k)
                )[0][:, :k]
            )
        return np.concatenate(results)

    def _batch(self) -> int:
        return max(1, min(BATCH_SIZE, VISITED_BYTES // len(self.vectors)))

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point into layer `level` by greedy search through the layers above."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:level]:
            entry_points = self._beam_search(layer, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best visited nodes and their scores.

        Each beam is a sorted row of bit-packed keys: score, node, and a flag that is 1 until the node is expanded.
        """
        low_bits = len(layer).bit_length() + 1
        active = np.arange(len(queries))
        node_mask = (1 << low_bits - 1) - 1
        empty_key = np.iinfo(np.int64).max >> low_bits << low_bits

        def pack_keys(nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
            bits = (-self._products(nodes, queries, rows)).view(np.int64)
            sortable_bits = bits ^ (bits >> 63 & np.iinfo(np.int64).max)
            return sortable_bits >> low_bits << low_bits | (nodes - NO_NODE) << 1 | 1

        beams, final_beams = np.full((2, len(queries), beam_width), empty_key)
        beams[:, 0] = pack_keys(entry_points, active)
        # Each query has its own block of flags, the first of which is reserved for NO_NODE.
        unvisited = np.ones(len(queries) * (len(layer) + 1), bool)
        flag_offsets = active * (len(layer) + 1) + 1
        unvisited[flag_offsets + NO_NODE] = unvisited[flag_offsets + entry_points] = (
            False
        )
        while len(active):
            unexpanded, rows, flag_indices, unvisited_masks = (
                beams & 1 == 1,
                np.arange(len(active)),
                [],
                [],
            )
            for _ in range(min(EXPANSIONS, beam_width)):
                best = unexpanded.argmax(axis=1)
                unexpanded[rows, best] = False
                beams[rows, best] &= ~1
                flag_indices.append(
                    flag_offsets[active, None]
                    + layer[(beams[rows, best] >> 1 & node_mask) + NO_NODE]
                )
                unvisited_masks.append(unvisited.take(flag_indices[-1]))
                unvisited[flag_indices[-1].ravel()] = False
            flag_indices = np.hstack(flag_indices)
            candidate_indices = np.flatnonzero(np.hstack(unvisited_masks))
            rows = candidate_indices // flag_indices.shape[1]
            keys = pack_keys(
                flag_indices.take(candidate_indices) - flag_offsets[active][rows],
                active[rows],
            )
            accepted = np.flatnonzero(keys < beams[:, -1][rows])
            counts = np.bincount(rows[accepted], minlength=len(active))
            merged = np.hstack([beams, np.full((len(active), counts.max()), empty_key)])
            merged[
                rows[accepted], concat_ranges(np.full(len(active), beam_width), counts)
            ] = keys[accepted]
            merged.sort(axis=1)
            still_active = unexpanded.any(axis=1) | (counts > 0)
            final_beams[active[~still_active]] = merged[~still_active, :beam_width]
            active = active[still_active]
            beams = merged[still_active, :beam_width]
        scores = -(final_beams ^ (final_beams >> 63 & np.iinfo(np.int64).max)).view(
            np.float64
        )
        return (final_beams >> 1 & node_mask) + NO_NODE, np.where(
            final_beams == empty_key, -np.inf, scores
        )

    def _products(
        self, nodes: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        products = np.empty(len(nodes))
        block_size = max(1, CACHED_CELLS // queries.shape[1])
        for start in range(0, len(nodes), block_size):
            block = slice(start, start + block_size)
            products[block] = np.vecdot(
                self.vectors.take(nodes[block], axis=0),
                queries.take(rows[block], axis=0),
            )
        return products

    def _insert(
        self, level: int, new_nodes: np.ndarray, settings: GraphSettings
    ) -> None:
        """Insert a batch of consecutive nodes, selecting neighbours from the batch and a search of earlier nodes."""
        layer = self.layers[level]
        vectors = self.vectors[new_nodes]
        candidates = np.tile(new_nodes, (len(new_nodes), 1))
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        if new_nodes[0]:
            upper_nodes_inserted = level and new_nodes[0] >= self.layer_sizes[level - 1]
            entry_points = self._descend(vectors, level if upper_nodes_inserted else 0)
            nearest, nearest_scores = self._beam_search(
                layer, vectors, entry_points, settings.build_beam
            )
            candidates = np.hstack([nearest, candidates])
            scores = np.hstack([nearest_scores, scores])
        selected = self._diverse(
            candidates, scores, settings.build_beam, settings.links
        )
        layer[new_nodes, : selected.shape[1]] = selected
        rows, columns = np.nonzero(selected != NO_NODE)
        self._link_back(layer, selected[rows, columns], new_nodes[rows])

    def _link_back(
        self, layer: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        is_missing = (layer[targets] != sources[:, None]).all(axis=1)
        targets = targets[is_missing]
        sources = sources[is_missing]
        max_degree = layer.shape[1]
        order = np.lexsort((-self._products(sources, self.vectors, targets), targets))
        bounds = find_run_boundaries(targets[order])
        unique_targets = targets[order][bounds[:-1]]
        n_new_links = np.minimum(np.diff(bounds), max_degree)
        degrees = (layer[unique_targets] != NO_NODE).sum(axis=1)
        merged = np.pad(
            layer[unique_targets], ((0, 0), (0, max_degree)), constant_values=NO_NODE
        )
        rows = np.repeat(np.arange(len(unique_targets)), n_new_links)
        merged[rows, concat_ranges(degrees, n_new_links)] = sources[order][
            concat_ranges(bounds[:-1], n_new_links)
        ]
        layer[unique_targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(degrees + n_new_links > max_degree)
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            batch = overflow_rows[start : start + BATCH_SIZE]
            candidates = merged[batch, : (degrees + n_new_links)[batch].max()]
            query_nodes = np.repeat(unique_targets[batch], candidates.shape[1])
            scores = self._products(
                candidates.ravel(), self.vectors, query_nodes
            ).reshape(candidates.shape)
            scores[candidates == NO_NODE] = -np.inf
            layer[unique_targets[batch]] = self._diverse(
                candidates, scores, 2 * max_degree, max_degree
            )

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, max_candidates: int, k: int
    ) -> np.ndarray:
        """Select up to `k` neighbours with the HNSW diversity heuristic.

        Prefer candidates closer to the node than to any higher-scoring selected neighbour, then fill the remaining
        slots with the best pruned candidates.
        """
        order = np.argsort(-scores, axis=1)[:, :max_candidates]
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        prune_masks = np.empty((scores.shape[1], *scores.shape), bool)
        block_size = max(1, CACHED_CELLS // (scores.shape[1] * self.vectors.shape[1]))
        for start in range(0, len(scores), block_size):
            block = slice(start, start + block_size)
            vectors = self.vectors.take(candidates[block], axis=0)
            prune_masks[:, block] = (
                vectors @ vectors.transpose(0, 2, 1).copy() > scores[block, None]
            ).transpose(1, 0, 2)
        is_pruned = scores == -np.inf
        for column, prune_mask in enumerate(prune_masks):
            prune_mask[:, : column + 1] = False
            prune_mask[is_pruned[:, column]] = False
            is_pruned |= prune_mask
        selected = np.argsort(is_pruned, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(
            np.where(scores == -np.inf, NO_NODE, candidates), selected, 1
        )
