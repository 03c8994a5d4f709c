"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin 2018) over the unit vectors of one shard.

Inserts and searches run in batches that traverse the graph in lockstep, so each step is a few vectorized operations.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from skyledger.llm.support.texts import lengths_to_offsets, group_indices, chunk_ranges

# Number of queries that traverse the graph together.
BATCH_SIZE = 256
# Sentinel for an empty slot in a node list.
_NO_NODE = -1
# Beam entries are packed into one integer so a plain sort ranks them: 32 bits of distance, 31 bits of node id, and
# this flag, which marks a node that has not been expanded yet.
_OPEN = 1
_EMPTY_ENTRY = 2**63 - 1 - _OPEN
# Maximum number of vector elements gathered at once.
_GATHER = 2**21
# Approximate cost of gathering one pair of vectors, measured in matrix product cells.
_GATHER_COST = 32


class Graph:
    """HNSW graph in which `layers[level]` holds one row of neighbours for each node in that layer.

    Vectors must be in random order. Each layer holds the first 1/`degree` of the nodes in the layer below, so node 0
    is the entry point.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        max_degrees = [2 * degree, *[degree] * (len(layer_sizes) - 1)]
        graph = cls(
            vectors,
            [
                np.full(shape, _NO_NODE, np.int32)
                for shape in zip(layer_sizes, max_degrees)
            ],
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(2 * num_inserted, num_inserted + BATCH_SIZE, len(vectors)),
            )
            graph._insert(batch, degree, beam)
            num_inserted += len(batch)
        return graph

    def within(
        self,
        queries: np.ndarray,
        min_similarity: float,
        beam: int,
        starts: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding chunks of unique (query index, node index) pairs that meet `min_similarity`.

        A beam search from the entry point, or from `starts`, finds the initial candidates. A breadth-first search then
        expands them along edges in both directions, so the beam width doesn't limit the number of results.
        """
        queries = queries.astype(np.float32)
        if beam >= len(self.vectors):
            candidates = np.tile(np.arange(len(self.vectors)), (len(queries), 1))
        elif starts is None:
            *_, candidates = self._descend(queries, beam)
        else:
            candidates = self._search(self.layers[0], queries, starts[:, None], beam)
        visited = np.zeros((len(self.vectors), len(queries)), bool)
        visited[
            candidates[candidates != _NO_NODE], np.nonzero(candidates != _NO_NODE)[0]
        ] = True
        frontier = visited.copy()
        while len(flat_idx := np.flatnonzero(frontier)):
            node_idx, query_idx = np.divmod(flat_idx, len(queries))
            is_match = (
                similarities(queries, self.vectors, query_idx, node_idx)
                >= min_similarity
            )
            if not is_match.any():
                return
            yield query_idx[is_match], node_idx[is_match]
            frontier.put(flat_idx, is_match)
            frontier = self._spread(frontier) & ~visited
            visited |= frontier

    def _spread(self, frontier: np.ndarray) -> np.ndarray:
        """Advance each query's frontier by one hop. Queries are bit-packed, so each edge propagates all of them at once."""
        source, target = self._undirected
        bits = np.packbits(frontier, axis=1)
        next_frontier = np.zeros_like(frontier)
        edges = np.flatnonzero(bits.any(axis=1).take(target))
        nodes, group_starts = np.unique(source[edges], return_index=True)
        merged_bits = np.bitwise_or.reduceat(
            bits.take(target[edges], axis=0), group_starts
        )
        next_frontier[nodes] = np.unpackbits(
            merged_bits, axis=1, count=frontier.shape[1]
        )
        return next_frontier

    def _descend(self, queries: np.ndarray, beam: int) -> Iterator[np.ndarray]:
        """Yield each query's nearest nodes per layer, from the top down. Each layer's result seeds the next search."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers):
            nearest = self._search(
                layer,
                queries,
                nearest,
                beam if layer is self.layers[0] else max(beam // 4, 1),
            )
            yield nearest

    def _search(
        self, layer: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a best-first search, expanding the nearest open node of each beam until none remain."""
        beams = np.full((len(queries), beam), _EMPTY_ENTRY)
        beams[:, : starts.shape[1]] = np.sort(
            self._entries(queries, starts, starts != _NO_NODE)
        )
        # The extra last column is the one indexed by `_NO_NODE` (-1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[np.arange(len(queries))[:, None], starts] = visited[:, _NO_NODE] = True
        while len(
            active := np.flatnonzero(
                (is_open := (beams & _OPEN).astype(bool)).any(axis=1)
            )
        ):
            best = active, is_open.argmax(axis=1)[active]
            beams[best] -= _OPEN
            neighbours = layer.take(_unpack_node_ids(beams[best]), axis=0)
            flat_idx = neighbours + active[:, None] * visited.shape[1]
            entries = self._entries(
                queries[active], neighbours, ~visited.take(flat_idx)
            )
            visited.put(flat_idx, True)
            beams[active] = np.sort(np.hstack([beams[active], entries]))[:, :beam]
        return np.where(beams == _EMPTY_ENTRY, _NO_NODE, _unpack_node_ids(beams))

    def _entries(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Pack the nodes selected by `mask` into open beam entries. Non-negative floats sort the same as their bits."""
        distances = (
            np.maximum(1 - self._scores(queries, nodes, mask), 0)
            .view(np.int32)
            .astype(np.int64)
        )
        return np.where(mask, distances << 32 | (nodes << 1 | _OPEN), _EMPTY_ENTRY)

    def _scores(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return each query's similarity to its row of nodes, or -inf where `mask` is false."""
        chunks = chunk_ranges(
            np.full(len(nodes), nodes.shape[1] * queries.shape[1]), _GATHER
        )
        scores = [
            self.vectors.take(nodes[chunk], axis=0) @ queries[chunk, :, None]
            for chunk in chunks
        ]
        return np.where(mask, np.concatenate(scores)[:, :, 0], -np.inf)

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        for layer, nearest in zip(
            reversed(self.layers), list(self._descend(self.vectors[batch], beam))
        ):
            new_nodes = batch[batch < len(layer)]
            if not len(new_nodes):
                continue
            # Nodes in the same batch aren't reachable through the graph yet, so compare them directly.
            batch_neighbours = new_nodes[
                np.argsort(
                    -self.vectors[new_nodes] @ self.vectors[new_nodes].T, axis=1
                )[:, : degree // 2]
            ]
            candidates = np.hstack(
                [
                    nearest[: len(new_nodes)],
                    np.where(
                        batch_neighbours == new_nodes[:, None],
                        _NO_NODE,
                        batch_neighbours,
                    ),
                ]
            )
            layer[new_nodes, :degree] = self._select(new_nodes, candidates, degree)
            self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, pruning any neighbour list that exceeds the maximum degree."""
        row, slot = np.nonzero(layer[new_nodes] != _NO_NODE)
        source = new_nodes[row]
        target = layer[new_nodes[row], slot]
        missing = np.flatnonzero((layer[target] != source[:, None]).all(axis=1))
        missing = missing[np.argsort(target[missing], kind="stable")]
        if not len(missing):
            return
        targets, counts = np.unique(target[missing], return_counts=True)
        max_degree = layer.shape[1]
        row = group_indices(counts)
        candidates = np.hstack(
            [layer[targets], np.full((len(targets), counts.max()), _NO_NODE, np.int32)]
        )
        candidates[
            row, max_degree + np.arange(len(row)) - lengths_to_offsets(counts)[row]
        ] = source[missing]
        candidates = -np.sort(-candidates, axis=1)
        layer[targets] = candidates[:, :max_degree]
        lengths = (candidates != _NO_NODE).sum(axis=1)
        # Most lists overflow by only a few nodes, so prune them separately to avoid padding them to the longest list.
        for overflow in map(
            np.flatnonzero,
            (
                (lengths > max_degree) & (lengths <= max_degree + 4),
                lengths > max_degree + 4,
            ),
        ):
            if len(overflow):
                layer[targets[overflow]] = self._select(
                    targets[overflow],
                    candidates[overflow, : lengths[overflow].max()],
                    max_degree,
                )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select `count` neighbours per node, preferring candidates closer to the node than to any already selected.

        This diversity heuristic keeps edges in all directions, so a search can leave a dense cluster.
        """
        selected = np.full((len(nodes), count), _NO_NODE, np.int32)
        num_candidates = candidates.shape[1]
        for chunk in chunk_ranges(
            np.full(
                len(nodes), num_candidates * max(num_candidates, self.vectors.shape[1])
            ),
            _GATHER,
        ):
            scores = self._scores(
                self.vectors[nodes[chunk]],
                candidates[chunk],
                candidates[chunk] != _NO_NODE,
            )
            order = np.argsort(-scores, axis=1)
            ranked = np.take_along_axis(candidates[chunk], order, 1)
            scores = np.take_along_axis(scores, order, 1)
            ranked_vectors = self.vectors.take(ranked, axis=0)
            occludes = (
                ranked_vectors @ np.ascontiguousarray(ranked_vectors.transpose(0, 2, 1))
                > scores[:, None, :]
            )
            is_pruned = ranked == _NO_NODE
            for rank in range(num_candidates - 1):
                is_pruned[:, rank + 1 :] |= (
                    occludes[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
                )
            best = np.argsort(is_pruned, axis=1, kind="stable")[:, :count]
            selected[chunk, : best.shape[1]] = np.take_along_axis(ranked, best, 1)
        return selected

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The sources and targets of the bottom layer's edges in both directions, sorted by source."""
        num_nodes = len(self.vectors)
        source, slot = np.nonzero(self.layers[0] != _NO_NODE)
        target = self.layers[0][source, slot].astype(np.int64)
        return np.divmod(
            np.union1d(source * num_nodes + target, target * num_nodes + source),
            num_nodes,
        )


def similarities(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    node_idx: np.ndarray,
) -> np.ndarray:
    """Return the dot product for each (query index, node index) pair. Requires at least one pair."""
    if len(query_idx) * _GATHER_COST >= len(queries) * len(vectors):
        return (vectors @ queries.T).take(node_idx * len(queries) + query_idx)
    chunks = chunk_ranges(np.full(len(query_idx), queries.shape[1]), _GATHER)
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries[query_idx[chunk]], vectors[node_idx[chunk]])
            for chunk in chunks
        ]
    )


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
