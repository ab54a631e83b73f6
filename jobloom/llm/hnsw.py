"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018), stored as flat arrays.

Nodes are unit vectors in random order. Layer 0 contains all nodes and each higher layer contains a shorter prefix, so
node 0 is the entry point. The adjacency lists of all layers have a fixed width, are padded with -1 and share one array.

Nodes are inserted in batches. After the first few thousand, each batch finds its neighbours by searching the partial
graph, so construction is O(n log n) and shard size is limited only by task memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from jobloom.llm.batches import sizes_to_offsets, sizes_to_run_positions, find_runs

# Maximum number of array elements gathered from the vectors in one step.
_MAX_GATHER_ELEMENTS = 2**21
_UPPER_LAYER_BEAM_WIDTH = 8
_INSERT_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """An HNSW graph: unit vectors, node counts per layer (bottom layer first) and flattened adjacency lists."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, candidates: int) -> "Graph":
        """Build the graph. Per layer, each node links to up to `links` earlier nodes and `2 * links` nodes in total."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > links:
            layer_sizes.append(-(-layer_sizes[-1] // links))
        layers = []
        for size in reversed(layer_sizes):
            layers.append(_build_layer(vectors[:size], layers, links, candidates))
        return cls(
            vectors, np.array(layer_sizes, np.int32), np.vstack(layers[::-1]).ravel()
        )

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to `beam_width` approximate nearest neighbours for each unit query vector, padded with -1."""
        adjacency = self.neighbours.reshape(self.layer_sizes.sum(), -1)
        return _search_layers(
            self.vectors,
            np.split(adjacency, sizes_to_offsets(self.layer_sizes)[1:-1])[::-1],
            queries,
            beam_width,
        )[0]


def get_batch_size(vectors_per_row: int, dimensions: int) -> int:
    """Return the number of rows to process per batch when each row gathers `vectors_per_row` vectors."""
    return max(
        1, _MAX_GATHER_ELEMENTS // (vectors_per_row * max(dimensions, vectors_per_row))
    )


def _search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search `layers` top-down for all queries at once; return the last layer's nearest nodes and cosine similarities."""
    entry_points = np.zeros((len(queries), 1), np.int32)
    for layer in layers[:-1]:
        entry_points, _ = _search_layer(
            vectors,
            layer,
            queries,
            entry_points,
            min(beam_width, _UPPER_LAYER_BEAM_WIDTH),
        )
    return _search_layer(vectors, layers[-1], queries, entry_points, beam_width)


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a best-first search, expanding each query's nearest unexpanded node until its whole beam is expanded."""
    beam_nodes = np.full((len(queries), beam_width), -1, np.int32)
    beam_scores = np.full(beam_nodes.shape, -np.inf, np.float32)
    unexpanded = np.zeros(beam_nodes.shape, bool)
    # Column 0 is a sentinel for the -1 padding, which always counts as visited.
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, 0] = True

    active = np.arange(len(queries))
    candidate_ids = entry_points
    while active.size:
        flat_indices = active[:, None] * visited.shape[1] + 1 + candidate_ids
        is_new = ~visited.take(flat_indices)
        visited.put(flat_indices, True)
        candidate_ids = np.where(is_new, candidate_ids, -1)
        scores = np.full(candidate_ids.shape, -np.inf, np.float32)
        scores[is_new] = np.vecdot(
            vectors.take(candidate_ids[is_new], 0),
            queries[active].repeat(is_new.sum(axis=1), 0),
        )
        top_k = np.hstack([beam_scores[active], scores]).argpartition(-beam_width)[
            :, -beam_width:
        ]
        top_k = top_k + np.arange(len(active))[:, None] * (
            beam_width + candidate_ids.shape[1]
        )
        for beam_values, new_values in (
            (beam_nodes, candidate_ids),
            (beam_scores, scores),
            (unexpanded, is_new),
        ):
            beam_values[active] = np.hstack([beam_values[active], new_values]).take(
                top_k
            )

        active = active[unexpanded[active].any(axis=1)]
        to_expand = np.where(unexpanded[active], beam_scores[active], -np.inf).argmax(
            axis=1
        )
        unexpanded[active, to_expand] = False
        candidate_ids = layer[beam_nodes[active, to_expand]]
    return beam_nodes, beam_scores


def _build_layer(
    vectors: np.ndarray, upper_layers: list[np.ndarray], links: int, candidates: int
) -> np.ndarray:
    """Insert nodes in order, selecting neighbours from the search results and from earlier nodes in the same batch."""
    batch_size = min(
        _INSERT_BATCH_SIZE, get_batch_size(max(candidates, 3 * links), vectors.shape[1])
    )
    # Over-allocate the adjacency lists so that a full node need not be pruned for every new link.
    adjacency = np.full((len(vectors), 3 * links), -1, np.int32)

    def prune(overfull_nodes: np.ndarray) -> None:
        for batch in (
            overfull_nodes[i : i + batch_size]
            for i in range(0, len(overfull_nodes), batch_size)
        ):
            adjacency[batch, : 2 * links], adjacency[batch, 2 * links :] = (
                _select_diverse_neighbours(vectors, batch, adjacency[batch], 2 * links),
                -1,
            )

    for start in range(0, len(vectors), batch_size):
        nodes = np.arange(start, min(start + batch_size, len(vectors)))
        # Brute force is cheaper while the layer has no more nodes than a graph search would visit.
        use_graph_search = start > candidates * adjacency.shape[1]
        brute_force_ids = np.arange(
            start if use_graph_search else 0, nodes[-1] + 1, dtype=np.int32
        )
        candidate_ids = np.where(brute_force_ids < nodes[:, None], brute_force_ids, -1)
        scores = np.where(
            candidate_ids >= 0, vectors[nodes] @ vectors[brute_force_ids].T, -np.inf
        )
        if use_graph_search:
            built_layers = [
                *(layer for layer in upper_layers if len(layer) <= start),
                adjacency[:start],
            ]
            search_ids, search_scores = _search_layers(
                vectors, built_layers, vectors[nodes], candidates
            )
            candidate_ids = np.hstack([search_ids, candidate_ids])
            scores = np.hstack([search_scores, scores])
        top_k = scores.argpartition(-min(candidates, scores.shape[1]))[:, -candidates:]
        adjacency[nodes, :links] = neighbours = _select_diverse_neighbours(
            vectors, nodes, np.take_along_axis(candidate_ids, top_k, 1), links
        )

        for sources, targets in _iter_reverse_links(nodes, neighbours):
            run_starts, new_link_counts = find_runs(sources)
            prune(
                sources[run_starts][
                    (adjacency[sources[run_starts]] < 0).sum(axis=1) < new_link_counts
                ]
            )
            adjacency[
                sources,
                (adjacency[sources] >= 0).sum(axis=1)
                + sizes_to_run_positions(new_link_counts),
            ] = targets
    prune(np.flatnonzero(adjacency[:, 2 * links] >= 0))
    return adjacency[:, : 2 * links]


def _iter_reverse_links(
    nodes: np.ndarray, neighbours: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield neighbour-to-node links sorted by source, in chunks of at most `neighbours.shape[1]` links per source."""
    order = neighbours[neighbours >= 0].argsort(kind="stable")
    sources = neighbours[neighbours >= 0][order]
    targets = nodes[np.nonzero(neighbours >= 0)[0][order]]
    chunk_ids = sizes_to_run_positions(find_runs(sources)[1]) // neighbours.shape[1]
    return (
        (sources[chunk_ids == chunk_id], targets[chunk_ids == chunk_id])
        for chunk_id in range(chunk_ids.max(initial=-1) + 1)
    )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidate_ids: np.ndarray, limit: int
) -> np.ndarray:
    """Select up to `limit` neighbours per node with the HNSW diversity heuristic.

    Prefer candidates closer to the node than to any already selected neighbour, then backfill with the nearest others.
    """
    scores = np.where(
        candidate_ids >= 0,
        (vectors[candidate_ids] @ vectors[nodes, :, None])[..., 0],
        -np.inf,
    )
    order = (-scores).argsort(kind="stable")
    candidate_ids, scores = (
        np.take_along_axis(values, order, 1) for values in (candidate_ids, scores)
    )
    pairwise_scores = vectors[candidate_ids] @ vectors[candidate_ids].transpose(0, 2, 1)
    is_pruned = candidate_ids < 0
    for i in range(candidate_ids.shape[1] - 1):
        is_pruned[:, i + 1 :] |= ~is_pruned[:, i, None] & (
            pairwise_scores[:, i, i + 1 :] > scores[:, i + 1 :]
        )
    neighbours = np.take_along_axis(
        candidate_ids, is_pruned.argsort(kind="stable")[:, :limit], 1
    )
    return np.pad(
        neighbours, ((0, 0), (0, limit - neighbours.shape[1])), constant_values=-1
    )
