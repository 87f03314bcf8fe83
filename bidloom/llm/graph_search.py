"""Approximate nearest neighbour search by inner product, using a robust-pruned graph per shard.

The graph follows Subramanya et al., "DiskANN" (2019). A greedy search finds candidate neighbours
for each new point, and an edge is pruned if an already selected neighbour is much closer to its
target. Points are inserted in batches of increasing size, with searches vectorized over each batch.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.llm.scratch import stored_result
from bidloom.llm.vectors import (
    count_shards,
    finite_vectors,
    to_matrix,
    search_shards,
    assign_shards,
    repartition_and_group,
)
from bidloom.llm.words import lengths_to_offsets

_NO_NODE = -1
_SEARCH_BATCH_SIZE = 256
_COMPARISON_BATCH_SIZE = 16
_EXPANDED_PER_STEP = 8
_ENTRY_POINTS = 32

# Distance threshold for near-duplicates, as a fraction of the vector's norm.
_NEAR_DUPLICATE_THRESHOLD = 0.3


@dataclass(frozen=True)
class GraphIndexConfig:
    """Parameters for building a graph index.

    Each node keeps at most ``degree`` edges after pruning, found by a search of width ``beam``. An
    edge is pruned if a selected neighbour is ``relaxation`` times closer to its target, in squared
    distance.
    """

    degree: int = 40
    beam: int = 64
    relaxation: float = 1.2
    shard_size: int = 8192

    def __post_init__(self):
        if min(self.degree, self.beam, self.relaxation, self.shard_size) < 1:
            raise ValueError(
                "degree, beam, relaxation and shard_size must be at least 1"
            )


@stored_result
def build_graph_index(
    embeddings: DataFrame, shape: GraphIndexConfig = GraphIndexConfig()
) -> DataFrame:
    """Index all non-zero ``finite_vectors``. The result is a plain table that can be saved.

    It has one row per distinct vector in each shard: its ``node`` id, the ``vec_ids`` that share
    it, its ``neighbours`` and whether it is in a cluster of near-duplicates (``in_clump``).
    """
    shards = assign_shards(_nonzero_vectors(embeddings), shape.shard_size)
    base_schema = shards.select("shard", "dimensions", "vector").schema.toDDL()
    return repartition_and_group(shards, ["shard"], count_shards(shards)).applyInArrow(
        lambda shard: _index_shard(shard, shape),
        f"{base_schema}, node long, vec_ids array<long>, neighbours array<int>, in_clump boolean",
    )


def search_graph_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 128
) -> DataFrame:
    """Return the top ``k`` inner products found per query as ``query_id, rank, vec_id, score``.

    ``queries`` is a table of embeddings. A wider ``beam`` improves recall. Scores are exact, in
    double precision, and ties are broken by the smaller id. Results exclude the query's own id and
    vectors of a different dimension; if fewer than ``k`` remain, all are returned. Queries that
    could not be indexed produce no rows, as does an empty index. Other columns are ignored.
    """

    def search(nodes: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(nodes.sort_by("node"), block, k, max(beam, k + 1))

    return search_shards(index, _nonzero_vectors(queries), search, k, "double")


def _nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return finite_vectors(
        embeddings.filter(F.exists("embedding", lambda value: value != 0))
    )


def _index_shard(shard: pa.Table, shape: GraphIndexConfig) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors, first_indices, inverse = np.unique(
        to_matrix(shard["vector"], np.float64),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    nodes = permutation.argsort()[inverse.ravel()]
    graph = _build_graph(_project_to_sphere(vectors[permutation]), shape)
    ids = shard["vec_id"].to_numpy()[nodes.argsort(kind="stable")]
    index_columns = {
        "node": np.arange(len(graph)),
        "vec_ids": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(nodes)), ids
        ),
        "neighbours": pa.array(list(graph), pa.list_(pa.int32())),
        "in_clump": _in_duplicate_cluster(vectors[permutation], graph),
    }
    base_columns = {
        name: shard[name].take(first_indices[permutation])
        for name in ("shard", "dimensions", "vector")
    }
    return pa.table({**base_columns, **index_columns})


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    """Project vectors stereographically onto a unit sphere, where the graph is built.

    High-norm vectors, which dominate inner product rankings, cluster at one pole and so link to
    each other.
    """
    vectors = vectors / np.abs(vectors).max()
    sq_norms = (vectors * vectors).sum(axis=1, keepdims=True)
    sq_radius = max(np.median(sq_norms) / 4, np.finfo(float).tiny)
    points = np.hstack([2 * np.sqrt(sq_radius) * vectors, sq_norms - sq_radius]) / (
        sq_norms + sq_radius
    )
    return points.astype(np.float32)


def _in_duplicate_cluster(vectors: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """Flag nodes where at least a quarter of the edge slots point to near-duplicates."""
    thresholds = _NEAR_DUPLICATE_THRESHOLD**2 * (vectors * vectors).sum(axis=1)
    is_near = [
        ((vectors[targets] - vectors) ** 2).sum(axis=1) < thresholds
        for targets in graph.T
    ]
    return (np.transpose(is_near) & (graph != _NO_NODE)).mean(axis=1) >= 0.25


def _build_graph(points: np.ndarray, shape: GraphIndexConfig) -> np.ndarray:
    """Build the adjacency lists. The last column forms a ring so that every point is reachable."""
    # Allocate 50% extra capacity to avoid pruning a node every time it gains an edge.
    graph = np.full((len(points), shape.degree * 3 // 2), _NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(2 * num_inserted, num_inserted + _SEARCH_BATCH_SIZE, len(points)),
        )
        candidates, _ = _beam_search(
            points[:num_inserted], graph, points[new_nodes], shape.beam
        )
        graph[new_nodes, : shape.degree] = _robust_prune(
            points, new_nodes, candidates, shape
        )
        _add_reverse_edges(points, graph, new_nodes, shape)
        num_inserted += len(new_nodes)
    to_prune = np.flatnonzero((graph[:, shape.degree :] != _NO_NODE).any(axis=1))
    graph[to_prune, : shape.degree] = _robust_prune(
        points, to_prune, graph[to_prune], shape
    )
    ring = np.roll(np.arange(len(points), dtype=np.int32), -1)
    return np.column_stack([graph[:, : shape.degree], ring])


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    shape: GraphIndexConfig,
) -> None:
    rows, slots = np.nonzero(graph[new_nodes] != _NO_NODE)
    order = graph[new_nodes[rows], slots].argsort(kind="stable")
    sources = new_nodes[rows[order]]
    targets, row, num_added = np.unique(
        graph[sources, slots[order]], return_inverse=True, return_counts=True
    )
    degrees = (graph[targets] != _NO_NODE).sum(axis=1)
    edges = np.pad(
        graph[targets], ((0, 0), (0, num_added.max())), constant_values=_NO_NODE
    )
    edges[
        row, degrees[row] + np.arange(len(row)) - lengths_to_offsets(num_added)[row]
    ] = sources
    overflow = degrees + num_added > graph.shape[1]
    edges[overflow, : shape.degree] = _robust_prune(
        points, targets[overflow], edges[overflow], shape
    )
    edges[overflow, shape.degree :] = _NO_NODE
    graph[targets] = edges[:, : graph.shape[1]]


def _robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    shape: GraphIndexConfig,
) -> np.ndarray:
    """Select diverse edges for the given nodes, nearest first.

    The strict rule is applied first so that a dense cluster cannot displace long-range edges.
    """
    edges = np.full((len(nodes), shape.degree), _NO_NODE, np.int32)
    for start in range(0, len(nodes), _SEARCH_BATCH_SIZE):
        batch = slice(start, start + _SEARCH_BATCH_SIZE)
        targets = candidates[batch]
        distances = 1 - np.einsum(
            "nd,ncd->nc", points[nodes[batch]], points.take(targets, axis=0)
        )
        distances[targets == _NO_NODE] = np.inf
        order = distances.argsort(axis=1)[:, : (targets != _NO_NODE).sum(axis=1).max()]
        targets, distances = (
            np.take_along_axis(values, order, axis=1) for values in (targets, distances)
        )

        strict_occlusion, relaxed_occlusion = _occlusion_masks(
            points, targets, distances, shape.relaxation
        )
        strict_chosen = _select_unoccluded_edges(
            strict_occlusion, targets != _NO_NODE, chosen=np.zeros(targets.shape, bool)
        )
        chosen = _select_unoccluded_edges(
            relaxed_occlusion, targets != _NO_NODE, chosen=strict_chosen
        )
        indices = np.lexsort((~chosen, ~strict_chosen))[:, : shape.degree]
        targets = np.where(chosen, targets, _NO_NODE)
        edges[batch, : indices.shape[1]] = np.take_along_axis(targets, indices, axis=1)
    return edges


def _occlusion_masks(
    points: np.ndarray, targets: np.ndarray, distances: np.ndarray, relaxation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return strict and relaxed masks, where ``[node, i, j]`` means edge ``i`` occludes ``j``."""
    strict, relaxed = np.empty((2, *targets.shape, targets.shape[1]), bool)
    # Small batches keep the distances in the CPU cache while both rules are evaluated.
    for start in range(0, len(targets), _COMPARISON_BATCH_SIZE):
        batch = slice(start, start + _COMPARISON_BATCH_SIZE)
        target_points = points.take(targets[batch], axis=0)
        pairwise_distances = 1 - target_points @ target_points.transpose(0, 2, 1)
        strict[batch] = pairwise_distances <= distances[batch, None, :]
        relaxed[batch] = relaxation * pairwise_distances <= distances[batch, None, :]
    return strict, relaxed


def _select_unoccluded_edges(
    occlusion: np.ndarray, is_candidate: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    """Greedily extend ``chosen`` with each candidate edge not occluded by an earlier selection."""
    chosen, excluded = chosen.copy(), ~is_candidate
    for i in range(chosen.shape[1]):
        chosen[:, i] |= ~excluded[:, i]
        excluded |= occlusion[:, i] & chosen[:, i, None]
    return chosen


def _beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam: int,
    avoided: np.ndarray | bool = False,
    watched: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``beam`` nodes per query, expanding best-first until the frontier is empty.

    Also flags the searches whose result could change if they avoided the ``watched`` nodes: those
    that expanded a watched node, and those that had to break a tie.
    """
    rows = np.arange(len(queries))[:, None]
    # ``_NO_NODE`` indexes the extra sentinel column, so empty slots count as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, :-1] = avoided
    num_entries = min(_ENTRY_POINTS, beam, len(points))
    visited[:, :num_entries] = visited[:, _NO_NODE] = True
    nodes = np.full((len(queries), beam), _NO_NODE, np.int32)
    costs = np.full((len(queries), beam), np.inf, points.dtype)
    nodes[:, :num_entries], costs[:, :num_entries] = np.arange(num_entries), -(
        queries @ points[:num_entries].T
    )
    frontier = nodes != _NO_NODE
    affected = np.zeros(len(queries), bool)

    while frontier.any():
        frontier_costs = np.where(frontier, costs, np.inf)
        best = frontier_costs.argsort(axis=1)[:, :_EXPANDED_PER_STEP]
        expanded = nodes[rows, best]
        in_frontier = frontier[rows, best]
        neighbours = graph.take(expanded, axis=0)
        neighbours[~in_frontier] = _NO_NODE
        frontier[rows, best] = False
        unvisited = np.hstack(
            [_mark_visited(visited, targets) for targets in neighbours.swapaxes(0, 1)]
        )
        neighbours = neighbours.reshape(unvisited.shape)

        all_costs = np.hstack(
            [costs, _unvisited_costs(points, queries, neighbours, unvisited)]
        )
        top_indices = (
            all_costs.argpartition(beam - 1, axis=1)[:, :beam]
            + rows * all_costs.shape[1]
        )
        costs = all_costs.take(top_indices)
        nodes = np.hstack([nodes, neighbours]).take(top_indices)
        frontier = np.hstack([frontier, unvisited]).take(top_indices)
        if watched is not None:
            affected |= (watched[expanded] & in_frontier).any(axis=1)
            affected |= _splits_a_tie(
                frontier_costs, frontier_costs[rows, best], points.shape[1]
            )
            affected |= _splits_a_tie(all_costs, costs, points.shape[1])
    return np.where(costs < np.inf, nodes, _NO_NODE), affected


def _splits_a_tie(costs: np.ndarray, lowest: np.ndarray, dimensions: int) -> np.ndarray:
    """Flag queries where a cost outside ``lowest`` ties with one in it, within rounding error."""
    # No component exceeds 1, which bounds the inner product's error for any summation order.
    tolerance = 2 * dimensions**2 * np.finfo(costs.dtype).eps
    return (costs < lowest.max(axis=1, keepdims=True) + tolerance).sum(
        axis=1
    ) > lowest.shape[1]


def _mark_visited(visited: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Mark each query's row of nodes as visited and return a mask of those previously unvisited."""
    # Flat indexing is much faster than 2-D indexing. ``_NO_NODE`` still hits the sentinel column.
    flat_indices = nodes + np.arange(0, visited.size, visited.shape[1])[:, None]
    unvisited = ~visited.take(flat_indices)
    visited.ravel()[flat_indices] = True
    return unvisited


def _unvisited_costs(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray, unvisited: np.ndarray
) -> np.ndarray:
    """Return each query's negated inner products with ``unvisited`` nodes, infinity elsewhere."""
    flat_indices = np.flatnonzero(unvisited)
    node_ids = nodes.take(flat_indices).astype(np.intp)
    bounds = flat_indices.searchsorted(np.arange(len(queries) + 1) * unvisited.shape[1])
    products = np.empty(len(flat_indices), points.dtype)
    for row, (start, end) in enumerate(pairwise(bounds.tolist())):
        if start < end:
            products[start:end] = points.take(node_ids[start:end], axis=0).dot(
                queries[row]
            )
    costs = np.full(unvisited.size, np.inf, points.dtype)
    costs[flat_indices] = -products
    return costs.reshape(unvisited.shape)


def _search_shard(nodes: pa.Table, block: pa.Table, k: int, beam: int) -> pa.Table:
    points = to_matrix(nodes["vector"], np.float64)
    graph = to_matrix(nodes["neighbours"], np.int32)
    components = points.T.copy()
    points /= np.abs(points).max()
    in_cluster = nodes["in_clump"].to_numpy()
    cluster_mask = in_cluster if in_cluster.any() else None
    # When many rows share a vector, only the smallest ids can appear in the results.
    ids_by_node = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
    hits = []
    for start in range(0, len(block), _SEARCH_BATCH_SIZE):
        batch = block.slice(start, _SEARCH_BATCH_SIZE)
        queries = to_matrix(batch["vector"], np.float64)
        query_ids = batch["vec_id"].to_numpy()
        scaled_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        candidates, affected = _beam_search(
            points, graph, scaled_queries, beam, watched=cluster_mask
        )
        if affected.any():
            # Near-duplicate clusters can fill the beam and hide other nodes, so retry without them.
            retry_nodes = np.full_like(candidates, _NO_NODE)
            retry_nodes[affected], _ = _beam_search(
                points, graph, scaled_queries[affected], beam, in_cluster
            )
            candidates = np.sort(np.hstack([candidates, retry_nodes]))
            candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = _NO_NODE
        query_idx = np.nonzero(candidates != _NO_NODE)[0]
        node_idx = candidates[candidates != _NO_NODE]
        scores = _exact_scores(components, queries, candidates)[candidates != _NO_NODE]

        id_lists = ids_by_node.take(node_idx)
        pair_idx = id_lists.value_parent_indices().to_numpy()
        ids = id_lists.flatten().to_numpy()
        order = np.lexsort((ids, -scores[pair_idx], query_idx[pair_idx]))
        order = order[ids[order] != query_ids[query_idx[pair_idx[order]]]]
        sorted_query_idx = query_idx[pair_idx[order]]
        order = order[
            np.arange(len(order)) - sorted_query_idx.searchsorted(sorted_query_idx) < k
        ]
        columns = [
            query_ids[query_idx[pair_idx[order]]],
            ids[order],
            scores[pair_idx[order]],
        ]
        hits.append(pa.table(columns, names=["query_id", "vec_id", "score"]))
    return pa.concat_tables(hits)


def _exact_scores(
    components: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with its row of nodes.

    ``components`` has one row per dimension. Dimensions are summed in a fixed order, so identical
    vectors get exactly the same score in every shard.
    """
    nodes = nodes.astype(np.intp)
    scores = queries[:, :1] * components[0].take(nodes)
    for dimension in range(1, len(components)):
        scores += queries[:, dimension, None] * components[dimension].take(nodes)
    return scores
